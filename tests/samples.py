"""Builders for small test inputs. All names, values and data corruption are synthetic."""

import datetime as dt
import json
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.object_keys import PAGE_FOLDER
from spendloom.schema import CELLS, SOURCE_FIELD_NAMES, YEARS
from spendloom.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
RUN_DATE = dt.date(2025, 9, 1)
START = dt.datetime(2025, 3, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        " 12 ",
        "\t7.5\n",
        "0",
        "-0.0",
        "-12.9",
        ".5",
        "7.",
        "+5",
        "007",
        "3000000000",
        "2147483647.9",
    ),
    *(
        "1.2E+03",
        "1e-3",
        "NaN",
        "Infinity",
        "-Infinity",
        "n/a",
        "$12.5",
        "1,234.50",
        "1.5f",
        "0x1F",
        "12.3.4",
        "-",
    ),
    *(
        "Y",
        "no",
        "TRUE",
        "0.005",
        "-0.0005",
        "\u00a012",
        "99999999999999999999",
        'say "1": 2.50,',
        "back\\slash",
    ),
]
EDGE_CASE_DRUGS = [
    *(
        (None, None),
        (None, "Alphanol"),
        ("Alphanol", None),
        ("", ""),
        ("", "Alphanol"),
        ("*", "Alphanol"),
    ),
    *(
        ("Alphanol", "Alphanol"),
        ("Brandex", "Alphanol"),
        ("BRANDEX*", "Alphanol"),
        ("Brandex", "Betazine"),
    ),
    *(
        ("Betazine", "Betazine"),
        ("Chainex", "Betazine"),
        ("Chainex", "Gammatol"),
        ("Gammatol", "Deltamab"),
    ),
    *(("Écrème", "\U0001f48a"), ("Écrème", "\uffee"), ("Long" * 300, "Long" * 300)),
]
EDGE_CASE_MANUFACTURERS = [
    *(
        None,
        "",
        "*",
        "Overall",
        "overall",
        "Acme",
        "Acne",
        "ACME.",
        "Northwind Labs",
        "Northwind  Labs*",
    ),
    *(
        "Northwand Labs",
        "Northwand Lab",
        "Nörthwand Lab",
        "Southgate 製薬",
        "Southgate 製剤",
    ),
    *("Long" * 40, "Lang" + "Long" * 39),
]


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = dict(column.split() for column in schema.split(", "))
    dicts = [
        row if isinstance(row, dict) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        dicts, pa.schema({name: _ARROW_TYPES[type_] for name, type_ in fields.items()})
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a flat DDL string or a table name in ``SCHEMAS``."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def record(
    brand: str | None = "Brandex",
    spending: str | None = "1",
    **overrides: str | int | None,
) -> dict:
    """Build a wide record with ``spending`` in the first year. Unset cells default to empty strings."""
    base = {
        "brnd_name": brand,
        "gnrc_name": "Alphanol",
        "mftr_name": "Acme",
        f"tot_spndng_{YEARS[0]}": spending,
    }
    return dict.fromkeys(CELLS, "") | base | overrides


def source(offsets: Iterable[int]) -> list[dict]:
    """Build one source record per offset, each for a distinct product."""
    return [
        record(f"Brand {offset}", str(offset), row_offset=offset) for offset in offsets
    ]


def to_source_record(wide_record: dict) -> dict:
    """Map a wide record's cells to the source field names."""
    return {name: wide_record[cell] for name, cell in zip(SOURCE_FIELD_NAMES, CELLS)}


def page(*records: dict) -> str:
    return json.dumps([to_source_record(wide_record) for wide_record in records])


def landing_object(name: str, body: str, hours: float = 0) -> dict:
    """Build a ``landed_files`` row for an object that landed ``hours`` hours after ``START``."""
    landed_at = START + dt.timedelta(hours=hours)
    return {
        "object_key": PAGE_FOLDER + name,
        "landed_at": landed_at,
        "size_bytes": len(body.encode()),
        "body": body,
    }


def published(
    brand: str | None, spending: float | None, year: str = YEARS[0], **columns: object
) -> dict:
    names = {
        "brand_name": brand,
        "generic_name": "Alphanol",
        "manufacturer_name": "Acme",
    }
    return names | {"total_spending": spending, "year": year} | columns


def _random_edge_case_record(rng: random.Random) -> dict:
    cells = {
        cell: (
            rng.choice(EDGE_CASE_CELLS)
            if rng.random() < 0.4
            else str(rng.randint(0, 9))
        )
        for cell in CELLS
    }
    brand, generic = rng.choice(EDGE_CASE_DRUGS)
    hot_key = ("Brandex", "Alphanol", "Acme")
    names = (
        (brand, generic, rng.choice(EDGE_CASE_MANUFACTURERS))
        if rng.random() < 0.67
        else hot_key
    )
    return cells | dict(zip(("brnd_name", "gnrc_name", "mftr_name"), names))


def _random_published_rows(rng: random.Random) -> list[dict]:
    def random_amount() -> float | None:
        typical_amount = rng.choice([100.0, 100.0, 120.5, 150.0, 200.0, 900.0])
        return (
            rng.choice([None, NAN, INF, -INF, 0.0, -0.0, -5.0])
            if rng.random() < 0.25
            else typical_amount
        )

    def random_count() -> int | None:
        return rng.choice([None, 0, -1, 1, 10, 10, 10, 10, 11, 2**31 - 1])

    def random_row(drug: tuple, manufacturer: str | None) -> dict:
        columns = {
            "generic_name": drug[1],
            "manufacturer_name": manufacturer,
            "avg_spend_per_claim": random_amount(),
        }
        columns |= {
            "total_dosage_units": random_count(),
            "total_claims": random_count(),
            "outlier_flag": rng.choice([None, True]),
        }
        return published(drug[0], random_amount(), rng.choice(YEARS), **columns)

    rows = [
        random_row(rng.choice(EDGE_CASE_DRUGS), rng.choice(EDGE_CASE_MANUFACTURERS))
        for _ in range(1600)
    ]
    rows += [random_row(("Brandex", "Alphanol"), "Acme") for _ in range(800)]
    return rows + rows[:100]


def _random_landing_objects(rng: random.Random, records: dict[int, dict]) -> list[dict]:
    def make_body(start: int, end: int) -> str:
        return page(
            *(
                records.get(offset) or _random_edge_case_record(rng)
                for offset in range(start, end)
            )
        )

    drifted = to_source_record(records[30]) | {
        "Tot_Clms_2019": 12,
        "Outlier_Flag_2019": True,
        "Tot_Spndng_2023": None,
    }
    drifted |= {
        "brnd_name": "wrong case",
        "Note": {"nested": [1]},
        "Tot_Clms_20234": "1",
        "Tot_Benes_0001": "2",
    }
    del drifted["Mftr_Name"]
    return [
        landing_object("spending_data_3_10_2025-03-01.json", make_body(3, 10)),
        landing_object("spending_data_3_10_2025-03-02.json", make_body(3, 10)),
        landing_object("spending_data_3_10.json", make_body(3, 10), -1),
        landing_object(
            "spending_data_8_15_2025-02-30.json",
            page(*(_random_edge_case_record(rng) for _ in range(7))),
            11.99,
        ),
        landing_object("spending_data_15_20_0000-01-01.json", make_body(15, 18), 12),
        landing_object(
            "spending_data_020_25_2025-03-02.json",
            json.dumps(json.loads(make_body(20, 25)), indent=2) + "\n",
            30,
        ),
        landing_object(
            "spending_data_25_30_2025-03-03.json", make_body(25, 30)[:-40], 50
        ),
        landing_object(
            "spending_data_30_32_2025-04-03.json",
            json.dumps([drifted, {}], ensure_ascii=False),
            800,
        ),
        landing_object("spending_data_40_35_2025-04-03.json", make_body(40, 42), 800),
        landing_object("spending_data_42_42_2025-05-03.json", "[]", 1500),
        landing_object("spending_data_42_43_2025-05-03.json", " [] ", 1501),
        landing_object("spending_data_43_45_2025-06-03.json", "", 2300),
        landing_object(
            "spending_data_45_46_2025-06-03.json", '{"error": "busy"}', 2300
        ),
        landing_object(
            "spending_data_46_47_2025-06-03.json", make_body(46, 47) + " trailing", 2300
        ),
        landing_object(
            "spending_data_47_49_2025-06-03.json",
            make_body(47, 48)[:-1] + ", null]",
            2300,
        ),
        landing_object(
            "spending_data_49_51_2025-06-03.json", make_body(49, 50)[:-1] + ", 7]", 2300
        ),
        landing_object("spending_data_1_None_2025-07-03.json", make_body(51, 53), 3000),
        landing_object(
            "spending_data_1_99999999999999999999.json", make_body(53, 54), 3000
        ),
        landing_object("spending_data_1_ +1100 _x.json.tmp", make_body(54, 55), 3000),
        landing_object("spending_data_1_-5.txt", "a note", 3000),
        landing_object("spending_data_0_1_2025-07-03.JSON", make_body(0, 1), 3000),
        landing_object("_hidden: 100% [odd]*.json", make_body(55, 58), 3001),
        landing_object(".json", make_body(58, 60), 3002),
        landing_object(
            "archive/spending_data_0_9000_2025-01-01.json", make_body(0, 3), -900
        ),
        landing_object("archive/", "", -900),
        landing_object("elsewhere.json", make_body(0, 3))
        | {"object_key": "drugs/other/spending_data_0_8000.json"},
    ]


def odd_tables() -> dict[str, list]:
    """Build edge-case rows for every table: nulls, duplicates, ties, a hot key, gaps and malformed text."""
    rng = random.Random(7)
    offsets = [*range(12), *range(13, 1150), 2099, 2100, 10**15, 10**15 + 999]
    records = {
        offset: _random_edge_case_record(rng) | {"row_offset": offset}
        for offset in offsets
    }
    files = _random_landing_objects(rng, records)
    keys = [file["object_key"] for file in files]

    def at_hour(hours: float) -> dt.datetime:
        return START + dt.timedelta(hours=hours)

    def make_manifest(*paths: object) -> str:
        return json.dumps({"processed_files": paths})

    return {
        "source_records": rng.sample(list(records.values()), len(records)),
        "landed_files": files,
        "published_spending": _random_published_rows(rng),
        "loaded_spending": _random_published_rows(rng),
        "manifest_versions": [
            (
                9,
                at_hour(1),
                make_manifest(
                    f"s3a://bucket/{keys[0]}", keys[0], None, 7, "deleted.json", ""
                ),
            ),
            (
                3,
                at_hour(2),
                make_manifest(
                    f"s3://bucket/{keys[0]}",
                    keys[3],
                    keys[6],
                    keys[4].upper(),
                    [keys[5]],
                ),
            ),
            (2, at_hour(2), "{}"),
            (4, at_hour(3), make_manifest(keys[5])[:-1]),
            (5, at_hour(4), json.dumps([keys[5]])),
            (6, at_hour(5), json.dumps({"processed_files": keys[5]})),
            (7, at_hour(6), make_manifest(keys[5]) + "}"),
            (8, at_hour(7), make_manifest(keys[3], keys[21])),
            (1, at_hour(8), make_manifest(keys[3], keys[23])),
        ],
        "run_outputs": [
            (
                1,
                1,
                at_hour(0),
                json.dumps([f"s3a://bucket/{keys[0]}", keys[0], None, 3]),
            ),
            (
                1,
                1,
                at_hour(0),
                json.dumps([f"s3a://bucket/{keys[0]}", keys[0], None, 3]),
            ),
            (1, 2, at_hour(0.0001), json.dumps([keys[0], keys[3]])),
            (
                2,
                1,
                at_hour(24),
                json.dumps([keys[0], keys[1], keys[2], "unknown.json"]),
            ),
            (3, 1, at_hour(30), None),
            (3, 2, at_hour(31), ""),
            (3, 3, at_hour(32), f"INFO done\n{json.dumps([keys[5]])}"),
            (3, 4, at_hour(33), json.dumps([keys[5]]) + " done"),
            (4, 1, at_hour(34), make_manifest(keys[5])),
            (5, 1, at_hour(36), json.dumps([keys[4]])),
        ],
        "documents": [
            (text,)
            for text in (
                None,
                "",
                " ",
                "a  b ",
                "A a\ta\na",
                "é e\u0301",
                "a  b ",
                "x" * 5000,
            )
        ],
    }


def remove_last_checkpoint_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a streaming query killed just before committing its last batch."""
    commits_dir = Path(checkpoint.removeprefix("file:")) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
