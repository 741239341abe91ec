"""Test file storage, versioned tables and report output. The edge-case filenames and corrupt files are synthetic."""

import json

import pytest

from spendloom.sources.landing import LandingArea
from spendloom.sources.reports import (
    read_json_array,
    write_quarantine,
    write_json_array,
)
from spendloom.sources.storage import Folder, qualify_path
from spendloom.sources.versioned import ConcurrentWriteError, VersionedTable
from tests.comparing import assert_same_rows
from tests.samples import frame, landing_object


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), "id bigint")


def test_qualify_path_returns_normalized_uri(spark, tmp_path):
    assert qualify_path(spark, f"{tmp_path}/") == f"file:{tmp_path}"
    assert qualify_path(spark, "s3a://bucket/folder/") == "s3a://bucket/folder"


def test_existing_file_is_never_overwritten(tmp_path):
    folder = Folder(f"file://{tmp_path}")
    folder.create("page.gz", b"first")
    folder.create_or_confirm("page.gz", b"first")
    for write, content in (
        (folder.create, b"first"),
        (folder.create_or_confirm, b"second"),
    ):
        with pytest.raises(FileExistsError):
            write("page.gz", content)
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("page.gz", b"first")
    ]


def test_arbitrary_object_keys_round_trip_without_escaping_landing_area(
    spark, tmp_path
):
    names = [
        "plain.json",
        "../../outside.json",
        "_x.json",
        ".json",
        "a",
        "a/b",
        "a%2Fb",
        "%_x.json",
        "é: [*]?.json",
    ]
    objects_df = frame(
        spark,
        "landed_files",
        [landing_object(name, name * i) for i, name in enumerate(names)],
    )
    landing = LandingArea(spark, str(tmp_path))
    landing.put(objects_df)

    columns = ["object_key", "size_bytes", "body"]
    assert_same_rows(
        landing.read(landing.listing()).select(columns), objects_df.select(columns)
    )
    assert {path.parent for path in tmp_path.rglob("*") if path.is_file()} == {
        tmp_path / landing.folder
    }


def test_listing_is_complete_and_parallelized_by_key_range(
    spark, tmp_path, monkeypatch
):
    landing = LandingArea(spark, str(tmp_path), "pages")
    edge_cases = [
        "!",
        "spending_data_",
        "spending_data_325",
        "spending_data_x",
        "sub/spending_data_5",
        "~é",
    ]
    names = [
        *edge_cases,
        *(f"spending_data_{start}_0.json" for start in range(0, 1000, 10)),
    ]
    for name in names:
        Folder(landing.uri).create(name, b"")
    assert sorted(row["stored_name"] for row in landing.listing().collect()) == sorted(
        names
    )

    monkeypatch.setattr(type(landing.listing()), "repartition", lambda df, _: df)
    files_per_task = (
        landing.listing()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(files_per_task) == 4
        and max(row["count"] for row in files_per_task) < len(names) / 3
    )


def test_latest_version_is_found_without_listing_files(spark, table, monkeypatch):
    monkeypatch.delattr(Folder, "files")
    for version_number in range(1, 40):
        table.commit([], table.latest())
        assert (
            VersionedTable(spark, table.root, table.schema).latest().number
            == version_number
        )


def test_non_utf8_file_has_null_body(spark, tmp_path):
    landing = LandingArea(spark, str(tmp_path), "pages")
    Folder(landing.uri).create("latin.json", '[{"Brnd_Name": "é"}]'.encode("latin-1"))
    assert_same_rows(
        landing.read(landing.listing()).select("object_key", "body"),
        [("pages/latin.json", None)],
    )


def test_every_version_stays_readable(spark, table):
    assert table.read().collect() == []
    first = table.replace(spark.range(2), table.latest(), note=1)
    second = table.append(spark.range(5, 6), first)
    table.replace(spark.range(9, 10), second)
    ids_by_version = [
        sorted(row.id for row in table.read(version).collect())
        for version in table.versions()
    ]
    assert ids_by_version == [[0, 1], [0, 1, 5], [9]]
    assert table.last_noted("note") == 1


def test_failed_write_is_not_committed(spark, table):
    first = table.replace(spark.range(2), table.latest())
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('disk full')) AS id"
            ),
            first,
        )
    assert table.latest() == first
    assert table.read().count() == 2


def test_write_from_stale_version_raises_concurrent_write_error(spark, table):
    base_version = table.latest()
    table.replace(spark.range(1), base_version)
    with pytest.raises(ConcurrentWriteError):
        table.replace(spark.range(2), base_version)
    assert table.read().count() == 1


def test_read_raises_on_corrupt_version_file(table):
    Folder(f"{table.root}/versions").create("0000000001.json", b'{"number": 1, "pa')
    with pytest.raises(ValueError):
        table.read()


@pytest.mark.parametrize(
    "values", [[], [""], ["b]", "[a", 'quote " and\nbreak', "é", *map(str, range(100))]]
)
def test_part_files_concatenate_to_valid_json_array(
    spark, many_tasks, tmp_path, values
):
    path = qualify_path(spark, str(tmp_path / "array"))
    write_json_array(frame(spark, "path string", [(value,) for value in values]), path)
    assert sorted(json.loads("".join(read_json_array(path)))) == sorted(values)


def test_quarantined_rows_are_counted_and_logged(spark, tmp_path, caplog):
    assert write_quarantine(spark.range(0), str(tmp_path), "none") == 0
    assert not caplog.records
    assert write_quarantine(spark.range(3), str(tmp_path), "bad_rows") == 3
    assert "bad rows: 3" in caplog.text
    assert spark.read.parquet(str(tmp_path / "bad_rows")).count() == 3
