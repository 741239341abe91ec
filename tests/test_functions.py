"""Edge-case tests for column functions. The malformed values, file names and JSON strings are synthetic."""

import datetime as dt
import json
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendloom.functions import casts, object_keys
from spendloom.functions.json_text import parse_object_array, quote_numbers
from spendloom.functions.numbers import MAGNITUDE_BANDS, pack_sort_key, magnitude_band
from spendloom.functions.text import fold
from spendloom.functions.years import find_year_runs
from spendloom.sources import manifests
from tests.conftest import session_settings
from tests.samples import INF, NAN, frame


def evaluate(spark, column_fn, values, data_type="string"):
    df = frame(spark, f"place int, value {data_type}", enumerate(values))
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert repr(dict(zip(cases, evaluate(spark, column_fn, cases, data_type)))) == repr(
        cases
    )


NON_NUMERIC_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "abc",
        "1,234",
        "$5",
        "-",
        ".",
        "12abc",
        "12.3.4",
        "1 2",
        "1d",
        "1e",
    ]
)
NON_NUMERIC_CASES |= dict.fromkeys(
    [
        "1.5f",
        "0x1F",
        "0x1p3",
        "١٢",
        "\u00a012",
        "12\u2028",
        "\x0112",
        "nan",
        "inf",
        "1_000",
    ]
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_do_not_depend_on_ansi_mode(spark, ansi):
    floats = {
        " 12 ": 12.0,
        "\t7.5\x0b\f\r\n": 7.5,
        "1.2E+03": 1200.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1234567.89": 1234567.875,
    }
    floats |= {"NaN": NAN, " Infinity": INF, "-Infinity": -INF, "1e50": INF, "-0": -0.0}
    ints = {
        " 12\n": 12,
        "-12.9": -12,
        ".5": 0,
        "-.5": 0,
        "7.": 7,
        "+5": 5,
        "0" * 30 + "7": 7,
        "0." + "9" * 40: 0,
    }
    ints |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
        "1e3": None,
        "NaN": None,
    }
    booleans = dict.fromkeys(["t", "TRUE", " Y ", "yes", "1"], True)
    booleans |= dict.fromkeys(["F", "false", "n", "No", "0"], False)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, casts.to_float, floats | NON_NUMERIC_CASES)
        assert_maps(spark, casts.to_int, ints | NON_NUMERIC_CASES)
        assert_maps(
            spark,
            casts.to_boolean,
            booleans | dict.fromkeys(["2", "1.0", "01", "yeſ"]) | NON_NUMERIC_CASES,
        )


def test_decimal_casts_are_exact(spark):
    cases = {
        "1234567.89": "1234567.89",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.00499" + "9" * 50: "0.00",
    }
    cases |= {" 7. ": "7.00", "+.5": "0.50"}
    cases |= {
        "1.2345E+2": "123.45",
        "0e99": "0.00",
        "1e-99999999999": "0.00",
        "9" * 18 + ".994": "9" * 18 + ".99",
    }
    out_of_range = dict.fromkeys(
        ["9" * 18 + ".995", "1e18", "1e99999999999", "NaN", "Infinity"]
    )
    expected = (
        {text: Decimal(value) for text, value in cases.items()}
        | out_of_range
        | NON_NUMERIC_CASES
    )
    assert_maps(spark, lambda column: casts.to_decimal(column, 20, 2), expected)


def test_parses_end_offset_from_file_name(spark):
    cases = {
        "a/spending_data_0_1000_2025-02-14.json": 1000,
        "a_b_c_7/spending_data_0_5.json.tmp": 5,
        "spending_data_x_ +12 .json": 12,
        "spending_data_0_-3": -3,
        "spending_data_0_9223372036854775807": 2**63 - 1,
    }
    malformed = [
        "spending_data_x.json",
        "spending_data_1_zz_d.json",
        f"spending_data_0_{2**63}",
        "a_b_c_\t1",
    ]
    assert_maps(spark, object_keys.claimed_end, cases | dict.fromkeys(malformed))


def test_parses_date_from_file_name(spark):
    dates = {"2024-02-29": dt.date(2024, 2, 29)} | dict.fromkeys(
        ["2025-02-29", "2025-13-01", "0000-01-01", "25-1-1"]
    )
    assert_maps(
        spark,
        object_keys.named_date,
        {f"spending_data_0_1_{text}.json": date for text, date in dates.items()},
    )


def test_is_page_file_matches_only_json_directly_under_prefix(spark):
    cases = {
        "in/a.json": True,
        "in/.json": True,
        "in/a.JSON": False,
        "in/sub/a.json": False,
        "within/a.json": False,
    }
    assert_maps(spark, lambda key: object_keys.is_page_file(key, "in/"), cases)


def parse_with_python(text):
    """Parse a JSON array of flat objects into dicts of strings, or return None if it is not an array of objects."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        records = json.loads(
            text, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return None
    return [
        {
            name: json.dumps(value) if isinstance(value, bool) else value
            for name, value in r.items()
        }
        for r in records
    ]


def test_page_parsing_matches_strict_json_parser(spark):
    valid_json = r'[{"a": "x\"y: 1.50,\\", "b": 1.50, "c": null}, {"a": -0, "b":1E+3, "c": true, "\u00e9": "\n"}, {}]'
    rng = random.Random(3)
    mutations = [valid_json[:length] for length in range(len(valid_json))]
    for position in (rng.randrange(len(valid_json) + 1) for _ in range(1500)):
        token = rng.choice([*"[]{}\",:\\ \t\n'0-.e", "", "null"])
        mutations.append(
            valid_json[:position] + token + valid_json[position + rng.randint(0, 1) :]
        )
    edge_cases = [
        "[]",
        " [ ] ",
        "{}",
        "null",
        "[null]",
        "[[]]",
        "[]]",
        "[][]",
        '[],"x":[]',
        "[]}}",
    ]
    edge_cases += ['[{"a": NaN}]', "[{1: 2.0}]"]
    texts = [valid_json, *mutations, *edge_cases]
    parsed = evaluate(
        spark,
        lambda text: parse_object_array(quote_numbers(text), "map<string,string>"),
        texts,
    )
    counts = evaluate(
        spark, lambda text: F.array_size(parse_object_array(text, "struct<>")), texts
    )
    for text, records, count in zip(texts, parsed, counts):
        assert records == parse_with_python(text), text
        assert count == (None if records is None else len(records)), text


def test_unquoted_numbers_preserve_formatting_in_full_page(spark):
    text = (
        "["
        + ",".join(
            ['{"long": "' + r"\"" * 2000 + '"}'] * 1000 + ['{"a": 1.10}'] * 20000
        )
        + "]"
    )
    [records] = evaluate(
        spark,
        lambda body: parse_object_array(quote_numbers(body), "struct<a:string>"),
        [text],
    )
    assert [record["a"] for record in records] == [None] * 1000 + ["1.10"] * 20000


def test_manifest_parsing_keeps_only_string_entries(spark):
    key_cases = {
        '{"processed_files": ["s3a://b/k", "k", "K", null, 1, ["x"], "/k", "s3://b/s3://c/k"], "more": 1}': [
            *("k", "K", "/k", "s3://c/k")
        ],
        '{"processed_files": []}': [],
    }
    assert_maps(
        spark,
        manifests.keys_in_manifest,
        key_cases | dict.fromkeys(["{}", '{"processed_files": "k"}', '["k"]']),
    )
    readability_cases = {
        "{}": True,
        '{"processed_files": 3}': True,
        "[{}]": False,
        "{} {}": False,
        '{"a": 1': False,
        "": False,
    }
    assert_maps(spark, manifests.is_readable, readability_cases)


def test_fold_keeps_letters_and_decimal_digits(spark):
    cases = {
        " Acme, Inc.*": "acmeinc",
        "SANTÉ\u00a0٣": "santé٣",
        "Sante\u0301²": "sante",
        "*": "",
        None: None,
    }
    assert_maps(spark, fold, cases)


def test_finds_consecutive_year_ranges(spark):
    def format_year_runs(flags):
        runs = find_year_runs(
            {
                str(2018 + index): F.substring(flags, index + 1, 1) == "x"
                for index in range(5)
            }
        )
        return F.transform(
            runs, lambda run: F.concat_ws("-", run["first_year"], run["last_year"])
        )

    assert_maps(
        spark,
        format_year_runs,
        {
            "xx.xx": ["2018-2019", "2021-2022"],
            "..x..": ["2020-2020"],
            ".....": [],
            None: [],
        },
    )


def test_every_finite_float_has_a_magnitude_band(spark):
    assert set(
        evaluate(spark, magnitude_band, [0.0, 1e-45, -1e-7, 1.0, -3.4e38], "float")
    ) <= set(MAGNITUDE_BANDS)


def test_packed_sort_key_orders_adjacent_floats_then_counts(spark):
    rng = random.Random(5)
    around_powers_of_two = [
        exponent * 2**23 + step for exponent in range(1, 255) for step in (-2, 0)
    ]
    bit_patterns = [
        1,
        255 * 2**23 - 2,
        *around_powers_of_two,
        *(rng.randrange(1, 254 * 2**23) for _ in range(500)),
    ]
    floats = (
        np.array(
            sorted({*bit_patterns, *(bits + 1 for bits in bit_patterns)}),
            dtype=np.uint32,
        )
        .view(np.float32)
        .tolist()
    )
    pairs_df = frame(
        spark,
        "value float, count int",
        [(value, count) for value in floats for count in (1, 2**31 - 1)],
    )
    sort_keys = [
        row[2]
        for row in sorted(
            pairs_df.select(
                "*", pack_sort_key(F.col("value"), F.col("count"))
            ).collect()
        )
    ]
    assert sort_keys == sorted(set(sort_keys))
