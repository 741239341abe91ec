"""Check reports on a small synthetic dataset against hand-computed results, independent of the library's SQL."""

import datetime as dt
import json

import pytest

from spendloom.catalog import QUERIES
from tests.comparing import assert_same_rows
from tests.samples import NAN, START, published, write_tables


def spending_row(brand, manufacturer, year, spending, units, generic="Alphanol"):
    columns = {
        "generic_name": generic,
        "manufacturer_name": manufacturer,
        "total_dosage_units": units,
    }
    return published(brand, spending, str(year), **columns)


def manifest_row(version_id, hours, *paths):
    return (
        version_id,
        START + dt.timedelta(hours=hours),
        json.dumps({"processed_files": paths}),
    )


# Unit prices by year: Brandex is 10, 12 and 15; unbranded Alphanol is 5 and 4; Newex enters the market in 2020 at 2.
SPENDING_ROWS = [
    spending_row("Brandex", "Acme", 2018, 100.0, 10),
    spending_row("Brandex", "Acme", 2019, 240.0, 20),
    spending_row("Brandex", "Acme", 2019, 200.0, 50),
    spending_row("Brandex", "Acme", 2020, 450.0, 30),
    spending_row("Brandex", "Acme", 2021, NAN, 30),
    spending_row("Brandex", "Overall", 2019, 9999.0, 1),
    spending_row("Alphanol", None, 2018, 100.0, 20),
    spending_row("Alphanol", None, 2019, 60.0, 15),
    spending_row("Newex", "Acme", 2020, 50.0, 25, "Betazine"),
]
MANIFESTS = [
    manifest_row(7, 0, "a", "s3://bucket/a", "b"),
    manifest_row(3, 1, "b", "c", "d"),
    (4, START, "{"),
    manifest_row(5, 1, None),
]

EXPECTED = {
    "price_volume_split": [
        ("Acme", "2019", 40.0, 100.0, 0.0, 0.0),
        ("Acme", "2020", 90.0, 120.0, 50.0, 0.0),
        ("Acme", "2021", 0.0, 0.0, 0.0, -500.0),
        (None, "2019", -15.0, -25.0, 0.0, 0.0),
        (None, "2020", 0.0, 0.0, 0.0, -60.0),
    ],
    "chained_price_index": [
        ("branded", "2018", 0, None, 100.0),
        ("branded", "2019", 1, 1.2, 120.0),
        ("branded", "2020", 1, 1.25, 150.0),
        ("unbranded", "2018", 0, None, 100.0),
        ("unbranded", "2019", 1, 0.8, 80.0),
        ("unbranded", "2020", 0, None, None),
        *(
            (segment, year, 0, None, None)
            for segment in ("branded", "unbranded")
            for year in ("2021", "2022")
        ),
    ],
    "sustained_price_rises": [
        ("Brandex", "Alphanol", "Acme", "2018", "2020", 1.5, 190.0)
    ],
    "brand_generic_savings": [
        ("Alphanol", "2018", 5.0, 100.0, 50.0),
        ("Alphanol", "2019", 4.0, 240.0, 160.0),
    ],
    "market_concentration": [
        ("Alphanol", "2018", 200.0, 2, 5000.0, None, 0.5),
        ("Alphanol", "2019", 300.0, 2, 6800.0, "Acme", 0.8),
        ("Alphanol", "2020", 450.0, 1, 10000.0, "Acme", 1.0),
        ("Betazine", "2020", 50.0, 1, 10000.0, "Acme", 1.0),
    ],
    "spending_pareto": [
        ("Brandex", "Alphanol", 790.0, 1, 0.79, "A"),
        ("Alphanol", "Alphanol", 160.0, 2, 0.95, "A"),
        ("Newex", "Betazine", 50.0, 3, 1.0, "C"),
    ],
    "manifest_regressions": [(7, None, 2, 2, 0), (3, 7, 3, 2, 1), (5, 3, 0, 0, 3)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(spark, tmp_path, name):
    tables = write_tables(
        tmp_path, published_spending=SPENDING_ROWS, manifest_versions=MANIFESTS
    )
    assert_same_rows(QUERIES[name](spark, tables), EXPECTED[name])
