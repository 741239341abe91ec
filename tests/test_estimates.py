"""Tests that approximate reports match the exact results within their error bounds."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from spendloom.common_sql import DEDUPED_PRICES_CTE
from spendloom.plans.prices import PERCENTILES, approx_price_quantiles
from spendloom.plans.spending import approx_distinct_drugs, estimate_portfolio_sizes
from spendloom.plans.words import approx_frequent_words
from tests.comparing import duckdb_over


@pytest.fixture(params=["generated_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_drugs(spark, tables):
    drugs_by_manufacturer_year = defaultdict(list)
    query = """SELECT manufacturer_name, year, brand_name, generic_name FROM published_spending
               WHERE isfinite(total_spending) AND total_spending > 0"""
    for row in duckdb_over(tables).sql(query).fetchall():
        drugs_by_manufacturer_year[row[:2]].append(row[2:])

    estimates = {
        row[:2]: row[2:] for row in approx_distinct_drugs(spark, tables).collect()
    }
    assert estimates.keys() == drugs_by_manufacturer_year.keys()
    for key, drugs in drugs_by_manufacturer_year.items():
        assert estimates[key] == (
            len(drugs),
            pytest.approx(len(set(drugs)), rel=0.05, abs=1),
        )


def test_distinct_drugs_at_high_cardinality(spark):
    spending_df = spark.range(1_000_000).selectExpr(
        "string(id DIV 2) AS brand_name",
        "string(NULL) AS generic_name",
        "'Acme' AS manufacturer_name",
        "'2018' AS year",
        "float(1) AS total_spending",
    )
    assert estimate_portfolio_sizes(spending_df).first()[2:] == (
        1_000_000,
        pytest.approx(500_000, rel=0.03),
    )


def test_price_percentiles(spark, tables):
    query = (
        f"WITH {DEDUPED_PRICES_CTE} SELECT year, list(price) FROM prices GROUP BY year"
    )
    prices = dict(duckdb_over(tables).sql(query).fetchall())
    estimates = sorted(approx_price_quantiles(spark, tables).collect())

    assert [row[:2] for row in estimates] == list(product(sorted(prices), PERCENTILES))
    assert estimates == sorted(
        estimates, key=lambda row: (row["year"], row["approx_price"])
    )
    for year, percentile, count, estimate in estimates:
        rank = percentile * count / 100
        tolerance = 0.005 * count + 1
        assert count == len(prices[year]) and estimate in prices[year]
        assert sum(price < estimate for price in prices[year]) <= rank + tolerance
        assert sum(price <= estimate for price in prices[year]) >= rank - tolerance


def test_frequent_words(spark, tables):
    texts = (
        duckdb_over(tables)
        .sql("SELECT text FROM documents WHERE text IS NOT NULL")
        .fetchall()
    )
    counts = Counter(word for (text,) in texts for word in text.split(" "))
    total = counts.total()
    estimates = approx_frequent_words(spark, tables).collect()

    assert {word for word, count in counts.items() if count >= 0.002 * total} <= {
        row["word"] for row in estimates
    }
    for word, estimate, total_words in estimates:
        assert total_words == total and counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.0005 * total
