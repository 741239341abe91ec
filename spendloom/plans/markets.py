"""Reports on competition among the manufacturers of each generic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.text import is_non_empty
from spendloom.functions.years import find_year_runs
from spendloom.operators.groups import group_by_with_hash_prefix
from spendloom.operators.reshape import for_each_year, long_to_wide, wide_to_long
from spendloom.operators.similarity import overlapping_sets
from spendloom.plans.figures import (
    read_manufacturer_rows,
    filter_positive_spending,
    spending_histories,
)
from spendloom.schema import YEARS

MIN_SHARED_GENERICS = 3

_SELLER_KEY = ("generic_name", "manufacturer_name")


def concentration(products: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and market leader per generic and year from spending histories.

    The index is the sum of squares divided by the squared sum, which avoids a join back to the market totals.
    """
    amounts = for_each_year(
        amount="sum(spending_{year}) FILTER (WHERE spending_{year} > 0)"
    )
    metrics = {
        "spending": "sum(amount_{year})",
        "squares": "sum(amount_{year} * amount_{year})",
        "manufacturer_count": "count(amount_{year})",
        "leader": "min(struct(-zeroifnull(amount_{year}) AS negated_amount, manufacturer_name))",
    }
    sellers = products.groupBy(*_SELLER_KEY).agg(*amounts)
    markets = group_by_with_hash_prefix(sellers, ["generic_name"]).agg(
        *for_each_year(**metrics)
    )
    market_years = wide_to_long(markets, ["generic_name"], list(metrics)).filter(
        "manufacturer_count > 0"
    )
    return market_years.selectExpr(
        "generic_name",
        "year",
        "spending",
        "manufacturer_count",
        "10000 * (squares / (spending * spending)) AS hhi",
        "leader.manufacturer_name AS leader_name",
        "-leader.negated_amount / spending AS leader_share",
    )


def selling_periods(published: DataFrame) -> DataFrame:
    """Return each maximal run of consecutive years in which a manufacturer sells a generic under any brand."""
    sellers = long_to_wide(
        filter_positive_spending(published), _SELLER_KEY, sales="count(*)"
    )
    runs = find_year_runs({year: F.col(f"sales_{year}") > 0 for year in YEARS})
    return sellers.select(
        *_SELLER_KEY, F.posexplode(runs).alias("earlier", "spell")
    ).select(
        *_SELLER_KEY,
        "spell.*",
        (F.col("spell.first_year") > YEARS[0]).alias("is_entry"),
        (F.col("spell.last_year") < YEARS[-1]).alias("is_exit"),
        (F.col("earlier") > 0).alias("is_return"),
    )


def competitor_pairs(
    published: DataFrame, min_overlap: int = MIN_SHARED_GENERICS
) -> DataFrame:
    """Return manufacturer pairs that sell at least ``min_overlap`` of the same generics, with their Jaccard index."""
    sales = filter_positive_spending(published).filter(
        is_non_empty(F.col("manufacturer_name")) & is_non_empty(F.col("generic_name"))
    )
    return overlapping_sets(
        sales.select("manufacturer_name", "generic_name"), min_overlap
    ).selectExpr(
        "owner_a AS manufacturer_a",
        "owner_b AS manufacturer_b",
        "shared AS shared_generics",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report market concentration among manufacturers for each generic and year."""
    return concentration(spending_histories(read_manufacturer_rows(spark, tables_dir)))


def market_entries_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report when manufacturers start, stop and resume selling each generic."""
    return selling_periods(read_manufacturer_rows(spark, tables_dir))


def manufacturer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of competing manufacturers based on the generics they both sell."""
    return competitor_pairs(read_manufacturer_rows(spark, tables_dir))
