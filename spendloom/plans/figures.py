"""Base metrics for the analyses, deduplicated to one value per product and year.

Metrics are returned as wide-format *histories*: one row per product or drug, with ``{metric}_{year}`` columns that
are null for missing years. Names are shuffled once instead of once per year, and comparing years needs no window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import pack_sort_key, is_finite, is_positive
from spendloom.operators.reshape import for_each_year, long_to_wide, wide_to_long
from spendloom.schema import DRUG, OVERALL, PRODUCT
from spendloom.sources.tables import read_table


def manufacturer_rows(rows: DataFrame) -> DataFrame:
    """Drop drug-level total rows to avoid double counting. Rows with a null manufacturer are kept."""
    manufacturer = F.col("manufacturer_name")
    return rows.filter(manufacturer.isNull() | (manufacturer != OVERALL))


def read_manufacturer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``published_spending`` table, excluding drug-level totals."""
    return manufacturer_rows(read_table(spark, tables_dir, "published_spending"))


def filter_finite_spending(published: DataFrame) -> DataFrame:
    """Keep rows with finite spending."""
    return published.filter(is_finite(F.col("total_spending")))


def filter_positive_spending(published: DataFrame) -> DataFrame:
    """Keep rows with finite, positive spending."""
    return published.filter(is_positive(F.col("total_spending")))


def spending_histories(published: DataFrame) -> DataFrame:
    """Return each product's maximum finite ``spending`` per year."""
    return long_to_wide(
        filter_finite_spending(published), PRODUCT, spending="max(total_spending)"
    )


def claim_histories(published: DataFrame) -> DataFrame:
    """Return each product's yearly ``spending`` and ``claims`` from its top row by spending, then claims."""
    deduped = long_to_wide(
        published, PRODUCT, kept="max(struct(total_spending, total_claims))"
    )
    metrics = for_each_year(
        spending="kept_{year}.total_spending", claims="kept_{year}.total_claims"
    )
    return deduped.select(*PRODUCT, *metrics)


def price_histories(published: DataFrame) -> DataFrame:
    """Return each product's yearly ``spending``, ``units`` and ``price`` from its top sale by spending, then units."""
    sort_key = pack_sort_key(F.col("total_spending"), F.col("total_dosage_units"))
    sales = (
        filter_positive_spending(published)
        .filter("total_dosage_units > 0")
        .withColumn("rank", sort_key)
    )
    deduped = long_to_wide(
        sales,
        PRODUCT,
        spending="max(double(total_spending))",
        units="max_by(total_dosage_units, rank)",
    )
    return deduped.select("*", *for_each_year(price="spending_{year} / units_{year}"))


def drug_histories(products: DataFrame) -> DataFrame:
    """Sum product histories into yearly ``spending`` per drug."""
    return products.groupBy(*DRUG).agg(*for_each_year(spending="sum(spending_{year})"))


def yearly_prices(prices: DataFrame) -> DataFrame:
    """Unpivot price histories to one row per product and ``year`` with a non-null ``price``."""
    return wide_to_long(prices, PRODUCT, ["price"]).filter("price IS NOT NULL")
