"""Reports on unit price trends, comparisons and spending impact, all built from price histories."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.numbers import total
from spendloom.functions.text import is_non_empty
from spendloom.functions.years import find_year_runs
from spendloom.operators.joins import lookup
from spendloom.operators.median import with_group_median
from spendloom.operators.reshape import (
    for_each_year,
    wide_to_long,
    with_previous_year,
    yearly_column_names,
)
from spendloom.plans.figures import (
    price_histories,
    read_manufacturer_rows,
    yearly_prices,
)
from spendloom.schema import DRUG, PRODUCT, PRODUCT_YEAR, YEARS
from spendloom.workspace import checkpoint

SHARP_RISE = 1.08
OUTLIER_FACTOR = 4
MIN_PEERS = 5
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The rank error of an approximate percentile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def _year_over_year_pairs(prices: DataFrame) -> DataFrame:
    """Pair each product's yearly metrics with the prior year's (``previous_*``), where either year has a price."""
    metrics = ["spending", "units", "price"]
    paired_metrics = [*metrics, *(f"previous_{metric}" for metric in metrics)]
    pairs = wide_to_long(
        with_previous_year(prices, metrics), PRODUCT, paired_metrics, YEARS[1:]
    )
    return pairs.filter("price IS NOT NULL OR previous_price IS NOT NULL")


def _filter_named_drugs(prices: DataFrame) -> DataFrame:
    return prices.filter(
        is_non_empty(F.col("brand_name")) & is_non_empty(F.col("generic_name"))
    )


def spending_bridge(prices: DataFrame) -> DataFrame:
    """Decompose each manufacturer's year-over-year spending change into price, volume, entry and exit effects."""
    manufacturer_years = _year_over_year_pairs(prices).groupBy(
        "manufacturer_name", "year"
    )
    return manufacturer_years.agg(
        F.expr("sum(zeroifnull((price - previous_price) * units)) AS price_effect"),
        F.expr(
            "sum(zeroifnull((units - previous_units) * previous_price)) AS volume_effect"
        ),
        F.expr("sum(if(previous_price IS NULL, spending, 0)) AS entry_effect"),
        F.expr("sum(if(price IS NULL, -previous_spending, 0)) AS exit_effect"),
    )


def price_index(prices: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres index (base 100) for branded and unbranded drugs, null once a link is missing."""
    matched = _year_over_year_pairs(prices).filter(
        "price IS NOT NULL AND previous_price IS NOT NULL"
    )
    baskets = matched.selectExpr(
        "if(brand_name = generic_name, 'unbranded', 'branded') AS segment",
        "year",
        "price * previous_units AS repriced",
        "previous_spending AS spent",
    )
    spine = ", ".join(
        f"('{segment}', '{year}', NULL, NULL)"
        for segment in ("branded", "unbranded")
        for year in YEARS
    )
    links = (
        baskets.union(prices.sparkSession.sql(f"VALUES {spine}"))
        .groupBy("segment", "year")
        .agg(
            F.count("spent").alias("matched_products"),
            (F.sum("repriced") / F.sum("spent")).alias("link"),
        )
    )
    running_window = Window.partitionBy("segment").orderBy("year")
    factor = F.when(F.col("year") == YEARS[0], 100.0).otherwise(F.col("link"))
    is_chain_complete = F.bool_and(factor.isNotNull()).over(running_window)
    return links.withColumn(
        "price_index", F.when(is_chain_complete, F.product(factor).over(running_window))
    )


def price_rise_runs(prices: DataFrame, rise_factor: float = SHARP_RISE) -> DataFrame:
    """Find each product's maximal runs of two or more years with a year-over-year price ratio above ``rise_factor``."""
    price_cols = {year: F.col(f"price_{year}") for year in YEARS}
    rise_flags = {
        year: price_cols[year] > rise_factor * price_cols[previous]
        for previous, year in pairwise(YEARS)
    }
    price_by_year = F.map_from_arrays(F.lit(list(YEARS)), F.array(*price_cols.values()))
    runs = (
        prices.select("*", F.inline(find_year_runs(rise_flags)))
        .filter("last_year > first_year")
        .selectExpr("*", "string(int(first_year) - 1) AS base_year")
        .withColumn("base_price", price_by_year[F.col("base_year")])
    )
    extra_spending_sql = "if('{year}' BETWEEN first_year AND last_year, units_{year} * (price_{year} - base_price), 0)"
    return runs.select(
        *PRODUCT,
        "base_year",
        "last_year",
        (price_by_year[F.col("last_year")] / F.col("base_price")).alias("price_factor"),
        total(
            F.expr(extra_spending_sql.format(year=year)) for year in rise_flags
        ).alias("extra_spending"),
    )


def substitution_savings(prices: DataFrame) -> DataFrame:
    """Compute branded spending above the unbranded price for each generic and year with both kinds of sales."""
    named = checkpoint(
        _filter_named_drugs(prices).select(
            *DRUG, *yearly_column_names("spending"), *yearly_column_names("units")
        )
    )
    unbranded = named.filter("brand_name = generic_name").groupBy("generic_name")
    unbranded_prices = unbranded.agg(
        *for_each_year(price="sum(spending_{year}) / sum(units_{year})")
    )
    branded = lookup(
        named.filter("brand_name != generic_name"), unbranded_prices, ["generic_name"]
    )
    aggregations = {
        "unbranded_price": "max(price_{year})",
        "branded_spending": "sum(spending_{year})",
        "possible_saving": "sum(greatest(spending_{year} - units_{year} * price_{year}, 0))",
    }
    generics = branded.groupBy("generic_name").agg(*for_each_year(**aggregations))
    return (
        wide_to_long(generics, ["generic_name"], list(aggregations))
        .dropna()
        .select("generic_name", "year", *aggregations)
    )


def price_outliers(
    prices: DataFrame, factor: float = OUTLIER_FACTOR, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Find prices more than ``factor`` times above or below the exact median for their drug and year."""
    rows = yearly_prices(
        checkpoint(
            _filter_named_drugs(prices).select(*PRODUCT, *yearly_column_names("price"))
        )
    )
    with_median = with_group_median(
        rows, [*DRUG, "year"], "price", row_id="manufacturer_name"
    )
    price = F.col("price")
    median = F.col("median")
    peer_count = F.col("size")
    direction = F.when(price > factor * median, "high").when(
        price < median / factor, "low"
    )
    return with_median.filter((peer_count >= min_peers) & direction.isNotNull()).select(
        *PRODUCT_YEAR,
        price,
        median.alias("median_price"),
        peer_count.alias("peer_count"),
        direction.alias("direction"),
    )


def price_percentiles(prices: DataFrame) -> DataFrame:
    """Approximate the ``PERCENTILES`` of each year's unit prices using mergeable, bounded-size quantile sketches."""
    estimates = F.percentile_approx(
        "price", [percentile / 100 for percentile in PERCENTILES], _QUANTILE_ACCURACY
    )
    by_year = (
        yearly_prices(prices)
        .groupBy("year")
        .agg(F.count("*").alias("product_count"), estimates.alias("estimates"))
    )
    by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    rows = by_year.select(
        "year",
        "product_count",
        F.explode(by_percentile).alias("percentile", "approx_price"),
    )
    return rows.select("year", "percentile", "product_count", "approx_price")


def read_price_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read manufacturer-level product price histories from the ``published_spending`` table."""
    return price_histories(read_manufacturer_rows(spark, tables_dir))


def price_volume_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute each manufacturer's yearly spending change to price, volume, new products and withdrawn products."""
    return spending_bridge(read_price_histories(spark, tables_dir))


def chained_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a unit price index for branded and unbranded drugs, controlling for changes in product mix."""
    return price_index(read_price_histories(spark, tables_dir))


def sustained_price_rises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List products whose unit price rose sharply in consecutive years, with the resulting extra spending."""
    return price_rise_runs(read_price_histories(spark, tables_dir))


def brand_generic_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the potential savings from buying branded units at the unbranded price of the same generic."""
    return substitution_savings(read_price_histories(spark, tables_dir))


def unit_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find manufacturers whose unit price is an outlier among peers for the same drug and year."""
    return price_outliers(read_price_histories(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distribution of unit prices over all products in each year."""
    return price_percentiles(read_price_histories(spark, tables_dir))
