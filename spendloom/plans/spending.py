"""Spending reports: totals, top drugs by spending, yearly trends and spending concentration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.numbers import positive_or_null, sum_non_null
from spendloom.operators.joins import lookup
from spendloom.operators.reshape import (
    for_each_year,
    wide_to_long,
    with_previous_year,
    yearly_column_names,
)
from spendloom.operators.split_window import SplitWindow, group_sum, sum_before
from spendloom.operators.surrogate_keys import name_hash
from spendloom.plans.figures import (
    claim_histories,
    drug_histories,
    read_manufacturer_rows,
    filter_positive_spending,
    spending_histories,
    filter_finite_spending,
)
from spendloom.schema import DRUG, YEARS
from spendloom.sources.tables import read_table
from spendloom.workspace import checkpoint

TOP_DRUGS = 25
# A drug is in tier A or B if the higher-ranked drugs account for less than this share of total spending.
TIER_A_SHARE, TIER_B_SHARE = 0.80, 0.95
# 2^14 buckets give a standard error of 0.8% in at most 16 KB; small sets use far less memory and are nearly exact.
_SKETCH_BITS = 14


def _rollup_drug_totals(
    drugs: DataFrame, keys: list[str], yearly_grain: str, overall_grain: str
) -> DataFrame:
    """Aggregate histories by year and across all years. Each drug must appear at most once per grouping key."""
    totals = drugs.groupBy(*keys).agg(
        *for_each_year(spending="sum(spending_{year})", claims="sum(claims_{year})"),
        *for_each_year(drug_count="count(spending_{year})"),
        F.count("*").alias("drug_count_all"),
    )
    totals = totals.withColumns(
        {
            f"{name}_all": sum_non_null(yearly_column_names(name))
            for name in ("spending", "claims")
        }
    )
    long_df = wide_to_long(
        totals, keys, ["spending", "claims", "drug_count"], [*YEARS, "all"]
    ).filter("drug_count > 0")
    year = F.nullif("year", F.lit("all"))
    return long_df.withColumns(
        {
            "year": year,
            "grain": F.when(year.isNull(), overall_grain).otherwise(yearly_grain),
        }
    )


def dashboard_totals(products: DataFrame) -> DataFrame:
    """Aggregate claim histories into spending, claims and drug counts over the cube of manufacturer and year."""
    drugs = products.groupBy(*DRUG).agg(
        *for_each_year(spending="sum(spending_{year})", claims="sum(claims_{year})")
    )
    by_manufacturer = _rollup_drug_totals(
        products, ["manufacturer_name"], "manufacturer_year", "manufacturer"
    )
    totals = by_manufacturer.unionByName(
        _rollup_drug_totals(drugs, [], "year", "all"), allowMissingColumns=True
    )
    return totals.select(
        "grain", "manufacturer_name", "year", "spending", "claims", "drug_count"
    )


def top_drugs_by_spending(drugs: DataFrame, top_n: int = TOP_DRUGS) -> DataFrame:
    """Return each year's ``top_n`` drugs by spending from drug histories, with their share of the yearly total.

    Spark applies the rank limit in every task before the shuffle, so no partition receives a whole year of rows.
    """
    long_df = wide_to_long(drugs, DRUG, ["spending"]).filter("spending IS NOT NULL")
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("spending"), *DRUG)
    )
    top_drugs = long_df.withColumn("spending_rank", rank).filter(
        F.col("spending_rank") <= top_n
    )
    yearly_totals = long_df.groupBy("year").agg(
        F.sum("spending").alias("year_spending")
    )
    share = F.try_divide("spending", "year_spending").alias("year_share")
    return top_drugs.join(F.broadcast(yearly_totals), "year").select(
        "year", "spending_rank", *DRUG, "spending", share
    )


def spending_trends(drugs: DataFrame) -> DataFrame:
    """Return yearly spending from drug histories, with previous-calendar-year spending, growth and a running total."""
    running_totals = {
        f"running_{year}": sum_non_null(yearly_column_names("spending", YEARS[:n]))
        for n, year in enumerate(YEARS, 1)
    }
    wide_df = with_previous_year(drugs, ["spending"]).withColumns(running_totals)
    long_df = wide_to_long(
        wide_df, DRUG, ["spending", "previous_spending", "running"]
    ).filter("spending IS NOT NULL")
    return long_df.select(
        *DRUG,
        "year",
        "spending",
        "previous_spending",
        (F.col("spending") / positive_or_null(F.col("previous_spending"))).alias(
            "growth_factor"
        ),
        F.col("running").alias("running_spending"),
    )


def spending_tiers(drugs: DataFrame) -> DataFrame:
    """Return the rank, cumulative share and tier of each drug whose history has positive total spending.

    Running totals are computed over partitions of the distinct amounts, which avoids a global window and gives ties
    the same result.
    """
    totals = checkpoint(
        drugs.select(
            *DRUG, sum_non_null(yearly_column_names("spending")).alias("spending")
        ).filter("spending > 0")
    )
    amount = F.col("spending") * F.col("drugs")
    running_totals = SplitWindow([], [F.desc("spending")]).apply(
        totals.groupBy("spending").agg(F.count("*").alias("drugs")),
        drugs_above=sum_before(F.col("drugs")),
        above=sum_before(amount),
        everything=group_sum(amount),
    )
    preceding_total = F.col("above")
    grand_total = F.col("everything")
    tier = (
        F.when(preceding_total < TIER_A_SHARE * grand_total, "A")
        .when(preceding_total < TIER_B_SHARE * grand_total, "B")
        .otherwise("C")
    )
    return lookup(totals, running_totals, ["spending"]).select(
        *DRUG,
        "spending",
        (F.col("drugs_above") + 1).alias("spending_rank"),
        F.least((preceding_total + amount) / grand_total, F.lit(1.0)).alias(
            "cumulative_share"
        ),
        tier.alias("tier"),
    )


def estimate_portfolio_sizes(published: DataFrame) -> DataFrame:
    """Estimate distinct drugs sold per manufacturer and year with HyperLogLog. Only sketches are shuffled."""
    approx_drugs = F.hll_sketch_estimate(
        F.hll_sketch_agg(name_hash(DRUG), _SKETCH_BITS)
    )
    grouped = filter_positive_spending(published).groupBy("manufacturer_name", "year")
    return grouped.agg(
        F.count("*").alias("row_count"), approx_drugs.alias("approx_drugs")
    )


def _read_drug_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drug_histories(spending_histories(read_manufacturer_rows(spark, tables_dir)))


def spending_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return dashboard totals of spending, claims and drugs by manufacturer and year, with subtotals."""
    return dashboard_totals(
        claim_histories(
            filter_finite_spending(read_manufacturer_rows(spark, tables_dir))
        )
    )


def top_drugs_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each year's top 25 drugs by spending and their share of the yearly total."""
    return top_drugs_by_spending(_read_drug_histories(spark, tables_dir))


def drug_yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each drug's yearly spending, year-over-year growth and running total."""
    return spending_trends(_read_drug_histories(spark, tables_dir))


def spending_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank drugs by total spending across all years for a Pareto analysis."""
    return spending_tiers(_read_drug_histories(spark, tables_dir))


def approx_distinct_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many distinct drugs each manufacturer sells per year, without deduplicating the table first."""
    return estimate_portfolio_sizes(read_table(spark, tables_dir, "published_spending"))
