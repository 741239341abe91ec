"""Imputation of beneficiary counts suppressed in the source data.

Annual claims per patient depend on the drug and are stable over time, so the count can be estimated from claims.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import clamp, positive_or_null
from spendloom.models.series import (
    figure,
    get_log_series,
    series_median,
    subtract_series,
    with_log_metrics,
)
from spendloom.operators.joins import lookup
from spendloom.schema import YEARS
from spendloom.sources.tables import read_table
from spendloom.workspace import checkpoint_and_measure


def estimate_beneficiaries(records: DataFrame) -> DataFrame:
    """Estimate beneficiaries for each record with latest-year claims as claims times its beneficiaries-per-claim ratio.

    The ratio is the record's median over prior years, falling back to the mean for the same generic and then to the
    global mean, all on a log scale. The actual latest-year count is returned for comparison only.
    """
    *prior_years, latest_year = YEARS
    log_ratios = subtract_series(
        get_log_series("total_beneficiaries", prior_years),
        get_log_series("total_claims", prior_years),
    )
    features = with_log_metrics(
        records, ["total_beneficiaries", "total_claims"], prior_years
    ).select(
        "row_offset",
        "gnrc_name",
        figure("total_claims", latest_year).alias("total_claims"),
        figure("total_beneficiaries", latest_year).alias("actual"),
        # Cast to decimal so that sums are exact and means do not depend on row order.
        series_median(log_ratios).cast("decimal(8,6)").alias("own_share"),
    )
    features, global_stats = checkpoint_and_measure(
        features, share=F.zeroifnull(F.avg("own_share")).cast("double")
    )
    generic_means = features.groupBy("gnrc_name").agg(
        F.avg("own_share").alias("generic_share")
    )

    claims = F.col("total_claims")
    estimate = claims * F.exp(
        F.coalesce("own_share", "generic_share", F.lit(global_stats["share"]))
    )
    return lookup(features.filter(claims > 0), generic_means, ["gnrc_name"]).select(
        "row_offset",
        claims,
        positive_or_null(F.col("actual")).alias("actual_beneficiaries"),
        clamp(estimate, 1.0, claims).alias("estimated_beneficiaries"),
    )


def beneficiary_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the latest year's beneficiaries from claims and prior years, to fill gaps in per-patient metrics."""
    return estimate_beneficiaries(read_table(spark, tables_dir, "source_records"))
