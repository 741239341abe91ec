"""Backlog processing in monthly batches. Each commits a version, so an interruption loses at most one month's work."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import finite_or_null
from spendloom.jobs.lake import Lake
from spendloom.jobs.load import LoadReport, load_new_files
from spendloom.plans.landing import unprocessed
from spendloom.sources.pages import with_record_count, filter_page_files
from spendloom.sources.snapshot import Snapshot
from spendloom.workspace import checkpoint, checkpoint_and_measure, empty_dataframe


def _landing_month() -> Column:
    return F.format_string("%04d-%02d", F.year("landed_at"), F.month("landed_at"))


def catch_up(lake: Lake, listing_df: DataFrame | None = None) -> list[LoadReport]:
    """Load unprocessed files in batches by calendar month of ``landed_at``, oldest first."""
    pages_df = filter_page_files(
        lake.landing.listing() if listing_df is None else listing_df,
        lake.landing.folder,
    )
    backlog_df = checkpoint(
        unprocessed(pages_df, lake.manifest.read()).withColumn(
            "month", _landing_month()
        )
    )
    months = sorted(
        row["month"] for row in backlog_df.select("month").distinct().collect()
    )
    return [
        load_new_files(
            lake,
            listing=backlog_df.filter(F.col("month") == month),
            landing_month=month,
        )
        for month in months
    ]


def summarize_monthly_versions(snapshot: Snapshot) -> DataFrame:
    """Return row counts and total finite spending by year for each unexpired monthly version that loaded records."""
    versions_by_month = {
        version.notes["landing_month"]: version
        for version in snapshot.versions()
        if "landing_month" in version.notes
        and version.notes["long_rows"]
        and not snapshot.is_expired(version)
    }
    spending_df = empty_dataframe(
        snapshot.spark, "landing_month string, year string, total_spending float"
    )
    for month, version in versions_by_month.items():
        spending_df = spending_df.union(
            snapshot.read(version).select(F.lit(month), "year", "total_spending")
        )
    spending = F.zeroifnull(F.sum(finite_or_null(F.col("total_spending"))))
    return spending_df.groupBy("landing_month", "year").agg(
        F.count("*").alias("snapshot_rows"), spending.alias("spending")
    )


def retention_report(lake: Lake) -> DataFrame:
    """Report each monthly load's file count, plus its version's row count and total finite spending if ``retained``."""
    snapshot = lake.snapshot
    spark = lake.snapshot.spark
    versions = [
        version for version in snapshot.versions() if "landing_month" in version.notes
    ]
    spending_df = empty_dataframe(
        spark, "snapshot_version bigint, total_spending float"
    )
    months_df = empty_dataframe(
        spark, "snapshot_version bigint, landing_month string, retained boolean"
    )
    for version in versions:
        metadata = (
            version.number,
            version.notes["landing_month"],
            not snapshot.is_expired(version),
        )
        months_df = months_df.union(
            spark.range(0, 1, numPartitions=1).select(*map(F.lit, metadata))
        )
        if not snapshot.is_expired(version):
            spending_df = spending_df.union(
                snapshot.read(version).select(F.lit(version.number), "total_spending")
            )
    spending = F.zeroifnull(F.sum(finite_or_null(F.col("total_spending")))).alias(
        "spending"
    )
    totals_df = spending_df.groupBy("snapshot_version").agg(
        F.count("*").alias("snapshot_rows"), spending
    )
    file_counts_df = (
        lake.manifest.read()
        .groupBy("snapshot_version")
        .agg(F.count("*").alias("files_processed"))
    )
    report_df = months_df.join(file_counts_df, "snapshot_version").join(
        totals_df, "snapshot_version", "left"
    )
    return report_df.select(
        "landing_month", "files_processed", "retained", "snapshot_rows", "spending"
    )


def snapshot_version_expiry(
    spark: SparkSession, tables_dir: str, out: str | None = None, keep: int = 1
) -> DataFrame:
    """Load pages by month, expire all but the latest versions before the final load, and return a retention report."""
    lake = Lake.over_landed_files(spark, tables_dir, out)
    non_empty_df = (
        with_record_count(lake.landing.pages())
        .filter("record_count > 0")
        .select("object_key")
    )
    pages_df, stats = checkpoint_and_measure(
        lake.landing.listing().join(non_empty_df, "object_key", "left_semi"),
        last_month=F.max(_landing_month()),
    )
    catch_up(lake, pages_df.filter(_landing_month() < stats["last_month"]))
    if lake.snapshot.last_noted("landing_month") != stats["last_month"]:
        lake.snapshot.expire(keep)
    catch_up(lake, pages_df)
    return retention_report(lake)
