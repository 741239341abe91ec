"""Landing area monitors. They use no watermarks, because files and reports that arrive weeks late must still count."""

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.sources.manifests import reported_files
from spendloom.sources.pages import with_record_count, filter_page_files
from spendloom.sources.reports import output_folder
from spendloom.sources.versioned import Version, VersionedTable
from spendloom.streaming.running import replay_table, start_versioned_sink

VOLUME_SCHEMA = "landing_date date, file_count bigint, total_bytes bigint, unreadable_files bigint, record_count bigint"
ALERTS_SCHEMA = "object_key string, landed_at timestamp_ntz, due_at timestamp_ntz"
LOAD_DEADLINE = dt.timedelta(hours=24)


def start_daily_volume(
    pages: DataFrame, volume: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Publish file, byte and record counts by landing date after each micro-batch. State holds one row per day."""
    by_date = with_record_count(pages).groupBy(
        F.to_date("landed_at").alias("landing_date")
    )
    daily_volume_df = by_date.agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.isnull("record_count")).alias("unreadable_files"),
        F.sum(F.zeroifnull("record_count")).alias("record_count"),
    )
    return start_versioned_sink(
        daily_volume_df, volume, volume.replace, "complete", every
    )


def _landings_reported_on_time(
    landings_df: DataFrame, reports_df: DataFrame, deadline: dt.timedelta
) -> DataFrame:
    """Return a stream of the landed files that were reported between their ``landed_at`` and ``due_at``.

    Events are grouped into tumbling windows as long as the deadline, so a file's interval spans the end of one window
    and the start of the next. Only the first and last report in each window matter, which allows an aggregation
    instead of a stream-stream join: repeated reports are combined before the shuffle, and each file keeps one state
    entry per window.
    """
    bounds_df = landings_df.withColumn("at", F.explode(F.array("landed_at", "due_at")))
    events_df = bounds_df.unionByName(
        reports_df.withColumn("at", F.col("ended_at")), allowMissingColumns=True
    )
    windowed_df = events_df.groupBy(
        "object_key", F.window("at", f"{deadline.total_seconds():f} seconds")
    ).agg(
        F.max("landed_at").alias("landed_at"),
        F.max("due_at").alias("due_at"),
        F.min("ended_at").alias("first_report"),
        F.max("ended_at").alias("last_report"),
    )
    is_on_time = "first_report BETWEEN landed_at AND due_at OR last_report BETWEEN landed_at AND due_at"
    return windowed_df.filter(is_on_time).select(*landings_df.columns)


def start_overdue_alerts(
    pages: DataFrame,
    run_outputs: DataFrame,
    alerts: VersionedTable,
    deadline: dt.timedelta = LOAD_DEADLINE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each page that no run has reported between its ``landed_at`` and ``due_at``.

    A landed file opens an alert and an on-time report clears it, regardless of which event arrives first.
    """
    landings_df = pages.select(
        "object_key",
        "landed_at",
        (F.col("landed_at") + F.lit(deadline)).alias("due_at"),
    )
    on_time_df = _landings_reported_on_time(
        landings_df, reported_files(run_outputs), deadline
    )
    events_df = landings_df.withColumn("cleared", F.lit(False)).union(
        on_time_df.withColumn("cleared", F.lit(True))
    )

    def update_alerts(
        batch_df: DataFrame, current_version: Version, **metadata: Any
    ) -> None:
        history_df = batch_df.unionByName(
            alerts.read(current_version).withColumn("cleared", F.lit(False))
        )
        status_df = history_df.groupBy(*landings_df.columns).agg(
            F.bool_or("cleared").alias("cleared")
        )
        alerts.replace(
            status_df.filter("NOT cleared").drop("cleared"), current_version, **metadata
        )

    return start_versioned_sink(events_df, alerts, update_alerts, "update", every)


def stream_daily_landing_volume(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Monitor how many files, bytes and records land each day, and how many of the files are unreadable."""
    volume = VersionedTable(spark, output_folder(spark, out, "volume"), VOLUME_SCHEMA)
    pages_df = filter_page_files(
        replay_table(spark, tables_dir, "landed_files", volume.root)
    )
    start_daily_volume(pages_df, volume).awaitTermination()
    return volume.read()


def stream_overdue_files(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Match the streams of landed files and run outputs, and return the pages that no load reported within a day."""
    alerts = VersionedTable(spark, output_folder(spark, out, "alerts"), ALERTS_SCHEMA)
    pages_df = filter_page_files(
        replay_table(
            spark, tables_dir, "landed_files", alerts.root, ["object_key", "landed_at"]
        )
    )
    run_outputs_df = replay_table(spark, tables_dir, "run_outputs", alerts.root)
    start_overdue_alerts(pages_df, run_outputs_df, alerts).awaitTermination()
    return alerts.read()
