"""Streaming version of the spending job. The streaming checkpoint tracks processed files instead of the manifest."""

import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.functions.object_keys import file_name
from spendloom.jobs.lake import Lake
from spendloom.jobs.load import build_version_notes
from spendloom.jobs.staging import (
    FileReport,
    build_unreadable_report_rows,
    stage_pages,
    write_file_report,
)
from spendloom.plans.landing import unprocessed
from spendloom.session import session_with_defaults
from spendloom.sources.landing import LandingArea
from spendloom.sources.pages import filter_page_files, read_page_files
from spendloom.sources.reports import output_folder
from spendloom.sources.snapshot import is_deduplicated
from spendloom.sources.tables import table_path
from spendloom.sources.versioned import Version
from spendloom.streaming.running import (
    UNLIMITED_FILE_AGE,
    REPLAY_BATCHES,
    start_versioned_sink,
)

FILES_PER_BATCH = 100_000

_OPEN_COST_BYTES = 256 * 2**10


def page_stream(
    landing: LandingArea, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream each page file in the landing area once, however late it arrives. Spark skips empty files."""
    # Most pages are small. By default, Spark runs one listing task per file and packs only 32 files into a read task.
    small_file_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            landing.spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
    }
    files_df = (
        session_with_defaults(landing.spark, small_file_settings)
        .readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            pathGlobFilter="*.json",
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .load(landing.uri)
    )
    objects_df = files_df.select(
        landing.object_key(file_name(F.col("path"))).alias("object_key"),
        F.convert_timezone(
            None, F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")
        ).alias("landed_at"),
        F.col("length").alias("size_bytes"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )
    return filter_page_files(objects_df, landing.folder)


def start_ingest(
    lake: Lake, files_per_batch: int = FILES_PER_BATCH, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of new files into the snapshot. Report unreadable files without failing the query."""

    def merge_batch(
        pages_df: DataFrame, current_version: Version, **metadata: Any
    ) -> None:
        staged_df, report = stage_pages(
            unprocessed(pages_df, lake.retracted.read()),
            lake.new_report_folder("ingest"),
        )
        lake.snapshot.merge(
            staged_df,
            report.long_rows,
            current_version,
            **build_version_notes(report, lake),
            **metadata,
        )

    pages_df = page_stream(lake.landing, files_per_batch)
    return start_versioned_sink(
        pages_df, lake.snapshot, merge_batch, every=every, is_idempotent=True
    )


def report_empty_pages(lake: Lake) -> FileReport:
    """Report zero-byte page files as unreadable, since the file stream source never emits them."""
    empty_pages_df = filter_page_files(
        lake.landing.listing(), lake.landing.folder
    ).filter("size_bytes = 0")
    return write_file_report(
        build_unreadable_report_rows(empty_pages_df), lake.new_report_folder("ingest")
    )


def stream_file_ingest(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the landed files into the published table in several micro-batches and return the final snapshot."""
    lake = Lake.at(spark, output_folder(spark, out, "lake"))
    lake.snapshot.adopt(table_path(tables_dir, "published_spending"))
    file_count = lake.landing.put(read_page_files(spark, tables_dir)).count()
    if file_count:
        start_ingest(lake, math.ceil(file_count / REPLAY_BATCHES)).awaitTermination()
        report_empty_pages(lake)
    latest_version = lake.snapshot.latest()
    return lake.snapshot.read(
        latest_version if is_deduplicated(latest_version) else lake.snapshot.compact()
    )
