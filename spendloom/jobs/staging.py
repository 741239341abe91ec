"""Staging step for batch and streaming loads: parse pages into typed yearly rows and report each file's status."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.reshape import to_typed_long_rows
from spendloom.schema import PUBLISHED_COLUMNS
from spendloom.sources.pages import wide_records_outer
from spendloom.sources.tables import write_and_measure
from spendloom.workspace import checkpoint

log = logging.getLogger(__name__)

# A file's status is 'loaded' or 'unreadable'.
FILE_REPORT_SCHEMA = (
    "object_key string, size_bytes bigint, status string, long_rows bigint"
)


@dataclass(frozen=True)
class FileReport:
    """Path and totals of a load's per-file report, a Parquet table with ``FILE_REPORT_SCHEMA``.

    The report also includes files skipped as known to be unreadable. If no files were opened, ``path`` is None.
    """

    path: str | None
    loaded: int
    unreadable: int
    long_rows: int


def write_file_report(file_stats: DataFrame, report_folder: str) -> FileReport:
    """Write ``FILE_REPORT_SCHEMA`` rows to a run's report folder, and warn if any file is unreadable."""
    path = f"{report_folder}/files"
    metrics = write_and_measure(
        file_stats,
        path,
        loaded=F.count_if(F.col("status") == "loaded"),
        long_rows=F.zeroifnull(F.sum("long_rows")),
    )
    report = FileReport(
        path,
        metrics["loaded"],
        metrics["row_count"] - metrics["loaded"],
        metrics["long_rows"],
    )
    if report.unreadable:
        log.warning(
            "%d unreadable files are not loaded; see %s", report.unreadable, path
        )
    return report


def build_unreadable_report_rows(files: DataFrame) -> DataFrame:
    """Build ``FILE_REPORT_SCHEMA`` rows for known unreadable files without opening them."""
    return files.selectExpr(
        "object_key", "size_bytes", "'unreadable' AS status", "0L AS long_rows"
    )


def stage_pages(
    pages: DataFrame,
    report_folder: str,
    *extra_cols: str,
    unopened: DataFrame | None = None,
) -> tuple[DataFrame, FileReport]:
    """Return typed yearly rows from the readable pages, with ``extra_cols`` first, and a report covering all pages.

    Both derive from one checkpoint, so each file is read and parsed once and the report matches the published data.
    Files in ``unopened`` are reported as unreadable.
    """
    staged = checkpoint(
        to_typed_long_rows(wide_records_outer(pages, "object_key", "size_bytes"))
    )
    status = (
        F.when(F.col("is_readable"), "loaded").otherwise("unreadable").alias("status")
    )
    stats = staged.groupBy("object_key", "size_bytes", status).agg(
        F.count_if("is_record").alias("long_rows")
    )
    stats = (
        stats
        if unopened is None
        else stats.union(build_unreadable_report_rows(unopened))
    )
    return staged.filter("is_record").select(
        *extra_cols, *PUBLISHED_COLUMNS
    ), write_file_report(stats, report_folder)
