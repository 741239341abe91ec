"""Extract job: fetch pages from the source and land each as an immutable JSON file."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.jobs.lake import Lake
from spendloom.operators.ranges import consecutive_runs, cut
from spendloom.plans.landing import (
    parse_extract_names,
    claimed_offset_ranges,
    resume_point,
)
from spendloom.sources.landing import RECEIPT_SCHEMA, ExtractJournal, LandingArea
from spendloom.sources.paged import PAGE_SIZE, PagedSource, TableSource
from spendloom.sources.pages import delivered_offsets, filter_page_files
from spendloom.sources.tables import read_table
from spendloom.workspace import empty_dataframe

log = logging.getLogger(__name__)

# Runs on a tables folder default to a fixed date so that file names are deterministic.
TABLES_RUN_DATE = dt.date(2025, 9, 1)


@dataclass(frozen=True)
class ExtractReport:
    """Result of an extract: the resume offset for the next run and one row per landed page."""

    new_offset: int
    pages: DataFrame


def _resume_offset_from_names(landing: LandingArea) -> int:
    stats = resume_point(parse_extract_names(landing.listing(), landing.folder)).first()
    if stats["files_skipped"]:
        log.warning(
            "%d of %d landed names are malformed and were skipped",
            stats["files_skipped"],
            stats["files_seen"],
        )
    return stats["resume_offset"]


def find_resume_offset(landing: LandingArea) -> int:
    """Return the next offset to fetch, based on the file names in the landing area."""
    # An inventory may predate the latest extracts, so check the journal too.
    journal_ranges = ExtractJournal(landing).started() if landing.has_inventory else ()
    return max(
        [_resume_offset_from_names(landing), *(stop for _, stop in journal_ranges)]
    )


def land_offset_range(
    source: PagedSource, landing: LandingArea, start: int, stop: int, run_date: dt.date
) -> DataFrame:
    """Land the pages in ``[start, stop)``, skipping any landed by an earlier attempt at the same offset range."""
    journal = ExtractJournal(landing)
    already_landed = None
    if (start, stop) in journal.started():
        ranges = claimed_offset_ranges(
            filter_page_files(landing.listing(), landing.folder)
        )
        already_landed = ranges.select("start_offset").filter(
            F.col("start_offset").between(start, stop - 1)
        )
    with journal.extracting(start, stop):
        return landing.land(source.pages(start, stop, skip=already_landed), run_date)


def land_outstanding(
    source: PagedSource, landing: LandingArea, run_date: dt.date
) -> ExtractReport:
    """Complete any interrupted extracts, then land all pages from the resume offset onward.

    A failed request aborts the run with an error. Pages that already landed are kept and are not fetched again.
    """
    pending_ranges = ExtractJournal(landing).unfinished()
    resume_offset = max(
        [find_resume_offset(landing), *(stop for _, stop in pending_ranges)]
    )
    end_offset = max(resume_offset, source.end_offset())
    if end_offset > resume_offset:
        pending_ranges.append((resume_offset, end_offset))

    landed_pages = empty_dataframe(landing.spark, RECEIPT_SCHEMA)
    for start, stop in pending_ranges:
        landed_pages = landed_pages.union(
            land_offset_range(source, landing, start, stop, run_date)
        )
    log.info("the next extract resumes at offset %d", end_offset)
    return ExtractReport(end_offset, landed_pages)


def backfill_gaps(
    source: PagedSource, landing: LandingArea, run_date: dt.date
) -> ExtractReport:
    """Backfill gaps below the resume offset caused by missing, incomplete or unreadable pages."""
    landing = landing.listed_once()
    offset = _resume_offset_from_names(landing)
    expected = source.offsets().filter(F.col("row_offset") < offset)
    missing = expected.join(
        delivered_offsets(landing.pages()).distinct().hint("merge"),
        "row_offset",
        "left_anti",
    )
    return ExtractReport(
        offset,
        landing.land(source.fetch(cut(consecutive_runs(missing), PAGE_SIZE)), run_date),
    )


def land_new_pages(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    run_date: dt.date = TABLES_RUN_DATE,
) -> DataFrame:
    """Resume from the offset derived from landed file names, and write each pending source page as a JSON file."""
    source = TableSource(read_table(spark, tables_dir, "source_records"))
    return land_outstanding(
        source, Lake.over_landed_files(spark, tables_dir, out).landing, run_date
    ).pages


def landing_gap_backfill(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    run_date: dt.date = TABLES_RUN_DATE,
) -> DataFrame:
    """Backfill the source records that resuming by offset would skip permanently."""
    source = TableSource(read_table(spark, tables_dir, "source_records"))
    return backfill_gaps(
        source, Lake.over_landed_files(spark, tables_dir, out).landing, run_date
    ).pages
