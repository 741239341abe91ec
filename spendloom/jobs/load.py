"""Spending load job: incrementally load unprocessed landed files into the published snapshot.

A load publishes the snapshot before updating the manifest. Each published version records its source files, so if
a load stops between the two steps, the next one completes the manifest update without rereading those files.
"""

import logging
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.jobs.lake import Lake
from spendloom.jobs.staging import FILE_REPORT_SCHEMA, FileReport, stage_pages
from spendloom.plans.landing import unprocessed
from spendloom.sources.archive import LISTING_COLUMNS
from spendloom.sources.manifests import MANIFEST_SCHEMA
from spendloom.sources.pages import filter_page_files
from spendloom.sources.reports import write_json_array
from spendloom.sources.snapshot import is_deduplicated
from spendloom.sources.storage import resolve_path
from spendloom.sources.versioned import Version, read_parts
from spendloom.workspace import checkpoint_and_measure, empty_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Result of a load. Pass ``processed_paths`` to ``read_json_array`` to get the newly processed file paths."""

    version: Version
    files: FileReport
    processed_paths: str | None


def build_version_notes(report: FileReport, lake: Lake) -> dict[str, Any]:
    """Build a version's source-file metadata. The report path is relative so that the lake can be relocated."""
    return {
        "files": report.path.removeprefix(f"{lake.reports}/"),
        "long_rows": report.long_rows,
    }


def _read_files_with_status(lake: Lake, report_path: str, status: str) -> DataFrame:
    return read_parts(lake.snapshot.spark, FILE_REPORT_SCHEMA, [report_path]).filter(
        F.col("status") == status
    )


def mark_published_files(lake: Lake) -> DataFrame | None:
    """Update the manifest with the source files of any published versions it does not cover yet.

    Returns the new entries, or None if the manifest is already up to date.
    """
    current = lake.manifest.latest()
    loads = [
        version
        for version in lake.snapshot.versions(current.notes.get("covers", 0))
        if "files" in version.notes
    ]
    if not loads:
        return None
    new_entries = empty_dataframe(lake.manifest.spark, MANIFEST_SCHEMA)
    for version in loads:
        loaded_files = _read_files_with_status(
            lake, resolve_path(lake.reports, version.notes["files"]), "loaded"
        )
        new_entries = new_entries.union(
            loaded_files.select("object_key", F.lit(version.number))
        )
    lake.manifest.append(new_entries, current, covers=loads[-1].number)
    return new_entries


def load_new_files(
    lake: Lake,
    *,
    append: bool = False,
    listing: DataFrame | None = None,
    processed: DataFrame | None = None,
    **notes: Any,
) -> LoadReport:
    """Read the page files not listed in the manifest or ``processed``, and publish their rows.

    Rows are upserted, keeping the highest spending per key, or added without deduplication if ``append`` is set.
    Pass ``listing`` to load only a subset of the landing area. ``notes`` are stored as version metadata. Unreadable
    files stay unprocessed and are reported by every load, but are retried only if they change. If nothing is new,
    no files are opened and nothing is written, apart from any pending manifest recovery or compaction.
    """
    recovered = mark_published_files(lake)
    version = lake.snapshot.latest()
    folder = lake.new_report_folder("load")
    pending = filter_page_files(
        lake.landing.listing() if listing is None else listing, lake.landing.folder
    )
    for exclusion_table in (lake.manifest, lake.retracted):
        pending = pending.join(exclusion_table.read(), "object_key", "left_anti")
    rows, report = _stage_pending_files(
        lake, pending if processed is None else unprocessed(pending, processed), folder
    )

    if report.loaded and append:
        version = lake.snapshot.append(
            rows, version, **build_version_notes(report, lake), **notes
        )
    elif report.loaded:
        version = lake.snapshot.merge(
            rows,
            report.long_rows,
            version,
            **build_version_notes(report, lake),
            **notes,
        )
    elif not append and not is_deduplicated(version):
        version = lake.snapshot.compact()
    log.info(
        "loaded %d files with %d rows; the snapshot is version %d",
        report.loaded,
        report.long_rows,
        version.number,
    )

    newly_processed = [
        keys for keys in (recovered, mark_published_files(lake)) if keys is not None
    ]
    if not newly_processed:
        return LoadReport(version, report, None)
    write_json_array(
        lake.landing.paths(reduce(DataFrame.union, newly_processed)),
        f"{folder}/processed_paths",
    )
    return LoadReport(version, report, f"{folder}/processed_paths")


def _stage_pending_files(
    lake: Lake, pending: DataFrame, report_folder: str
) -> tuple[DataFrame, FileReport]:
    """Run ``stage_pages`` on the pending files, skipping known unreadable files that have not changed."""
    version = lake.unreadable.latest()
    pending, metrics = checkpoint_and_measure(
        pending.join(
            lake.unreadable.read(version).withColumn("is_known", F.lit(True)),
            list(LISTING_COLUMNS),
            "left",
        ),
        new=F.count_if(F.isnull("is_known")),
        known=F.count("is_known"),
    )
    if not metrics["new"]:
        if metrics["known"]:
            log.warning(
                "%d files are still unreadable; see %s",
                metrics["known"],
                lake.unreadable.root,
            )
        return lake.snapshot.read(Version()), FileReport(None, 0, metrics["known"], 0)

    new_files = pending.filter("is_known IS NULL")
    skipped = pending.filter("is_known") if metrics["known"] else None
    rows, report = stage_pages(
        lake.landing.read(new_files), report_folder, unopened=skipped
    )
    if report.unreadable > metrics["known"]:
        unreadable = new_files.join(
            _read_files_with_status(lake, report.path, "unreadable"),
            "object_key",
            "left_semi",
        )
        lake.unreadable.append(unreadable.select(*LISTING_COLUMNS), version)
    return rows, report


def spending_incremental_load(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the unprocessed landed files into the published table, keeping each product's highest yearly spending."""
    lake = Lake.over_tables(spark, tables_dir, out)
    return lake.snapshot.read(load_new_files(lake).version)


def spending_first_load(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Run an initial load of all landed pages, starting with no manifest or published table."""
    lake = Lake.over_landed_files(spark, tables_dir, out)
    return lake.snapshot.read(load_new_files(lake).version)


def spending_append_load(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Append rows from the unprocessed landed files to the published table without rewriting or deduplicating it."""
    lake = Lake.over_tables(spark, tables_dir, out)
    return lake.snapshot.read(load_new_files(lake, append=True).version)


def spending_load_changes(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Run the incremental load and return the inserted and updated rows as a change feed for downstream replicas."""
    lake = Lake.over_tables(spark, tables_dir, out)
    before = lake.snapshot.latest()
    return lake.snapshot.changes(before, load_new_files(lake).version)
