"""Import JSON lists of processed files, from earlier loads' manifests and run outputs, into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.sources.manifests import (
    listed_files,
    manifest_table,
    quarantine_unreadable_manifests,
    reported_files,
)
from spendloom.sources.reports import output_folder, run_folder
from spendloom.sources.tables import read_table
from spendloom.sources.versioned import VersionedTable, publish
from spendloom.workspace import checkpoint


def rewrite_manifest(manifest: VersionedTable, files: DataFrame | None = None) -> None:
    """Compact the manifest into a single part, adding any ``files`` and deduplicating by ``object_key``."""
    current = manifest.latest()
    entries = manifest.read(current)
    if files is not None:
        entries = entries.unionByName(
            files.select("object_key"), allowMissingColumns=True
        )
    deduplicated = entries.groupBy("object_key").agg(
        F.min("snapshot_version").alias("snapshot_version")
    )
    manifest.replace(deduplicated, current, **current.notes)


def list_known_files(manifest_versions: DataFrame, run_outputs: DataFrame) -> DataFrame:
    """Return each file listed in a saved manifest or run output, flagged ``newly_added`` if no manifest lists it.

    All saved versions are read, not just the latest, because writers overwrote each other's entries.
    """
    listed = listed_files(manifest_versions).selectExpr("object_key", "false AS is_new")
    reported = reported_files(run_outputs).selectExpr("object_key", "true AS is_new")
    return (
        listed.union(reported)
        .groupBy("object_key")
        .agg(F.bool_and("is_new").alias("newly_added"))
    )


def build_file_history(
    manifest_versions: DataFrame, landed_files: DataFrame
) -> DataFrame:
    """Return each manifest file's first and last listing times, its version count, and whether it still exists."""
    listings = listed_files(manifest_versions).unionByName(
        landed_files.select("object_key"), allowMissingColumns=True
    )
    history = listings.groupBy("object_key").agg(
        F.min("written_at").alias("first_listed_at"),
        F.max("written_at").alias("last_listed_at"),
        F.count("written_at").alias("version_count"),
        F.bool_or(F.isnull("written_at")).alias("still_stored"),
    )
    return history.filter("version_count > 0")


def manifest_update(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Update the manifest with the union of previously listed files and files that runs reported as processed."""
    out = output_folder(spark, out, "manifest")
    saved_manifests = read_table(spark, tables_dir, "manifest_versions")
    quarantine_unreadable_manifests(saved_manifests, run_folder(spark, out, "reports"))
    files = checkpoint(
        list_known_files(saved_manifests, read_table(spark, tables_dir, "run_outputs"))
    )
    rewrite_manifest(manifest_table(spark, f"{out}/manifest"), files)
    return files


def manifest_import(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Import the saved JSON manifests into a history table of processed files."""
    out = output_folder(spark, out, "ledger")
    saved_manifests = read_table(spark, tables_dir, "manifest_versions")
    quarantine_unreadable_manifests(saved_manifests, run_folder(spark, out, "reports"))
    return publish(
        build_file_history(
            saved_manifests, read_table(spark, tables_dir, "landed_files")
        ),
        f"{out}/ledger",
    )
