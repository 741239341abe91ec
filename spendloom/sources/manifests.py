"""Processed-file tracking: the manifest table, and the JSON lists that earlier loads saved or printed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.json_text import parse_json_strict, filter_json_strings
from spendloom.functions.object_keys import key_of_path
from spendloom.sources.reports import write_quarantine, write_json_array
from spendloom.sources.versioned import VersionedTable

# snapshot_version is the version that loaded the file; it is null for files imported from saved JSON lists.
MANIFEST_SCHEMA = "object_key string, snapshot_version bigint"


def manifest_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the manifest, with one row per processed file. It reads as empty if missing and raises if corrupt."""
    return VersionedTable(spark, root, MANIFEST_SCHEMA)


def read_saved_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON manifest file as a row of ``path``, ``written_at`` and ``body``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS path",
        "to_timestamp_ntz(_metadata.file_modification_time) AS written_at",
        "value AS body",
    )


def write_saved_manifest(manifest: DataFrame, root: str, path: str) -> None:
    """Write the manifest as ``{"processed_files": [path, ...]}`` for consumers of that format.

    Each path is the object key prefixed with ``root``. Use ``read_json_array`` to read the text back.
    """
    paths = manifest.select(F.concat(F.lit(f"{root.rstrip('/')}/"), "object_key"))
    write_json_array(paths, path, '{"processed_files": [', "]}")


def _distinct_keys(entries: Column) -> Column:
    return F.array_distinct(F.transform(filter_json_strings(entries), key_of_path))


def is_readable(body: Column) -> Column:
    """Check whether a saved manifest is a single valid JSON object."""
    return parse_json_strict(body, "struct<>").isNotNull()


def keys_in_manifest(body: Column) -> Column:
    """Parse the distinct object keys from ``{"processed_files": [path, ...]}``; null for any other input."""
    return _distinct_keys(
        parse_json_strict(body, "struct<processed_files:array<variant>>")[
            "processed_files"
        ]
    )


def parse_object_key_array(text: Column) -> Column:
    """Parse the distinct object keys from ``[path, ...]``; null for any other input."""
    return _distinct_keys(parse_json_strict(text, "array<variant>"))


def listed_files(manifest_versions: DataFrame) -> DataFrame:
    """Explode each saved manifest into one row per listed file: ``written_at`` and ``object_key``."""
    return manifest_versions.select(
        "written_at", F.explode(keys_in_manifest(F.col("body"))).alias("object_key")
    )


def reported_files(run_outputs: DataFrame) -> DataFrame:
    """Explode each load's output into one row per listed file: ``run_id``, ``ended_at`` and ``object_key``."""
    return run_outputs.select(
        "run_id",
        "ended_at",
        F.explode(parse_object_key_array(F.col("printed"))).alias("object_key"),
    )


def quarantine_unreadable_manifests(
    manifest_versions: DataFrame, reports_dir: str
) -> int:
    """Quarantine saved manifests that cannot be parsed and return their count."""
    return write_quarantine(
        manifest_versions.filter(~is_readable(F.col("body"))),
        reports_dir,
        "unreadable_manifests",
    )
