"""Landing area reports: file inventory, the next extract's resume offset, and a preview of the next load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.object_keys import (
    PAGE_FOLDER,
    PAGE_STEM,
    claimed_end,
    file_name,
    is_page_file,
    named_date,
    parse_end_offset,
    parse_start_offset,
)
from spendloom.operators.ranges import compute_coverage
from spendloom.schema import YEARS
from spendloom.sources.archive import Archive
from spendloom.sources.manifests import listed_files, quarantine_unreadable_manifests
from spendloom.sources.pages import with_record_count, read_page_files
from spendloom.sources.reports import run_folder, write_quarantine, write_json_array
from spendloom.sources.tables import read_table
from spendloom.workspace import checkpoint

STATUSES = ("ignored", "already_processed", "unreadable", "loaded")


def parse_object_keys(objects: DataFrame, folder: str = PAGE_FOLDER) -> DataFrame:
    """List the objects under ``folder``, parsing the offset range and date from each page file name."""
    key = F.col("object_key")
    is_page = is_page_file(key, folder)
    return objects.filter(key.startswith(folder)).select(
        key,
        file_name(key).alias("file_name"),
        "size_bytes",
        "landed_at",
        is_page.alias("is_page_file"),
        F.when(is_page, parse_start_offset(key)).alias("start_offset"),
        F.when(is_page, parse_end_offset(key)).alias("end_offset"),
        F.when(is_page, named_date(key)).alias("name_date"),
    )


def parse_extract_names(objects: DataFrame, folder: str = PAGE_FOLDER) -> DataFrame:
    """Return keys with the extract prefix, regardless of suffix, and their ``end_offset`` (null if malformed)."""
    key = F.col("object_key")
    return objects.filter(key.startswith(folder + PAGE_STEM)).select(
        key, claimed_end(key).alias("end_offset")
    )


def resume_point(parsed_names: DataFrame) -> DataFrame:
    """Reduce ``parse_extract_names`` output to one row: the max end offset (at least 0) and seen/skipped counts."""
    return parsed_names.agg(
        F.greatest(F.max("end_offset"), F.lit(0)).alias("resume_offset"),
        F.count("*").alias("files_seen"),
        F.count_if(F.isnull("end_offset")).alias("files_skipped"),
    )


def claimed_offset_ranges(pages: DataFrame) -> DataFrame:
    """Return the non-empty offset ranges parsed from well-formed page file names."""
    key = F.col("object_key")
    ranges = pages.select(
        parse_start_offset(key).alias("start_offset"),
        parse_end_offset(key).alias("end_offset"),
    )
    return ranges.filter("start_offset < end_offset")


def unprocessed(files: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the files whose ``object_key`` is not in ``processed``."""
    return files.join(
        processed.select("object_key").distinct(), "object_key", "left_anti"
    )


def preview_load(
    objects: DataFrame, processed: DataFrame, folder: str = PAGE_FOLDER
) -> DataFrame:
    """Return each object's expected ``status`` and ``long_rows`` count for the next load.

    Objects are classified by key first, so only the bodies of unprocessed pages are read.
    """
    archive = Archive(objects)
    listed = (
        processed.select("object_key").distinct().withColumn("is_listed", F.lit(True))
    )
    status = F.when(~is_page_file(F.col("object_key"), folder), "ignored").when(
        F.col("is_listed"), "already_processed"
    )
    files = checkpoint(
        archive.listing()
        .join(listed, "object_key", "left")
        .withColumn("status", status)
    )
    pending = with_record_count(
        archive.read(files.filter("status IS NULL"))
    ).selectExpr(
        "object_key",
        "size_bytes",
        "if(record_count IS NULL, 'unreadable', 'loaded') AS status",
        f"zeroifnull(record_count) * {len(YEARS)} AS long_rows",
    )
    return pending.union(
        files.filter("status IS NOT NULL").selectExpr(
            "object_key", "size_bytes", "status", "0"
        )
    )


def totals_by_status(preview: DataFrame) -> DataFrame:
    """Return file, byte and row totals for each of the four statuses, zero-filling statuses with no objects."""
    zeros = preview.sparkSession.sql(f"SELECT explode(array{STATUSES}), 0, 0, 0")
    files = preview.selectExpr(
        "status", "1 AS file_count", "size_bytes AS total_bytes", "long_rows"
    ).union(zeros)
    return files.groupBy("status").agg(
        *(F.sum(name).alias(name) for name in files.columns[1:])
    )


def landed_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List landed files with the offset range and date parsed from each name, without reading file contents."""
    return parse_object_keys(read_table(spark, tables_dir, "landed_files"))


def resume_offset(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the next extract's resume offset from file names alone, and quarantine malformed names."""
    parsed_names = parse_extract_names(read_table(spark, tables_dir, "landed_files"))
    malformed = parsed_names.filter("end_offset IS NULL").select("object_key")
    write_quarantine(malformed, run_folder(spark, out, "resume"), "malformed_names")
    return resume_point(parsed_names)


def pending_files(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Find page files that are not listed in any manifest version and still need to be loaded."""
    manifests = read_table(spark, tables_dir, "manifest_versions")
    quarantine_unreadable_manifests(manifests, run_folder(spark, out, "pending"))
    pages = read_page_files(spark, tables_dir).select(
        "object_key", "size_bytes", "landed_at"
    )
    return unprocessed(pages, listed_files(manifests))


def run_report(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Report what the next load will skip, reject and load, and write the paths to be loaded as a JSON array."""
    processed = listed_files(read_table(spark, tables_dir, "manifest_versions"))
    preview = checkpoint(
        preview_load(read_table(spark, tables_dir, "landed_files"), processed)
    )
    loaded = preview.filter("status = 'loaded'").select("object_key")
    write_json_array(loaded, f"{run_folder(spark, out, 'outlook')}/loaded_paths")
    return totals_by_status(preview)


def offset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify source offset ranges as gaps, covered once or overlaps, based on page file names."""
    runs = compute_coverage(claimed_offset_ranges(read_page_files(spark, tables_dir)))
    return runs.selectExpr(
        "*",
        "CASE claim_count WHEN 0 THEN 'gap' WHEN 1 THEN 'once' ELSE 'overlap' END AS coverage",
    )
