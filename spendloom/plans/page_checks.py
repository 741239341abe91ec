"""Read landed pages and check them for invalid content, duplicates, schema drift and source revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.object_keys import parse_end_offset, parse_start_offset
from spendloom.operators.groups import SkewAwareGroups, with_group_aggregates
from spendloom.schema import CELLS, SOURCE_FIELD_NAMES
from spendloom.sources.pages import (
    with_record_count,
    delivered_offsets,
    field_names,
    indexed_records,
    read_page_files,
    record_shapes,
    records_with_offsets,
)
from spendloom.sources.reports import run_folder, write_quarantine
from spendloom.sources.tables import read_table
from spendloom.workspace import checkpoint

_EXPECTED_FIELDS = (
    "array(" + ", ".join(f"'{name}'" for name in SOURCE_FIELD_NAMES) + ")"
)


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``record_count`` and ``verdict``: the first failed check, or 'ok'."""
    records = pages.select("object_key", field_names(F.col("body")).alias("records"))
    key = F.col("object_key")
    count = F.array_size("records").cast("bigint")
    has_missing_fields = F.expr(
        f"exists(records, fields -> size(array_except({_EXPECTED_FIELDS}, fields)) > 0)"
    )
    verdict = (
        F.when(count.isNull(), "unreadable")
        .when(parse_start_offset(key).isNull(), "no_range")
        .when(count == 0, "empty")
        .when(
            count != parse_end_offset(key) - parse_start_offset(key), "count_mismatch"
        )
        .when(has_missing_fields, "missing_fields")
        .otherwise("ok")
    )
    return records.select(key, count.alias("record_count"), verdict.alias("verdict"))


def find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Find non-empty pages that duplicate an earlier page. Compare SHA-256 digests to avoid shuffling page bodies."""
    non_empty_pages = with_record_count(pages).filter("record_count > 0")
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    digests = checkpoint(
        non_empty_pages.select("object_key", "size_bytes", "landed_at", digest)
    )
    earliest = F.min(F.struct("landed_at", "object_key"))
    grouped = with_group_aggregates(
        digests, ["digest"], group_size=F.count("*"), original=earliest
    )
    duplicates = grouped.filter("object_key != original.object_key")
    return duplicates.selectExpr(
        "object_key", "size_bytes", "original.object_key AS original_key", "group_size"
    )


def field_usage(pages: DataFrame) -> DataFrame:
    """Profile each expected or observed field: occurrence counts, non-string values, and first and last seen times."""
    records = pages.select(
        "object_key", "landed_at", F.inline(record_shapes(F.col("body")))
    )
    # Nearly all records in a page share a schema, so aggregate by schema before exploding the fields.
    schema_counts = checkpoint(
        records.groupBy(*records.columns).agg(F.count("*").alias("records"))
    )
    total_records = schema_counts.agg(F.zeroifnull(F.sum("records"))).first()[0]

    observed = (
        schema_counts.withColumn("field_name", F.explode(F.array_distinct("fields")))
        .groupBy("field_name")
        .agg(
            F.count_distinct("object_key").alias("file_count"),
            F.sum("records").alias("record_count"),
            F.expr(
                "sum(records) FILTER (WHERE array_contains(typed, field_name)) AS non_string_count"
            ),
            F.min("landed_at").alias("first_seen_at"),
            F.max("landed_at").alias("last_seen_at"),
        )
    )
    expected = pages.sparkSession.sql(
        f"SELECT explode({_EXPECTED_FIELDS}) AS field_name, true AS is_expected"
    )
    fields = expected.join(observed, "field_name", "full").fillna(False).fillna(0)
    return fields.select(
        "field_name",
        "is_expected",
        "file_count",
        "record_count",
        (total_records - F.col("record_count")).alias("missing_count"),
        "non_string_count",
        "first_seen_at",
        "last_seen_at",
    )


def revised_cells(pages: DataFrame, source_records: DataFrame) -> DataFrame:
    """Return one row per cell that differs between a landed record and the source record at the same offset."""
    source = source_records.withColumnsRenamed(
        {cell: f"source_{cell}" for cell in CELLS}
    )
    offset_groups = SkewAwareGroups.of(delivered_offsets(pages), ["row_offset"])
    joined = offset_groups.route(
        records_with_offsets(pages, "object_key"),
        # Spark estimates the landed side's size from pages, not records. Force a sort-merge join to avoid a broadcast.
        ordinary=lambda landed: landed.hint("merge").join(source, "row_offset"),
        hot=lambda landed: landed.join(
            F.broadcast(source.filter(offset_groups.is_hot)), "row_offset"
        ),
    )
    revised = joined.filter(
        " OR ".join(f"NOT {cell} <=> source_{cell}" for cell in CELLS)
    )
    stack_args = ", ".join(f"'{cell}', {cell}, source_{cell}" for cell in CELLS)
    comparisons = revised.selectExpr(
        "object_key",
        "row_offset",
        f"stack({len(CELLS)}, {stack_args}) AS (column_name, landed_value, source_value)",
    )
    return comparisons.filter("NOT landed_value <=> source_value")


def landed_page_scan(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Read all landed pages into wide records with their object key, and quarantine unreadable pages."""
    pages = read_page_files(spark, tables_dir)
    unreadable = (
        with_record_count(pages)
        .filter("record_count IS NULL")
        .select("object_key", "body")
    )
    write_quarantine(unreadable, run_folder(spark, out, "scan"), "unreadable_pages")
    return indexed_records(pages, "object_key")


def landed_page_validation(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Validate each page against its key's offset range and the expected fields, and list failures in quarantine."""
    results = checkpoint(validate_pages(read_page_files(spark, tables_dir)))
    write_quarantine(
        results.filter("verdict != 'ok'"),
        run_folder(spark, out, "validation"),
        "invalid_pages",
    )
    return results


def duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pages that landed again under a different name, which a name-based manifest cannot deduplicate."""
    return find_duplicate_pages(read_page_files(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which fields appear in landed pages and when, to detect added, dropped, renamed or retyped fields."""
    return field_usage(read_page_files(spark, tables_dir))


def source_revision_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find cells updated in the source after landing, which an offset-based incremental extract misses."""
    return revised_cells(
        read_page_files(spark, tables_dir),
        read_table(spark, tables_dir, "source_records"),
    )
