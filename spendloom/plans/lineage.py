"""Lineage reports for manifest versions, landed files and published spending values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.once import with_pushdown_barrier
from spendloom.operators.joins import lookup
from spendloom.operators.reshape import long_to_wide, to_typed_long_rows, wide_to_long
from spendloom.operators.split_window import (
    AddMeasures,
    SplitWindow,
    max_before,
    next_value,
    apply_skew_aware_window,
    sum_before,
)
from spendloom.schema import PRODUCT, PRODUCT_YEAR, SPENDING_FIELDS
from spendloom.sources.archive import Archive
from spendloom.sources.manifests import (
    is_readable,
    keys_in_manifest,
    listed_files,
    reported_files,
)
from spendloom.sources.pages import read_page_files, wide_records
from spendloom.sources.tables import read_table
from spendloom.workspace import checkpoint


def manifest_changes(manifest_versions: DataFrame) -> DataFrame:
    """Count the files in each readable manifest version, and those added and dropped since the previous one."""
    order = ["written_at", "version_id"]
    parsed = manifest_versions.withColumn(
        "files", with_pushdown_barrier(keys_in_manifest(F.col("body")))
    )
    readable = checkpoint(
        parsed.filter(F.isnotnull("files") | is_readable(F.col("body"))).select(
            *order, "files"
        )
    )
    with_previous = SplitWindow([], order).apply(
        readable.select(*order), previous=max_before(F.struct(*order))
    )
    # Force a sort-merge join: cumulative lists compress about 1000x, so Spark could underestimate and broadcast them.
    file_lists = readable.select("version_id", "files").hint("merge")
    pairs = (
        with_previous.selectExpr(
            "version_id", "previous.version_id AS previous_version_id"
        )
        .join(file_lists, "version_id")
        .join(
            file_lists.toDF("previous_version_id", "previous_files"),
            "previous_version_id",
            "left",
        )
    )
    counts = pairs.selectExpr(
        "version_id",
        "previous_version_id",
        "nvl(array_size(files), 0L) AS listed_count",
        "nvl(array_size(previous_files), 0L) AS previous_count",
        "nvl(array_size(array_intersect(files, previous_files)), 0L) AS kept_count",
    )
    return counts.selectExpr(
        "version_id",
        "previous_version_id",
        "listed_count",
        "listed_count - kept_count AS added_count",
        "previous_count - kept_count AS dropped_count",
    )


def processing_lag(pages: DataFrame, run_outputs: DataFrame) -> DataFrame:
    """Return the number of runs that reported each page file, its first load time, and the lag since it landed."""
    loads = reported_files(run_outputs).groupBy("object_key")
    loads = loads.agg(
        F.count_distinct("run_id").alias("run_count"),
        F.min("ended_at").alias("first_loaded_at"),
    )
    return pages.join(loads, "object_key", "left").selectExpr(
        "object_key",
        "landed_at",
        "zeroifnull(run_count) AS run_count",
        "first_loaded_at",
        "double(CAST(first_loaded_at - landed_at AS decimal(20, 6))) AS lag_seconds",
    )


def _max_spending_by_file(pages: DataFrame, file_columns: list[str]) -> DataFrame:
    """Return one checkpointed row per page and product with its maximum ``total_spending_{year}``."""
    rows = to_typed_long_rows(
        wide_records(pages, *file_columns, fields=SPENDING_FIELDS), SPENDING_FIELDS
    )
    return checkpoint(
        long_to_wide(
            rows, [*PRODUCT, *file_columns], total_spending="max(total_spending)"
        )
    )


def find_lost_loads(processed_pages: DataFrame, published: DataFrame) -> DataFrame:
    """Find pages with values that the published table should contain under the keep-highest rule but does not.

    Of a page's ``key_count`` product-year keys, ``missing_keys`` are unpublished and ``lower_keys`` are published
    with lower spending.
    """
    published_max = long_to_wide(
        published,
        PRODUCT,
        published="max(total_spending)",
        is_published="bool_or(true)",
    )
    joined = lookup(
        _max_spending_by_file(processed_pages, ["object_key"]), published_max, PRODUCT
    )
    product_years = wide_to_long(
        joined, ["object_key"], ["total_spending", "published", "is_published"]
    )
    file_stats = product_years.groupBy("object_key").agg(
        F.count("*").alias("key_count"),
        F.expr("count_if(is_published IS NULL) AS missing_keys"),
        F.expr(
            "count_if(is_published AND NOT published <=> greatest(published, total_spending)) AS lower_keys"
        ),
    )
    return file_stats.filter("missing_keys + lower_keys > 0")


def spending_versions(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's yearly spending, applying the keep-highest rule in arrival order.

    A product can appear in every file, so such hot keys are processed with a split window.
    """
    order = ["landed_at", "object_key"]

    def build_versions(updates: DataFrame, add_measures: AddMeasures) -> DataFrame:
        # Wrap spending in a struct so that a null sorts lowest but stays distinct from having no previous row.
        spending = F.struct("total_spending")
        prev_max = F.col("standing")
        changes = add_measures(updates, standing=max_before(spending)).filter(
            prev_max.isNull() | (spending > prev_max)
        )
        return add_measures(
            changes,
            earlier=sum_before(F.lit(1)),
            valid_to=next_value(F.col("landed_at")),
        )

    updates = wide_to_long(
        _max_spending_by_file(pages, order), [*PRODUCT, *order], ["total_spending"]
    )
    return apply_skew_aware_window(
        updates, PRODUCT_YEAR, order, build_versions
    ).selectExpr(
        *PRODUCT_YEAR,
        "int(earlier + 1) AS version_no",
        "total_spending",
        "object_key",
        "landed_at AS valid_from",
        "valid_to",
    )


def manifest_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare consecutive manifest versions to detect writes that dropped files and caused them to be reloaded."""
    return manifest_changes(read_table(spark, tables_dir, "manifest_versions"))


def file_processing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each page file's processing lag and how many times it was loaded, if at all."""
    return processing_lag(
        read_page_files(spark, tables_dir), read_table(spark, tables_dir, "run_outputs")
    )


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report every version of each published spending value, with its source file and validity period."""
    return spending_versions(read_page_files(spark, tables_dir))


def lost_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files that need repair: they are marked processed, but their values are missing from the loaded table."""
    processed = (
        listed_files(read_table(spark, tables_dir, "manifest_versions"))
        .select("object_key")
        .distinct()
    )
    archive = Archive(read_page_files(spark, tables_dir))
    pages = archive.read(
        archive.listing().join(processed.hint("merge"), "object_key", "left_semi")
    )
    return find_lost_loads(pages, read_table(spark, tables_dir, "loaded_spending"))
