"""Jobs that compact the published snapshot or upsert a full release into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators.reshape import long_to_wide, to_typed_long_rows, wide_to_long
from spendloom.schema import CELLS, PRODUCT, PRODUCT_YEAR, SPENDING_FIELDS, YEARS
from spendloom.sources.reports import output_folder
from spendloom.sources.snapshot import Snapshot
from spendloom.sources.tables import read_table, table_path


def merge_outcomes(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Return the merge outcome for each key in the wide ``records``, including lower values that are rejected."""
    columns = [*PRODUCT_YEAR, "total_spending"]
    batch = to_typed_long_rows(records, SPENDING_FIELDS).selectExpr(
        *columns, "true AS is_new"
    )
    agg_exprs = {
        "old_spending": "max(if(is_new, NULL, total_spending))",
        "batch_spending": "max(if(is_new, total_spending, NULL))",
        "in_batch": "bool_or(is_new)",
        "only_in_batch": "bool_and(is_new)",
    }
    products = long_to_wide(
        batch.union(existing.selectExpr(*columns, "false")), PRODUCT, **agg_exprs
    )
    new_spending = F.greatest("old_spending", "batch_spending")
    outcome = (
        F.when(F.col("only_in_batch"), "inserted")
        .when(F.equal_null("batch_spending", "old_spending"), "unchanged")
        .when(F.equal_null("batch_spending", new_spending), "raised")
        .otherwise("lower_rejected")
    )
    batch_keys = wide_to_long(products, PRODUCT, list(agg_exprs)).filter("in_batch")
    return batch_keys.select(
        *PRODUCT_YEAR,
        "old_spending",
        "batch_spending",
        new_spending.alias("new_spending"),
        outcome.alias("outcome")
    )


def upsert(snapshot: Snapshot, records: DataFrame) -> DataFrame:
    """Upsert a release of wide records into the snapshot and return its ``merge_outcomes``."""
    before = snapshot.latest()
    records = records.selectExpr(*CELLS)
    snapshot.merge(to_typed_long_rows(records), records.count() * len(YEARS), before)
    return merge_outcomes(snapshot.read(before), records)


def _bootstrap_snapshot(
    spark: SparkSession, tables_dir: str, out: str | None
) -> Snapshot:
    snapshot = Snapshot(spark, output_folder(spark, out, "snapshot"))
    snapshot.adopt(table_path(tables_dir, "published_spending"))
    return snapshot


def published_compaction(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Compact the append-only published table to one row per product and year, keeping the highest spending."""
    snapshot = _bootstrap_snapshot(spark, tables_dir, out)
    return snapshot.read(snapshot.compact())


def snapshot_upsert_changes(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the source's current release into the published table and return the outcome for each incoming key."""
    return upsert(
        _bootstrap_snapshot(spark, tables_dir, out),
        read_table(spark, tables_dir, "source_records"),
    )
