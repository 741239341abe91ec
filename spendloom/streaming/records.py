"""Stateful streaming deduplication. Late data is always accepted, so there are no watermarks and keys never expire."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.operators.dedup import deduplicate_stream, keep_max_by_key_and_year
from spendloom.operators.reshape import to_typed_long_rows
from spendloom.schema import CELLS, PRODUCT, PUBLISHED_SCHEMA
from spendloom.sources.pages import filter_page_files, records_with_offsets
from spendloom.sources.reports import output_folder
from spendloom.sources.snapshot import SPENDING_ORDER
from spendloom.sources.tables import SCHEMAS
from spendloom.sources.versioned import Version, VersionedTable
from spendloom.streaming.running import (
    MAX_LOG_PARTS,
    replay_table,
    start_file_sink,
    start_versioned_sink,
)

UPDATES_SCHEMA = f"{PUBLISHED_SCHEMA}, rows_seen bigint"


def start_best_rows(
    records: DataFrame,
    updates: VersionedTable,
    every: str | None = None,
    most_log_parts: int = MAX_LOG_PARTS,
) -> StreamingQuery:
    """Track the highest-spending row per product and year in a stream of wide records, logging it to ``updates``.

    The last part of each version holds the keys updated by that micro-batch. A record updates every year of its
    product, so the state has one entry per product.
    """

    def log_updates(
        batch_df: DataFrame, current_version: Version, **metadata: Any
    ) -> None:
        existing_parts = current_version.parts
        if len(existing_parts) >= most_log_parts:
            existing_parts = [
                updates.write_part(latest_updates(updates.read(current_version)))
            ]
        updates.commit(
            [*existing_parts, updates.write_part(batch_df)], current_version, **metadata
        )

    long_df = to_typed_long_rows(records.selectExpr(*CELLS))
    max_spending_df = keep_max_by_key_and_year(
        long_df, PRODUCT, SPENDING_ORDER, count_as="rows_seen"
    )
    return start_versioned_sink(max_spending_df, updates, log_updates, "update", every)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest row per key from an update log. ``rows_seen`` only increases, so its maximum marks that row."""
    return keep_max_by_key_and_year(updates, PRODUCT, ["rows_seen"])


def start_distinct_records(
    pages_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the records from a page stream, deduplicated by offset and cell values. State holds only their SHA-256."""
    digest = F.expr(
        f"unhex(sha2(to_json(array(string(row_offset), {', '.join(CELLS)})), 256))"
    )
    deduped_df = deduplicate_stream(
        records_with_offsets(pages_df).withColumn("digest", digest), "digest"
    ).drop("digest")
    return start_file_sink(deduped_df, output_dir, every)


def read_distinct_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records that ``start_distinct_records`` has written so far."""
    return spark.read.schema(SCHEMAS["source_records"]).parquet(f"{output_dir}/rows")


def stream_keep_max(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the source records and return the highest-spending row per product and year, with ``rows_seen``."""
    updates = VersionedTable(
        spark, output_folder(spark, out, "best-rows"), UPDATES_SCHEMA
    )
    start_best_rows(
        replay_table(spark, tables_dir, "source_records", updates.root), updates
    ).awaitTermination()
    return latest_updates(updates.read())


def stream_record_dedup(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the landed records, dropping duplicates caused by refetched and overlapping pages."""
    output_dir = output_folder(spark, out, "records")
    pages_df = filter_page_files(
        replay_table(spark, tables_dir, "landed_files", output_dir)
    )
    start_distinct_records(pages_df, output_dir).awaitTermination()
    return read_distinct_records(spark, output_dir)
