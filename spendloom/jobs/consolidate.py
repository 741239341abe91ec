"""Compaction of many small, overlapping JSON pages into a single wide Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators.dedup import keep_max_by_key
from spendloom.schema import CELLS
from spendloom.sources.pages import read_page_files, records_with_offsets
from spendloom.sources.reports import output_folder
from spendloom.sources.versioned import publish


def get_latest_records(pages_df: DataFrame) -> DataFrame:
    """Return the most recently landed record for each source offset, with the offset's record count as ``copies``."""
    order_cols = ["landed_at", "object_key"]
    latest_df = keep_max_by_key(
        records_with_offsets(pages_df, *order_cols),
        ["row_offset"],
        order_cols,
        count_as="copies",
    )
    return latest_df.selectExpr("row_offset", "object_key", "copies", *CELLS)


def landing_zone_compaction(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Write a wide table with the latest landed record for each source offset, leaving the page files unchanged."""
    return publish(
        get_latest_records(read_page_files(spark, tables_dir)),
        output_folder(spark, out, "consolidated"),
    )
