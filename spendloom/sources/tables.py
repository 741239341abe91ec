"""Read and write plain Parquet tables. Input tables are stored as ``{tables_dir}/{name}.parquet``."""

from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from spendloom.schema import CELLS, NUMERIC_FIELDS, PUBLISHED_SCHEMA, source_names
from spendloom.session import rebind_to_session, session_with_defaults

SCHEMAS = {
    "source_records": "row_offset bigint, "
    + ", ".join(f"{column} string" for column in CELLS),
    "landed_files": "object_key string, landed_at timestamp_ntz, size_bytes bigint, body string",
    "published_spending": PUBLISHED_SCHEMA,
    "loaded_spending": PUBLISHED_SCHEMA,
    "manifest_versions": "version_id bigint, written_at timestamp_ntz, body string",
    "run_outputs": "run_id bigint, attempt int, ended_at timestamp_ntz, printed string",
    "documents": "text string",
}

_SMALL_ROW_GROUP_BYTES = 4 * 2**20
# These tables store an entire file per row. Spark's default batch of 4,096 rows would be 8 GB with full pages.
_FILE_CONTENT_TABLES = ("landed_files", "manifest_versions", "run_outputs")
_SMALL_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "16"}
_NUMERIC_COLUMNS = {name.lower() for name in source_names(NUMERIC_FIELDS)} | {
    field.published for field in NUMERIC_FIELDS
}


def table_path(tables_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def session_for_reading(spark: SparkSession, name: str) -> SparkSession:
    """Return the session for reading table ``name``. A scan always keeps the batch size of its original session."""
    return (
        session_with_defaults(spark, _SMALL_BATCH_SETTINGS)
        if name in _FILE_CONTENT_TABLES
        else spark
    )


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data with the declared schema of table ``name``, avoiding a schema inference job."""
    df = session_for_reading(spark, name).read.schema(SCHEMAS[name]).parquet(path)
    return df if df.sparkSession is spark else rebind_to_session(spark, df)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return read_with_schema(spark, table_path(tables_dir, name), name)


def parquet_options(rows: DataFrame, small_row_groups: bool = False) -> dict[str, Any]:
    """Return Parquet write options for ``rows``, disabling dictionary encoding for high-cardinality numeric columns.

    Spark reads a row group in batches of thousands of rows and never splits it across tasks, so use
    ``small_row_groups`` for files read in parallel. They are always used when a ``body`` column holds file contents.
    """
    numeric_cols = [
        name
        for name, dtype in rows.dtypes
        if name in _NUMERIC_COLUMNS or dtype in ("float", "double")
    ]
    options = {f"parquet.enable.dictionary#{name}": False for name in numeric_cols}
    if small_row_groups or "body" in rows.columns:
        options |= {
            "parquet.block.size": _SMALL_ROW_GROUP_BYTES,
            "parquet.page.size.row.check.min": 10,
        }
    return options


def parquet_writer(rows: DataFrame, small_row_groups: bool = False) -> DataFrameWriter:
    """Return a writer configured with ``parquet_options``. It fails if the output path exists."""
    return rows.write.format("parquet").options(
        **parquet_options(rows, small_row_groups)
    )


def write_and_measure(
    rows: DataFrame, path: str, *partition_by: str, **aggregates: Column
) -> dict[str, Any]:
    """Write ``rows`` to a new path and return the ``row_count`` and ``aggregates`` observed in the same pass."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    observed_df = rows.observe(observation, F.count("*").alias("row_count"), *agg_exprs)
    parquet_writer(observed_df).save(path, partitionBy=list(partition_by) or None)
    return observation.get


def store(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` as Parquet at a new path and read them back."""
    parquet_writer(rows).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
