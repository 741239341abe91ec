"""Helpers for starting exactly-once streaming sinks and replaying a stored table as a stream."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendloom.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    fixed_partition_count,
)
from spendloom.sources.storage import Folder
from spendloom.sources.tables import (
    SCHEMAS,
    parquet_options,
    parquet_writer,
    session_for_reading,
    table_path,
)
from spendloom.sources.versioned import Version, VersionedTable

REPLAY_BATCHES = 3
# A log that would exceed this many parts is compacted into a single part that holds only the current rows.
MAX_LOG_PARTS = 32
# By default, the file stream source ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# State never expires in these queries, so store it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LostCheckpointError(RuntimeError):
    """Raised when a table contains output from batches that are missing from the stream's checkpoint."""


def _start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts.
    with default_settings(
        spark, _STATE_SETTINGS | {SHUFFLE_PARTITIONS: str(fixed_partition_count(spark))}
    ):
        return writer.start(checkpointLocation=f"{output_dir}/stream")


def start_file_sink(
    stream_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends to the Parquet table ``{output_dir}/rows`` using Spark's built-in file sink.

    The checkpoint is stored next to the output so that the two stay paired. ``every`` is the trigger interval, such
    as ``"5 minutes"``. By default, the query processes all available input and then stops.
    """
    writer = stream_df.writeStream.format("parquet").options(
        path=f"{output_dir}/rows", **parquet_options(stream_df)
    )
    return _start(stream_df.sparkSession, writer, output_dir, every)


def start_versioned_sink(
    stream_df: DataFrame,
    table: VersionedTable,
    commit_batch: Callable[..., object],
    output_mode: str = "append",
    every: str | None = None,
    is_idempotent: bool = False,
) -> StreamingQuery:
    """Like ``start_file_sink``, but call ``commit_batch(batch_df, current_version, **metadata)`` once per micro-batch.

    ``commit_batch`` must commit a version of ``table`` with that metadata, which is used to detect replayed batches.
    It holds both the stream ID and the batch ID, because batch IDs restart at 0 with a new checkpoint. If a checkpoint
    is lost or rolled back, the input is reprocessed. That raises ``LostCheckpointError`` unless ``is_idempotent``
    declares that writing a row twice is safe.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            Folder(f"{table.root}/stream", table.spark).read("metadata")
        )["id"]
        last_stream_id, last_batch_id = table.last_noted(
            "stream_batch", (stream_id, -1)
        )
        if (last_stream_id, last_batch_id) == (stream_id, batch_id):
            # The batch is already committed, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        elif is_idempotent or (last_stream_id, last_batch_id) == (
            stream_id,
            batch_id - 1,
        ):
            commit_batch(batch_df, table.latest(), stream_batch=[stream_id, batch_id])
        else:
            raise LostCheckpointError(
                f"{table.root} was written under another checkpoint; restore that, or start again in a new folder"
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start(stream_df.sparkSession, writer, table.root, every)


def replay_table(
    spark: SparkSession,
    tables_dir: str,
    table_name: str,
    output_dir: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Replay a table as a stream of about ``REPLAY_BATCHES`` micro-batches, for a query that writes to ``output_dir``.

    Micro-batches consume whole files, so a table with too few files is first split into more. The copy is stored
    next to the query's checkpoint so that a restart reads the same files.
    """
    spark, path = session_for_reading(spark, table_name), table_path(
        tables_dir, table_name
    )
    source_df = spark.read.schema(SCHEMAS[table_name]).parquet(path).select(*columns)
    file_count = spark.read.format("binaryFile").load(path).count()
    if file_count < REPLAY_BATCHES:
        staging_table = VersionedTable(
            spark, f"{output_dir}/replay/{table_name}", source_df.schema
        )
        [path] = (
            staging_table.latest().parts
            or _write_in_several_files(source_df, staging_table).parts
        )
        file_count = sum(
            file.startswith("part-") for file in Folder(path, spark).names()
        )
    reader = spark.readStream.schema(source_df.schema)
    return reader.options(
        maxFilesPerTrigger=math.ceil(file_count / REPLAY_BATCHES),
        maxFileAge=UNLIMITED_FILE_AGE,
    ).parquet(path)


def _write_in_several_files(df: DataFrame, staging_table: VersionedTable) -> Version:
    part_path = staging_table.new_part()
    rows_per_file = math.ceil(df.count() / REPLAY_BATCHES)
    parquet_writer(df, small_row_groups=True).option(
        "maxRecordsPerFile", rows_per_file
    ).save(part_path)
    return staging_table.commit([part_path], Version())
