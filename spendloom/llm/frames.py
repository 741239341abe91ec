"""DataFrame helpers shared by the operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spendloom.llm.arrays import bounded_slices
from spendloom.session import default_settings, rebind_to_session, session_with_defaults
from spendloom.workspace import new_folder

# ASCII whitespace bytes that delimit words, and a regex matching one word.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 2**19
_ROW_GROUP_BYTES = 16 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep Arrow batches small: each has several off-heap copies, and Python processes it in small chunks anyway.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

ChunkFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def utf8(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text_col, F.lit(WORD_PATTERN)))


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, for use as a key when shuffling the full text is too expensive."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def map_chunks(
    values: Column, schema: str, chunk_fn_factory: Callable[[], ChunkFunction]
) -> Column:
    """Apply an Arrow UDF to a binary or array column in small chunks, returning a struct with the given schema.

    ``chunk_fn_factory`` is called once per task and returns a function that maps a chunk of values to the struct's
    fields. Only ``values`` is sent to Python, and only once, however many times the result is referenced.
    """
    result_type = DataType.fromDDL(schema)
    field_names = result_type.names

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = chunk_fn_factory()
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            for chunk in bounded_slices(
                length_fn(batch).fill_null(0).to_numpy(), _CHUNK_BYTES
            ):
                yield pa.StructArray.from_arrays(chunk_fn(batch[chunk]), field_names)
        # The Python worker is reused and would otherwise hold this memory during stages that do not use Python.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(compute, result_type).asNondeterministic()(values)


def in_small_batches(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a dedicated session so that it uses small Arrow batches whenever and wherever it is executed."""
    return rebind_to_session(
        session_with_defaults(df.sparkSession, _SMALL_BATCH_CONF), df
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle files are cleaned up
    immediately, so a long job's peak disk usage is that of its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = new_folder(df.sparkSession, "corpus")
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
