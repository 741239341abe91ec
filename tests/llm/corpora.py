"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
EMBEDDINGS_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ]
)

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id key size count digest shared root row identity line lines number leaf doc start end spans segments vector "
    "group weight draw epoch score predicted lang_pred token_ids n_tokens decoded removed kept n_dropped"
).split()


def random_words(
    rng: random.Random, word_count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(word_count)
    ]


def random_text(
    rng: random.Random, word_count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(random_words(rng, word_count, alphabet))


def _make_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema
) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, F.lit("clash"))
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, text[, source])`` rows, adding columns that collide with internal column names."""
    return _make_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, vector[, label])`` rows, adding the same extra columns as ``documents``."""
    return _make_dataframe(spark, rows, EMBEDDINGS_SCHEMA)


def numbered_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def min_component_ids(
    ids: Sequence[int | None], edges: Sequence[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
