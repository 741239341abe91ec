"""Surrogate keys hashed from natural keys, with collision handling that guarantees uniqueness."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.operators.joins import lookup
from spendloom.operators.split_window import SplitWindow, sum_before
from spendloom.workspace import checkpoint


def name_hash(names: Sequence[str]) -> Column:
    """Return a non-negative 63-bit hash of the columns. Null flags are included because Spark's hashes skip nulls."""
    return F.shiftrightunsigned(
        F.xxhash64(*names, *(F.isnull(name) for name in names)), 1
    )


def with_surrogate_key(
    rows: DataFrame,
    names: Sequence[str],
    id_column: str,
    hash_fn: Callable[[Sequence[str]], Column] = name_hash,
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with a unique id per natural key (``names``), and the dimension table of ids and natural keys.

    The id is a hash of the natural key, so it needs no join and is stable across builds. With billions of keys a
    few hashes do collide; those keys are assigned the ids -1, -2, ... instead.
    """
    dimension = checkpoint(
        rows.select(hash_fn(names).alias(id_column), *names).distinct()
    )
    collisions = dimension.groupBy(id_column).count().filter("count > 1")
    if collisions.isEmpty():
        return rows.withColumn(id_column, hash_fn(names)), dimension

    colliding_keys = dimension.join(collisions, id_column, "left_semi").select(*names)
    numbered_keys = checkpoint(
        SplitWindow([], names).apply(colliding_keys, _before=sum_before(F.lit(1)))
    )

    def with_id(df: DataFrame) -> DataFrame:
        final_id = F.coalesce(-1 - F.col("_before"), hash_fn(names))
        return (
            lookup(df, numbered_keys, names)
            .withColumn(id_column, final_id)
            .drop("_before")
        )

    return with_id(rows), with_id(dimension)
