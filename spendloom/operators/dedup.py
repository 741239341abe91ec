"""Deduplication operators. Rows are ranked by a total order, so merges are idempotent and order-independent."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.operators.groups import group_by_with_hash_prefix
from spendloom.operators.reshape import long_to_wide, wide_to_long


def _ranking_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a struct of the non-key columns that sorts by ``order_by`` first and ties only for identical rows.

    Spark treats 0.0 and -0.0 as equal, so a final field breaks ties between rows that differ only in a zero's sign.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    negative_zero_bits = [
        f"if(`{name}` = 0 AND string(`{name}`) = '-0.0', {2**bit}, 0)"
        for bit, name in enumerate(float_cols)
    ]
    return F.struct(
        *order_by,
        *tiebreak_cols,
        F.expr(" + ".join(["0", *negative_zero_bits])).alias("_negative_zeros"),
    )


def _unpack_ranking_struct(
    df: DataFrame, columns: Sequence[str], count_as: str | None
) -> DataFrame:
    select_exprs = [
        f"`{name}`" if name in df.columns else f"_row.`{name}`" for name in columns
    ]
    return df.selectExpr(
        *select_exprs, *([f"_count AS `{count_as}`"] if count_as else [])
    )


def keep_max_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values (NaN highest, null lowest).

    Null keys compare equal, and the remaining columns break ties. ``count_as`` names an optional column with each
    key's row count. Uses an aggregation rather than a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    packed_df = df.select(*keys, _ranking_struct(df, keys, order_by).alias("_row"))
    deduped_df = group_by_with_hash_prefix(packed_df, keys).agg(
        F.max("_row").alias("_row"), F.count("*").alias("_count")
    )
    return _unpack_ranking_struct(deduped_df, df.columns, count_as)


def keep_max_by_key_and_year(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate like ``keep_max_by_key`` on ``keys`` and ``year``, shuffling all years of a key as one wide row."""
    packed_df = df.select(
        *keys, "year", _ranking_struct(df, [*keys, "year"], order_by).alias("_row")
    )
    wide_df = long_to_wide(packed_df, keys, _row="max(_row)", _count="count(*)")
    deduped_df = wide_to_long(wide_df, keys, ["_row", "_count"]).filter("_count > 0")
    return _unpack_ranking_struct(deduped_df, df.columns, count_as)


def changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's highest-ranked row in ``new_df`` if it differs from the highest-ranked row in ``old_df``.

    The ``previous`` struct holds the non-key columns of that old row, or null for a new key.
    """
    row_struct = _ranking_struct(new_df, keys, order_by)
    sides = [
        old_df.select(*keys, row_struct.alias("previous")),
        new_df.select(*keys, row_struct.alias("_row")),
    ]
    grouped = group_by_with_hash_prefix(
        sides[0].unionByName(sides[1], allowMissingColumns=True), keys
    )
    comparison_df = grouped.agg(
        F.max("_row").alias("_row"), F.max("previous").alias("previous")
    )
    return _unpack_ranking_struct(
        comparison_df.filter("_row IS NOT NULL AND NOT _row <=> previous"),
        [*new_df.columns, "previous"],
        None,
    )


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, for streams in which a single row may be heavily duplicated.

    Streaming ``dropDuplicates`` shuffles every row, so each task first deduplicates within each Arrow batch. A hot key
    then shuffles only one row per batch of 10,000.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
