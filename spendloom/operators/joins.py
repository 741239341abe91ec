"""Joins that decide whether to broadcast a side from its measured size.

Spark's own size estimate after an aggregation or an explode can be off by 1000x in either direction.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.operators.groups import KEY_HASH, SkewAwareGroups, null_safe_left_join
from spendloom.workspace import checkpoint_and_measure

BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH = ("string", "binary", "array", "map", "struct")


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``rows`` in bytes."""
    variable_width_cols = [
        name for name, dtype in rows.dtypes if dtype.startswith(_VARIABLE_WIDTH)
    ]
    length_exprs = [
        f"zeroifnull(octet_length(string(`{name}`)))" for name in variable_width_cols
    ]
    return F.zeroifnull(
        F.sum(
            F.expr(
                " + ".join([f"{_BYTES_PER_FIELD * len(rows.columns)}L", *length_exprs])
            )
        )
    )


@dataclass(frozen=True)
class JoinSide:
    """A checkpointed join input and its measured size."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        rows, metrics = checkpoint_and_measure(rows, size_bytes=total_bytes(rows))
        return cls(rows, metrics["size_bytes"])

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a broadcast join hint if it is small, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def lookup(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left-join ``rows`` with this side using null-safe equality. This side must have one row per key.

        A small side is broadcast in full. For a large side, only hot keys are broadcast and the rest use a shuffle
        join. That scans ``rows`` several times, so they should be stored or checkpointed.
        """
        if self.is_small:
            return null_safe_left_join(rows, self.hinted(), keys)
        groups = SkewAwareGroups.of(rows, keys)
        return groups.route(
            rows,
            ordinary=lambda ordinary_df: null_safe_left_join(
                ordinary_df, self.hinted(), keys
            ),
            hot=lambda hot_df: null_safe_left_join(
                hot_df, F.broadcast(self.rows.filter(groups.is_hot)), keys
            ),
        )


def lookup(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint and measure ``lookup_df``, then join it to ``rows`` with ``JoinSide.lookup``."""
    return JoinSide.of(lookup_df).lookup(rows, keys)


def key_hashes(rows: DataFrame, keys: Sequence[str]) -> JoinSide:
    """Return the distinct ``KEY_HASH`` values of ``rows``, which take eight bytes each regardless of key length."""
    return JoinSide.of(rows.select(F.xxhash64(*keys).alias(KEY_HASH)).distinct())


def split_by_hashes(
    df: DataFrame, hashes: JoinSide, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the given ``key_hashes``.

    ``df`` is not shuffled. If there are too many hashes to broadcast, every row is treated as a possible match.
    """
    if not hashes.is_small:
        return df, df.limit(0)
    join_condition = F.xxhash64(*keys) == F.col(KEY_HASH)
    return df.join(hashes.hinted(), join_condition, "left_semi"), df.join(
        hashes.hinted(), join_condition, "left_anti"
    )
