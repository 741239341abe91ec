"""Skew-aware group operations, for data in which some groups are far too large for one task.

Most groups are small and best handled by a window or a shuffle join. Hot keys are detected with a count, which is
partially aggregated before its shuffle, and routed through a separate plan that gives the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spendloom.session import SHUFFLE_PARTITIONS, fixed_partition_count

HOT_GROUP_ROWS = 10_000
# Cap on hot groups per shuffle partition. Any group beyond the cap is under 1/8 the size of an average partition.
HOT_GROUPS_PER_TASK = 8

KEY_HASH = "_key_hash"

Transform = Callable[[DataFrame], DataFrame]


def group_by_with_hash_prefix(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with an extra leading ``KEY_HASH`` column.

    Aggregating structs requires a sort, which first compares an eight-byte prefix of the leading column. A hash makes
    that prefix distinct for nearly all keys, whereas names often share a prefix.
    """
    return rows.groupBy(F.xxhash64(*keys).alias(KEY_HASH), *keys)


def null_safe_left_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join on ``keys`` with null-safe equality, matching how ``groupBy`` treats nulls."""
    right_keys = {key: f"_other_{key}" for key in keys}
    join_conditions = [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys]
    return rows.join(
        right_df.withColumnsRenamed(right_keys), join_conditions, "left"
    ).drop(*right_keys.values())


def with_window_aggregates(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group ``aggregates`` to each row using a window. Every group must fit in one task."""
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )


def with_broadcast_aggregates(
    hot: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group ``aggregates`` to hot-key rows, using a broadcast join to avoid shuffling them.

    The broadcast is small because there are at most ``HOT_GROUPS_PER_TASK`` hot groups per shuffle partition.
    """
    aggregates_df = hot.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return null_safe_left_join(hot, F.broadcast(aggregates_df), keys)


@dataclass(frozen=True)
class SkewAwareGroups:
    """Grouping columns and the hashes of their hot keys, used to process skewed groups separately."""

    keys: Sequence[str]
    hot_hashes: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys. This scans ``rows``, so they should be stored or checkpointed."""
        group_sizes = rows.groupBy(F.xxhash64(*keys).alias(KEY_HASH)).count()
        max_hot_groups = HOT_GROUPS_PER_TASK * int(
            rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)
        )
        hot_groups = (
            group_sizes.filter(F.col("count") > HOT_GROUP_ROWS)
            .orderBy(F.desc("count"))
            .limit(max_hot_groups)
        )
        return cls(keys, [row[KEY_HASH] for row in hot_groups.collect()])

    @property
    def is_hot(self) -> Column:
        """Whether a row is in a hot group. Hash collisions are harmless: the whole colliding group counts as hot."""
        return F.xxhash64(*self.keys).isin(list(self.hot_hashes))

    def route(self, rows: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``ordinary`` to non-skewed groups and ``hot`` to hot groups, then union the results."""
        if not self.hot_hashes:
            return ordinary(rows)
        is_hot = self.is_hot
        return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))

    def lay_out_ordinary(self, rows: DataFrame) -> DataFrame:
        """Return non-skewed rows partitioned and sorted so ``with_window_aggregates`` needs no shuffle or sort."""
        partitioned_df = rows.filter(~self.is_hot).repartition(
            fixed_partition_count(rows.sparkSession), *self.keys
        )
        return partitioned_df.sortWithinPartitions(*self.keys)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, for groups of any size. ``rows`` should be stored or checkpointed."""
    return SkewAwareGroups.of(rows, keys).route(
        rows,
        ordinary=lambda ordinary: with_window_aggregates(ordinary, keys, aggregates),
        hot=lambda hot: with_broadcast_aggregates(hot, keys, aggregates),
    )
