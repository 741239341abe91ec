"""Ordered window aggregates over groups that are too large for one task, including global windows.

Rows are range-partitioned into slices of roughly equal size, so a large group spans many slices. A standard window
runs over each slice in its own task, and the result is merged with partial aggregates from the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendloom.operators.groups import KEY_HASH, SkewAwareGroups
from spendloom.session import SHUFFLE_PARTITIONS
from spendloom.workspace import checkpoint

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """An aggregate over a window frame, with a function that combines its slice-local and cross-slice results."""

    value: Column
    aggregate: Callable[[Column], Column]
    frame: tuple[int, int]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, value: Column | None = None) -> Column:
        return self.aggregate(self.value if value is None else value).over(
            window.rowsBetween(*self.frame)
        )


def sum_before(value: Column) -> Measure:
    """Return the sum over the group's preceding rows, or 0 for its first row."""
    return Measure(
        value,
        F.sum,
        _PRECEDING_FRAME,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def max_before(value: Column) -> Measure:
    """Return the maximum over the group's preceding rows, or null for its first row."""
    return Measure(value, F.max, _PRECEDING_FRAME, F.greatest)


def next_value(value: Column) -> Measure:
    """Return the next row's value, or null for the group's last row. Values must be non-decreasing in window order."""
    return Measure(value, F.min, (1, 1), F.least)


def group_sum(value: Column) -> Measure:
    """Return the sum over the whole group."""
    return Measure(
        value, F.sum, _UNBOUNDED_FRAME, lambda local, total: F.coalesce(total, local)
    )


class AddMeasures(Protocol):
    def __call__(self, rows: DataFrame, /, **measures: Measure) -> DataFrame:
        """Add a column for each measure."""


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by ``keys`` and sorted by ``order``. Ties on both share a slice, so they should be rare."""

    keys: Sequence[str]
    order: Sequence[str | Column]

    def slice(self, rows: DataFrame) -> DataFrame:
        """Range-partition ``rows`` into slices and checkpoint them, as sampled bounds could change on recomputation."""
        return checkpoint(
            rows.repartitionByRange(*self.keys, *self.order).withColumn(
                _SLICE, F.spark_partition_id()
            )
        )

    def measure(self, sliced: DataFrame, /, **measures: Measure) -> DataFrame:
        """Add a column for each measure to the output of ``slice``, which may since have been filtered or measured."""
        slice_window = Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)
        local_aggs = {
            name: measure.over(slice_window) for name, measure in measures.items()
        }
        combined = {
            name: measure.combine(F.col(name), F.col("_carried")[name])
            for name, measure in measures.items()
        }
        return (
            sliced.repartitionById(
                int(sliced.sparkSession.conf.get(SHUFFLE_PARTITIONS)), _SLICE
            )
            .withColumns(local_aggs | {"_group": self._group()})
            .join(
                F.broadcast(self._carried(sliced, measures)), [_SLICE, "_group"], "left"
            )
            .withColumns(combined)
            .select(*sliced.columns, *measures)
        )

    def apply(self, rows: DataFrame, /, **measures: Measure) -> DataFrame:
        """Run ``slice`` and ``measure`` in one step."""
        return self.measure(self.slice(rows), **measures).drop(_SLICE)

    def _group(self) -> Column:
        return F.struct(*self.keys, F.col(_SLICE).isNull().alias("_never_empty"))

    def _carried(self, sliced: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        """Return cross-slice aggregates: at most two rows per slice, as only its last group can extend past it."""
        rows = sliced.withColumn("_group", self._group())
        if self.keys:
            last_groups = (
                rows.groupBy(_SLICE)
                .agg(F.max("_group").alias("_group"))
                .select("_group")
            )
            rows = rows.join(F.broadcast(last_groups), "_group", "left_semi")
        partial_aggs = rows.groupBy(_SLICE, "_group").agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        group_window = Window.partitionBy("_group").orderBy(_SLICE)
        cross_slice_aggs = [
            measure.over(group_window, F.col(name)).alias(name)
            for name, measure in measures.items()
        ]
        return partial_aggs.select(
            _SLICE, "_group", F.struct(*cross_slice_aggs).alias("_carried")
        )


def apply_skew_aware_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    transform: Callable[[DataFrame, AddMeasures], DataFrame],
) -> DataFrame:
    """Run ``transform(rows, add_measures)`` with a split window for hot keys and a standard window for the rest.

    ``rows`` is scanned several times, so it should be materialized or checkpointed.
    """
    window = Window.partitionBy(KEY_HASH, *keys).orderBy(*order)
    split_window = SplitWindow(keys, order)

    def add_unsplit_measures(unskewed: DataFrame, /, **measures: Measure) -> DataFrame:
        df = unskewed.withColumns(
            {name: measure.over(window) for name, measure in measures.items()}
        )
        return df.withColumns(
            {
                name: measure.combine(F.col(name), F.lit(None))
                for name, measure in measures.items()
            }
        )

    result = SkewAwareGroups.of(rows, keys).route(
        rows.withColumn(KEY_HASH, F.xxhash64(*keys)),
        ordinary=lambda unskewed: transform(unskewed, add_unsplit_measures),
        hot=lambda skewed: transform(
            split_window.slice(skewed), split_window.measure
        ).drop(_SLICE),
    )
    return result.drop(KEY_HASH)
