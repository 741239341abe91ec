"""Exact medians for groups of any size. Spark's built-in ``median`` buffers all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.split_window import (
    AddMeasures,
    group_sum,
    apply_skew_aware_window,
    sum_before,
)


def with_group_median(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id: str
) -> DataFrame:
    """Add each group's ``size`` and the ``median`` of ``value_col`` to its rows. Values must not be null.

    The median of an even number of values is the mean of the middle two. ``row_id`` is a unique tiebreaker within each
    group, so even long runs of equal values can be distributed across tasks.
    """

    def compute_median(ordered_df: DataFrame, add_measures: AddMeasures) -> DataFrame:
        ranked_df = add_measures(
            ordered_df, _below=sum_before(F.lit(1)), size=group_sum(F.lit(1))
        )
        middle_value = F.when(
            F.expr("abs(2 * _below + 1 - size) <= 1"), F.col(value_col)
        )
        summed_df = add_measures(ranked_df, _middle=group_sum(middle_value))
        return summed_df.withColumn("median", F.expr("_middle / (2 - size % 2)")).drop(
            "_below", "_middle"
        )

    return apply_skew_aware_window(df, keys, [value_col, row_id], compute_median)
