"""Operators on half-open offset ranges, ``[start_offset, end_offset)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.split_window import SplitWindow, max_before, sum_before

_CHUNKS_PER_STEP = 10_000


def compute_coverage(ranges: DataFrame) -> DataFrame:
    """Split the offsets from 0 to the highest covered offset into maximal ranges of constant ``claim_count``.

    ``claim_count`` is the number of input ranges covering an offset. It is computed as a running sum over range
    boundaries (a sweep line), so the cost depends on the number of ranges, not their lengths.
    """
    non_empty_ranges = ranges.filter("start_offset < end_offset")
    bounds = non_empty_ranges.selectExpr(
        "stack(2, start_offset, 1, end_offset, -1) AS (bound, step)"
    )
    deltas = (
        bounds.groupBy("bound").agg(F.sum("step").alias("step")).filter("step != 0")
    )
    coverage_df = SplitWindow([], ["bound"]).apply(
        deltas,
        claim_count=sum_before(F.col("step")),
        previous_bound=max_before(F.col("bound")),
    )
    return coverage_df.filter("bound > 0").select(
        F.zeroifnull("previous_bound").alias("start_offset"),
        F.col("bound").alias("end_offset"),
        "claim_count",
    )


def consecutive_runs(offsets: DataFrame) -> DataFrame:
    """Merge distinct, non-negative ``row_offset`` values into maximal contiguous ranges."""
    unit_ranges = offsets.selectExpr(
        "row_offset AS start_offset", "row_offset + 1 AS end_offset"
    )
    return compute_coverage(unit_ranges).filter("claim_count > 0").drop("claim_count")


def _split_ranges(ranges: DataFrame, chunk_size: int) -> DataFrame:
    chunk_starts = ranges.withColumn(
        "start_offset",
        F.expr(f"explode(sequence(start_offset, end_offset - 1, {chunk_size}))"),
    )
    return chunk_starts.withColumn(
        "end_offset",
        F.expr(f"start_offset + least(end_offset - start_offset, {chunk_size})"),
    )


def cut(ranges: DataFrame, chunk_size: int) -> DataFrame:
    """Split each range, from its start, into chunks of at most ``chunk_size`` offsets.

    Splits in two stages with a repartition between them, so the chunks of one huge range are spread across tasks.
    """
    num_partitions = ranges.sparkSession.sparkContext.defaultParallelism
    return _split_ranges(
        _split_ranges(ranges, chunk_size * _CHUNKS_PER_STEP).repartition(
            num_partitions, "start_offset"
        ),
        chunk_size,
    )
