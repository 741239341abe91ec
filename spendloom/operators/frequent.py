"""Find frequent words (heavy hitters) with mergeable Misra-Gries summaries, without counting the full vocabulary.

See Agarwal et al., "Mergeable Summaries" (2012).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.text import WORD_SEPARATOR
from spendloom.workspace import checkpoint


def frequent_words(df: DataFrame, min_support: float, counters: int) -> DataFrame:
    """Return every ``word`` in the ``text`` column whose fraction of ``total_words`` is at least ``min_support``.

    ``approx_count`` never overestimates, and underestimates by at most ``total_words / (counters + 1)``. Words that
    miss the threshold by less than that may also be returned. The input is scanned once, and each task emits at most
    ``counters`` candidate words.
    """
    if counters * min_support < 1:
        raise ValueError(
            f"{counters} counters are too few to find words with a share of {min_support}"
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"word": pa.string(), "count": pa.int64()})
        summary, word_count = schema.empty_table(), 0
        for batch in batches:
            words = pc.split_pattern(batch["text"], WORD_SEPARATOR).flatten()
            word_count += len(words)
            combined = pa.concat_tables(
                [summary, pa.table(pc.value_counts(words).flatten(), schema=schema)]
            )
            merged = combined.group_by("word", use_threads=False).aggregate(
                [("count", "sum")]
            )
            counts = merged["count_sum"].to_numpy()
            cutoff = (
                np.partition(counts, -counters - 1)[-counters - 1]
                if len(counts) > counters
                else 0
            )
            summary = pa.table([merged["word"], counts - cutoff], schema=schema).filter(
                counts > cutoff
            )
        yield from summary.to_batches()
        # Words are never null, so a null word is a safe sentinel for the partition's total word count.
        yield pa.record_batch([[None], [word_count]], schema=schema)

    summaries = checkpoint(
        df.select("text").mapInArrow(summarise_partition, "word string, count bigint")
    )
    total_words = (
        summaries.filter("word IS NULL").agg(F.zeroifnull(F.sum("count"))).first()[0]
    )
    estimates = (
        summaries.filter("word IS NOT NULL")
        .groupBy("word")
        .agg(F.sum("count").alias("approx_count"))
    )
    frequent_df = estimates.filter(
        F.col("approx_count") >= (min_support - 1 / counters) * total_words
    )
    return frequent_df.withColumn("total_words", F.lit(total_words).cast("bigint"))
