"""Exact token counts from a histogram of token lengths.

The corpus is tokenized once and aggregated to one row per length, at most sqrt(2 * tokens) + 1 rows. Suffix sums over
these rows give totals, quantiles and truncation losses for any context limit without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.bpe import Codec, Tokenizer
from spendloom.llm.frames import ChunkFunction, map_chunks, stored, utf8, with_fields
from spendloom.operators.split_window import SplitWindow, group_sum, sum_before


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, or 0 if the text is null or empty."""

    def init_task() -> ChunkFunction:
        codec = Codec(tokenizer)
        return lambda texts: [codec.encode(texts).value_lengths().cast("int64")]

    return with_fields(docs, map_chunks(utf8(text_col), "n_tokens bigint", init_task))


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Build a histogram with one row per distinct document length ``n_tokens``.

    Null and empty texts have length 0, duplicate rows are counted separately, and other columns are ignored. Empty
    input returns no rows.

    - ``n_docs``: the number of documents of this length.
    - ``docs_at_least``, ``tokens_at_least``: suffix sums over documents of this length or longer.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length.
    - ``quantile``: the fraction of documents of this length or shorter.
    - ``total_docs``, ``total_tokens``: corpus-wide totals.
    """
    lengths = count_tokens(docs.select(text_col), tokenizer, text_col)
    counts = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    n_docs = F.col("n_docs")
    tokens = F.col("n_docs") * F.col("n_tokens")
    running_totals = SplitWindow([], [F.desc("n_tokens")]).apply(
        counts,
        docs_longer=sum_before(n_docs),
        tokens_longer=sum_before(tokens),
        total_docs=group_sum(n_docs),
        total_tokens=group_sum(tokens),
    )
    return running_totals.selectExpr(
        "n_tokens",
        "n_docs",
        "docs_longer + n_docs AS docs_at_least",
        "tokens_longer + n_docs * n_tokens AS tokens_at_least",
        "total_tokens - tokens_longer + docs_longer * n_tokens AS truncated_tokens",
        "(total_docs - docs_longer) / total_docs AS quantile",
        "total_docs",
        "total_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the documents truncated and the tokens kept and lost at each ``context_limit``.

    Limits need not match a length in the histogram. An empty histogram returns no rows.
    """
    exceeds_limit = F.col("n_tokens") > F.col("context_limit")
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<bigint>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.zeroifnull(F.max(F.when(exceeds_limit, F.col("docs_at_least")))).alias(
                "docs_cut"
            ),
            F.zeroifnull(F.max(F.when(exceeds_limit, F.col("tokens_at_least")))).alias(
                "tokens_of_cut"
            ),
        )
        .withColumn("tokens_lost", F.expr("tokens_of_cut - docs_cut * context_limit"))
        .selectExpr(
            "context_limit",
            "docs_cut",
            "total_tokens - tokens_lost AS tokens_kept",
            "tokens_lost",
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability ``share``, return the smallest ``n_tokens`` covering at least that fraction of documents."""
    exact_probabilities = F.array(
        *(F.lit(Decimal(str(p))).cast("decimal(13, 12)") for p in probabilities)
    )
    return (
        histogram.withColumn("share", F.explode(exact_probabilities))
        .filter("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
