import math
import random
from fractions import Fraction

from spendloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, numbered_documents, random_text


def test_histogram_statistics_match_raw_token_lengths(
    spark, many_tasks, tokenizer, encoding
):
    rng = random.Random(0)
    texts = [
        None,
        "",
        random_text(rng, 50_000),
        *(random_text(rng, rng.randrange(20)) for _ in range(95)),
        "twice",
        "twice",
    ]
    lengths = sorted(len(encoding.encode_ordinary(text or "")) for text in texts)
    histogram = length_histogram(
        documents(spark, [(None, text) for text in texts]), tokenizer
    )

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(size):
        tail = [length for length in lengths if length >= size]
        quantile = sum(length <= size for length in lengths) / len(lengths)
        return (
            size,
            lengths.count(size),
            len(tail),
            sum(tail),
            count_retained(size),
            quantile,
            len(lengths),
            sum(lengths),
        )

    assert_same_rows(histogram, map(build_expected_row, set(lengths)))
    limits = [*range(60), 4096, 10**10]
    expected = [
        (
            limit,
            sum(size > limit for size in lengths),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]
    assert_same_rows(truncated_totals(histogram, limits), expected)
    quantiles = [0.0, 0.07, 0.5, 0.995, 1.0]
    ranks = [max(math.ceil(Fraction(str(q)) * len(lengths)), 1) for q in quantiles]
    assert_same_rows(
        length_quantiles(histogram, quantiles),
        zip(quantiles, (lengths[rank - 1] for rank in ranks)),
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert length_histogram(numbered_documents(spark, []), tokenizer).collect() == []
