"""Language identification using a byte-level bidirectional GRU.

The network classifies every byte of a text, window by window, and document probabilities are the mean of the per-byte
probabilities. See Kocmi and Bojar, "LanideNN: Multilingual Language Identification on Character Window" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    flat_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    find_runs,
)
from spendloom.llm.frames import map_chunks, utf8, with_fields
from spendloom.llm.gru import PADDING, BiGru
from spendloom.operators.joins import lookup

UNDETERMINED = "und"

# Hidden states (windows times units) per forward pass, kept small enough to fit in the CPU cache.
_STATES_PER_PASS = 16_384
_WINDOWS_PER_UPDATE = 64
_LEARNING_RATE = 0.03
_SAMPLE_HASH_RANGE = 2**53


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: BiGru
    window: int

    def byte_probabilities(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and ``BiGru.probabilities`` for each batch of windows, in input order."""
        data, offsets = flat_bytes(texts)
        window_counts = -(-np.diff(offsets) // self.window)
        text_indices = lengths_to_row_indices(window_counts)
        starts = offsets[text_indices] + self.window * concat_ranges(0, window_counts)
        batch_size = max(_STATES_PER_PASS // self.network.units, 1)
        for batch_start in range(0, len(text_indices), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            windows = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1], self.window
            )
            yield text_indices[batch], self.network.probabilities(windows)


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    docs_per_language: int = 1000,
    max_docs: int = 50_000,
    excerpt_bytes: int = 2048,
    units: int = 8,
    window: int = 64,
    updates: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on a bounded sample determined by the texts and the seed, regardless of row order or partitioning.

    Samples about ``docs_per_language`` documents per language, up to ``max_docs`` in total, and takes an excerpt of up
    to ``excerpt_bytes`` from each at a random offset. Duplicates count once. Rows with a null language or no letters
    are ignored; if no rows remain, the model predicts ``und`` for every text. Increase ``units`` and ``updates`` when
    training on many languages.
    """
    rows = labelled_df.select(
        _utf8_if_has_letters(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    )
    text = F.col("text")
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(_SAMPLE_HASH_RANGE))
    excerpt_offset = (
        sample_hash % F.greatest(F.length(text) - excerpt_bytes + 1, F.lit(1))
    ).cast("int")
    sample = (
        lookup(
            rows,
            labelled_df.groupBy(F.col(lang_col).cast("string").alias("lang")).count(),
            ["lang"],
        )
        # Approximate each text's random rank within its language, to avoid repartitioning by language.
        .withColumn("turn", sample_hash / _SAMPLE_HASH_RANGE * F.col("count"))
        .filter(
            F.isnotnull("lang")
            & (F.col("turn") < docs_per_language)
            & (F.length(text) > 0)
        )
        .select(
            "lang",
            "turn",
            text.substr(excerpt_offset + 1, F.lit(excerpt_bytes)).alias("excerpt"),
        )
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_docs)
        .toArrow()
        .sort_by([("lang", "ascending"), ("turn", "ascending")])
    )
    rng = np.random.default_rng(seed)
    if sample.num_rows == 0:
        return LanguageModel((UNDETERMINED,), BiGru.random(units, 1, rng), window)
    langs = sample["lang"].combine_chunks().dictionary_encode()
    network = BiGru.random(units, len(langs.dictionary), rng)
    batches = _training_batches(
        sample["excerpt"].combine_chunks(), langs.indices.to_numpy(), window, rng
    )
    network.train(
        batches, np.linspace(_LEARNING_RATE, 0, updates, endpoint=False).tolist()
    )
    return LanguageModel(tuple(langs.dictionary.to_pylist()), network, window)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its mean-pooled probability ``score``, and ``lang_scores`` in ``model.languages`` order.

    Texts are never truncated. Ties resolve to the first language. Null texts and texts with no letters are labelled
    ``und`` with scores of 0. Duplicate rows are each labelled, empty input gives empty output, and existing columns
    with these three names are overwritten. Does not shuffle.
    """

    def predict_languages(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        sums = np.zeros((len(texts), len(model.languages)))
        for text_indices, probabilities in model.byte_probabilities(texts):
            np.add.at(sums, text_indices, probabilities.sum(0).T)
        # Round because the last digits of float32 results can vary with how the windows are batched.
        scores = np.round(sums / np.maximum(sums.sum(1, keepdims=True), 0.5), 5)
        predictions = np.where(sums.any(1), scores.argmax(1), len(model.languages))
        lang_scores = list_array(
            scores.ravel(), np.arange(len(texts) + 1) * len(model.languages)
        )
        return [
            pa.array([*model.languages, UNDETERMINED]).take(predictions),
            scores.max(1),
            lang_scores,
        ]

    schema = "lang_pred string, score double, lang_scores array<double>"
    return with_fields(
        docs,
        map_chunks(_utf8_if_has_letters(text_col), schema, lambda: predict_languages),
    )


def label_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_spans``: byte ranges from ``start`` to ``end`` (exclusive) with the same predicted ``lang``.

    The spans cover the whole text. Null texts and texts with no letters have no spans.
    """

    def predict_spans(texts: pa.Array) -> list[pa.Array]:
        batch_labels = [
            probs.argmax(1).T[probs.any(1).T]
            for _, probs in model.byte_probabilities(texts)
        ]
        labels = np.concatenate([np.zeros(0, np.int64), *batch_labels])
        offsets = flat_bytes(texts)[1]
        text_indices = lengths_to_row_indices(np.diff(offsets))
        run_starts, run_lengths = find_runs(text_indices, labels)
        span_starts = run_starts - offsets[text_indices[run_starts]]
        fields = [
            span_starts,
            span_starts + run_lengths,
            pa.array(model.languages).take(labels[run_starts]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return [
            list_array(
                spans,
                lengths_to_offsets(
                    np.bincount(text_indices[run_starts], minlength=len(texts))
                ),
            )
        ]

    schema = "lang_spans array<struct<start: bigint, end: bigint, lang: string>>"
    return with_fields(
        docs, map_chunks(_utf8_if_has_letters(text_col), schema, lambda: predict_spans)
    )


def _utf8_if_has_letters(text_col: str) -> Column:
    return F.when(F.col(text_col).rlike(r"\p{L}"), utf8(text_col)).otherwise(F.lit(b""))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip").astype(np.intp), PADDING
    )


def _training_batches(
    excerpts: pa.Array, labels: np.ndarray, width: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced random windows indefinitely, some truncated. Excerpts must be sorted by label."""
    (data, offsets), (label_starts, label_counts) = flat_bytes(excerpts), find_runs(
        labels
    )
    lengths = np.diff(offsets)
    while True:
        sampled_labels = rng.integers(len(label_starts), size=_WINDOWS_PER_UPDATE)
        rows = label_starts[sampled_labels] + rng.integers(label_counts[sampled_labels])
        starts = offsets[rows] + rng.integers(np.maximum(lengths[rows] - width, 0) + 1)
        ends = np.minimum(
            offsets[rows + 1], starts + rng.integers(1, 4 * width, len(rows))
        )
        yield _extract_windows(data, starts, ends, width), labels[rows]
