"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Case is preserved and each punctuation run
is a separate token, since all-caps text and symbol noise are strong signals of low quality. So is repetition: a word
equal to either of the previous two is replaced with a repeat marker that does not depend on the word.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    flat_bytes,
    hash_words,
    list_array,
    lengths_to_row_indices,
    find_runs,
    mix64,
)
from spendloom.llm.frames import WHITE_SPACE, map_chunks, utf8, with_fields

_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[list(WHITE_SPACE)] = 0
_BYTE_CLASSES[list(string.punctuation.encode())] = 2
_REPEAT_LAGS = (2, 1)


class SparseRows(NamedTuple):
    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """A feature hasher that counts word n-grams up to length ``order`` in ``2 ** bits`` buckets."""

    order: int = 2
    bits: int = 20

    def __call__(self, texts: pa.Array) -> SparseRows:
        """Return the square roots of each text's relative n-gram frequencies, so non-empty rows have unit L2 norm."""
        words, offsets = hash_words(*flat_bytes(texts), _BYTE_CLASSES)
        text_indices = lengths_to_row_indices(np.diff(offsets))
        keys = []
        ngrams = words = _mark_repeated_words(words, text_indices)
        for shift in range(self.order):
            ngrams = mix64(mix64(ngrams[:-1]) + words[shift:]) if shift else words
            ngram_keys = text_indices[shift:] << self.bits | (
                ngrams >> np.uint64(64 - self.bits)
            ).view(np.int64)
            keys.append(ngram_keys[text_indices[shift:] == text_indices[: len(ngrams)]])
        keys = np.sort(np.concatenate(keys))
        run_starts, counts = find_runs(keys)
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << self.bits)
        offsets = np.searchsorted(run_starts, bounds)
        values = np.sqrt(counts / np.repeat(np.diff(bounds), np.diff(offsets)))
        return SparseRows(offsets, keys[run_starts] & (2**self.bits - 1), values)


@dataclass(frozen=True)
class Ftrl:
    """A follow-the-regularised-leader optimiser with per-coordinate learning rates and L1 and L2 penalties.

    Trains for ``epochs`` epochs, or for more if a small dataset needs them to reach about ``min_updates`` updates.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    min_updates: int = 4000

    def fit(
        self,
        rows: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        width: int,
        seed: int,
    ) -> np.ndarray:
        """Fit on sparse ``(indices, values)`` examples and return ``width`` weights followed by the intercept."""
        grad_sums, squared_sums = np.zeros((2, width + 1))
        rng = np.random.default_rng(seed)
        for _ in range(max(self.epochs, self.min_updates // max(len(labels), 1))):
            for row in rng.permutation(len(labels)):
                indices, values = rows[row]
                active = np.append(indices, width)
                values = np.append(values, 1.0)
                old_sums = grad_sums[active]
                old_sq = squared_sums[active]
                weights = self._leader(old_sums, old_sq)
                gradient = (_sigmoid(weights @ values) - labels[row]) * values
                squared_sums[active] = new_sq = old_sq + gradient**2
                grad_sums[active] = (
                    old_sums
                    + gradient
                    - (np.sqrt(new_sq) - np.sqrt(old_sq)) / self.alpha * weights
                )
        return self._leader(grad_sums, squared_sums)

    def _leader(self, grad_sums: np.ndarray, squared_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties."""
        thresholded = grad_sums - grad_sums.clip(-self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A sparse logistic regression model that stores only the non-zero weights and their hash buckets."""

    features: HashedNgrams
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using one sparse dot product per text."""
        weights = np.zeros(2**self.features.bits, np.float32)
        weights[self.buckets] = self.weights
        rows = self.features(texts)
        products = np.bincount(
            lengths_to_row_indices(np.diff(rows.offsets)),
            weights[rows.indices] * rows.values,
            len(texts),
        )
        return _sigmoid(self.intercept + products)


def fit_quality_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    *,
    max_docs: int = 10_000,
    max_bytes: int = 32 * 2**20,
    features: HashedNgrams = HashedNgrams(),
    optimiser: Ftrl = Ftrl(),
    seed: int = 0,
) -> QualityModel:
    """Train on a random sample of whole texts, limited to ``max_docs`` texts and ``max_bytes`` in total.

    The sample depends on the rows and the seed, not on row order or partitioning. Sampling scans ``labelled_df`` twice.
    Rows whose label is not 0 or 1 are dropped, rows are deduplicated by text and label, and null texts are treated as
    empty. With no training examples, the model scores every text 0.5.
    """
    examples = (
        labelled_df.select(
            utf8(text_col).alias("text"),
            F.col(label_col).try_cast("double").alias("label"),
        )
        .filter(F.col("label").isin(0, 1))
        .withColumn("draw", F.xxhash64(F.lit(seed), "text", "label"))
        .filter(F.length("text") <= max_bytes)
    )
    sizes = (
        examples.select("draw", F.length("text").alias("size"))
        .distinct()
        .orderBy("draw")
        .limit(max_docs)
        .toArrow()
    )
    sampled_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    if len(sampled_hashes) == 0:
        return QualityModel(
            features, np.zeros(0, np.int32), np.zeros(0, np.float32), 0.0
        )

    def featurise(texts: pa.Array) -> list[pa.Array]:
        offsets, indices, values = features(texts)
        return [
            list_array(indices.astype(np.int32), offsets),
            list_array(values.astype(np.float32), offsets),
        ]

    sample = examples.filter(F.col("draw") <= int(sampled_hashes[-1])).distinct()
    vectors = map_chunks(
        F.col("text"), "indices array<int>, values array<float>", lambda: featurise
    )
    table = with_fields(sample, vectors).drop("text").toArrow()
    order = np.argsort(table["draw"].to_numpy()).tolist()
    rows = [
        (
            table["indices"][row].values.to_numpy(),
            table["values"][row].values.to_numpy(),
        )
        for row in order
    ]
    weights = optimiser.fit(
        rows, table["label"].to_numpy()[order], 2**features.bits, seed
    )
    buckets = np.flatnonzero(weights[:-1]).astype(np.int32)
    return QualityModel(
        features, buckets, weights[buckets].astype(np.float32), float(weights[-1])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1 for the whole text, and ``predicted``, which is 1 if ``score >= 0.5``.

    Null texts and texts with no words are scored from the intercept alone. Duplicate rows are each scored, empty input
    gives empty output, and existing columns with these two names are overwritten. Does not shuffle.
    """

    def classify(texts: pa.Array) -> list[np.ndarray]:
        scores = model.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return with_fields(
        docs,
        map_chunks(utf8(text_col), "score double, predicted int", lambda: classify),
    )


def _mark_repeated_words(words: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    marked = words.copy()
    for lag, marker in zip(_REPEAT_LAGS, mix64(np.array(_REPEAT_LAGS, np.uint64))):
        marked[lag:][
            (words[lag:] == words[:-lag]) & (text_indices[lag:] == text_indices[:-lag])
        ] = marker
    return marked


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
