import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm.quality import Ftrl, HashedNgrams, fit_quality_model, score_quality
from tests.llm.corpora import documents, numbered_documents, random_text


def labelled_documents(spark, rows):
    return documents(spark, rows).withColumnRenamed("source", "quality")


def make_examples(rng, count):
    """Yield synthetic labelled texts whose two classes share a vocabulary and differ only in word order."""
    for doc_id in range(count):
        label, start = int(rng.random() < 0.8), rng.randrange(9)
        words = [
            f"w{(start + step * (1 if label else -1)) % 9}"
            for step in range(rng.randint(9, 40))
        ]
        yield doc_id, " ".join(words), str(label)


def test_features_are_sqrt_of_unigram_and_bigram_frequencies():
    texts = ["", "One", "a b, a b!!\n a", " \t", "é ü é é é", "One"]
    offsets, indices, values = HashedNgrams()(pa.array(texts).cast(pa.binary()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        words = re.findall(r"\w+|[^\w\s]+", text)
        contexts = zip(words, ["", *words], ["", "", *words])
        words = [
            1 if word == prev else 2 if word == prev2 else word
            for word, prev, prev2 in contexts
        ]
        counts = Counter([*words, *zip(words, words[1:])])
        assert sorted(values[start:end] ** 2 * counts.total()) == pytest.approx(
            sorted(counts.values())
        )
    assert indices[0] == indices[-1]


def test_ftrl_matches_published_update_rule():
    optimiser = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=0.2, epochs=4, min_updates=0)
    values = [0.8, 0.01, 1.0]
    z = [0.0] * 3
    n = [0.0] * 3

    def compute_weights():
        return [
            (
                0
                if abs(a) <= 0.1
                else -(a - math.copysign(0.1, a)) / ((1 + b**0.5) / 0.5 + 0.2)
            )
            for a, b in zip(z, n)
        ]

    for _ in range(4):
        weights = compute_weights()
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - 1
        for i, value in enumerate(values):
            gradient = error * value
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    fitted = optimiser.fit(
        [(np.arange(2), np.array(values[:2]))], np.ones(1), 2, seed=0
    )
    assert fitted.tolist() == pytest.approx(compute_weights()) and fitted[1] == 0


def test_scores_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    training = list(make_examples(rng, 200))
    training += [training[0], (None, None, "1"), (0, "w1", None), (0, "w1", "?")]
    model = fit_quality_model(labelled_documents(spark, training))
    rows = [
        *make_examples(rng, 100),
        (None, "w1 w2 w3 " * 100 + "w8 w7 w6 w5 w4 w3 w2 w1 w0 " * 100_000, "0"),
    ]
    *scored, null, empty = score_quality(
        labelled_documents(spark, [*rows, rows[0], (0, None), (0, "")]), model
    ).collect()

    assert [str(row.predicted) for row in scored] == [
        label for *_, label in [*rows, rows[0]]
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in [*scored, null]
    )
    assert (
        null.score == empty.score == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    assert score_quality(numbered_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("bound", [{"max_docs": 5}, {"max_bytes": 5 * 4}])
def test_training_sample_is_bounded_and_independent_of_partitioning(spark, bound):
    docs = labelled_documents(
        spark, [(doc_id, f"w{doc_id}", str(doc_id % 2)) for doc_id in range(100, 200)]
    )
    model_a, model_b = (
        fit_quality_model(df, optimiser=Ftrl(l1=0), **bound)
        for df in (docs, docs.repartition(3))
    )
    assert len(model_a.buckets) == 5 and np.array_equal(
        model_a.weights, model_b.weights
    )


def test_untrained_model_scores_one_half(spark):
    scored = score_quality(
        numbered_documents(spark, ["some text"]),
        fit_quality_model(labelled_documents(spark, [])),
    ).first()
    assert (scored.score, scored.predicted) == (0.5, 1)


def test_detects_repetition_of_unseen_words(spark):
    rng = random.Random(1)
    rows = [
        (
            (id_, random_text(rng, 30), "1")
            if id_ % 4
            else (id_, f"{random_text(rng, 1)}. " * 30, "0")
        )
        for id_ in range(80)
    ]
    scored = score_quality(
        labelled_documents(spark, rows[40:]),
        fit_quality_model(labelled_documents(spark, rows[:40])),
    ).collect()
    assert all(str(row.predicted) == row.quality for row in scored)
