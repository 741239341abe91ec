import random

import numpy as np
import pytest

from spendloom.llm.gru import PADDING, BiGru
from spendloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    label_spans,
)
from tests.llm.corpora import documents, numbered_documents

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {
    "up": ["abc", "bcd", "cda"],
    "down": ["cba", "dcb", "adc"],
    "rare": ["äö", "üß"],
}


def random_language_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def labelled_documents(spark, rows):
    return documents(spark, rows).withColumnRenamed("source", "lang")


@pytest.fixture(scope="module")
def training_docs(spark):
    rng = random.Random(0)
    languages = ["up"] * 300 + ["down"] * 50 + ["rare"] * 2
    rows = [
        (doc_id, random_language_text(rng, language, 30), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, None, "none"),
        (None, "12 34", "digits"),
        (None, "unlabelled", None),
    ]
    return labelled_documents(spark, rows)


@pytest.fixture(scope="module")
def model(training_docs):
    return fit_language_model(training_docs, docs_per_language=20, updates=100)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru(*(weights.astype(float) for weights in BiGru.random(3, 2, rng)))
    windows = rng.integers(4, size=(6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 1] = PADDING

    def loss(weights):
        return -np.log(
            BiGru(*weights).probabilities(windows)[:, labels, range(3)][
                windows != PADDING
            ]
        ).mean()

    for i, gradient in enumerate(network.gradients(windows, labels)):
        step = [
            1e-6 * rng.normal(size=weights.shape) * (weights != 0 if i == 0 else 1)
            for weights in network
        ]
        loss_plus, loss_minus = (
            loss(
                [
                    weights + sign * step[j] * (j == i)
                    for j, weights in enumerate(network)
                ]
            )
            for sign in (1, -1)
        )
        assert (gradient * step[i]).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_network_ignores_padding_and_is_bidirectional():
    network = BiGru.random(4, 2, np.random.default_rng(1))
    window = np.array([[1], [2], [3]])
    baseline = network.probabilities(window)
    assert np.allclose(
        network.probabilities(np.vstack([window, [[PADDING]] * 2]))[:3], baseline
    )
    assert not np.allclose(
        network.probabilities(np.array([[9], [2], [3]]))[2], baseline[2]
    )
    assert not np.allclose(
        network.probabilities(np.array([[1], [2], [9]]))[0], baseline[0]
    )


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    rng = random.Random(1)
    rows = [
        (doc_id, random_language_text(rng, language, 4), language)
        for doc_id, language in enumerate([*SYLLABLES] * 10)
    ]
    rows += [
        rows[0],
        (
            None,
            random_language_text(rng, "up", 40_000)
            + random_language_text(rng, "down", 60_000),
            "down",
        ),
    ]
    rows += [(None, text, "und") for text in (None, "", " 12, 3! \U0001f48a")]
    predictions = identify_languages(labelled_documents(spark, rows), model).collect()

    assert model.languages == ("down", "rare", "up")
    assert [(row.doc_id, row.text, row.lang_pred) for row in predictions] == rows
    assert [row.score for row in predictions[-4:]] == pytest.approx(
        [0.6, 0, 0, 0], abs=0.05
    )
    assert all(row.score == max(row.lang_scores) <= 1 for row in predictions)
    assert identify_languages(numbered_documents(spark, []), model).collect() == []


def test_labels_spans_in_mixed_language_text(spark, model):
    rng = random.Random(2)
    text = random_language_text(rng, "up", 200)[:640] + random_language_text(
        rng, "rare", 50
    )
    spans, null_spans = (
        row.lang_spans
        for row in label_spans(numbered_documents(spark, [text, None]), model).collect()
    )
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    assert null_spans == [] and len(labels) == spans[-1].end == len(text.encode())
    assert labels[:640].count("up") > 600 and labels[640:].count("rare") > 420


def test_model_is_independent_of_partitioning(training_docs):
    model_a, model_b = (
        fit_language_model(training_docs.repartition(n), max_docs=30, updates=2)
        for n in (1, 3)
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_untrained_model_predicts_undetermined(spark):
    untrained = fit_language_model(labelled_documents(spark, []))
    assert (
        identify_languages(numbered_documents(spark, ["some text"]), untrained)
        .first()
        .lang_pred
        == "und"
    )
