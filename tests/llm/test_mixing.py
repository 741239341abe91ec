import random
from collections import Counter

import pytest

from spendloom.llm.frames import word_count
from spendloom.llm.mixing import cyclic_weights, mix_sources, named_weights
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, random_text


def reference_targets(sizes, weights, budget, max_epochs):
    """Compute per-source token targets, redistributing excess budget until no source exceeds its epoch cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        tokens_per_weight = (budget - sum(capped.values())) / sum(uncapped.values())
        targets = {
            source: tokens_per_weight * weight for source, weight in uncapped.items()
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def count_tokens(text):
    return len((text or "").encode().split())


def test_every_prefix_of_the_mix_tracks_redistributed_targets(spark, either_size):
    rng = random.Random(0)
    counts = {
        "Z": 10,
        "a": 400,
        "b": 90,
        "silent": 0,
        "￮": 200,
        "\U0001f48a": 150,
        None: 160,
    }
    rows = [
        (None, None, "silent"),
        (1, " \n", "a"),
        (2, "one word", "b"),
        (3, random_text(rng, 900), "Z"),
    ]
    rows += [
        (rng.randrange(10**6), random_text(rng, rng.randint(1, 20)), source)
        for source in Counter(counts).elements()
    ]
    rows += [rows[-1]] * 3
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_tokens(text)
    budget = 1.5 * sizes.total()
    targets = reference_targets(sizes, dict(zip(counts, [3, 1, 2] * 3)), budget, 2)

    def build_mix(docs):
        return mix_sources(
            docs,
            cyclic_weights([3, 1, 2]),
            word_count(),
            budget_share=1.5,
            max_epochs=2,
        )

    mix = build_mix(documents(spark, rows))
    shares = mix.shares()
    mixed_rows = mix.documents().collect()
    expected = [
        (id_, count_tokens(text), sizes[source], float(targets[source]))
        for id_, text, source in rows
    ]
    assert_same_rows(shares.select("doc_id", "size", "source_size", "target"), expected)
    copies_by_id = Counter()
    for row in shares.collect():
        assert row.taken == row.copies * row.size <= 2 * row.size
        copies_by_id[row.doc_id] += row.copies
    assert Counter(row.doc_id for row in mixed_rows) == copies_by_id

    tokens_seen, progress = Counter(), []
    for position, row in enumerate(mixed_rows):
        assert (row.mix_position, row.epoch, row.size) == (
            position,
            tokens_seen[row.source] // sizes[row.source],
            "clash",
        )
        tokens_seen[row.source] += count_tokens(row.text)
        progress.append(tokens_seen[row.source] / targets[row.source])
    assert (
        progress == pytest.approx(sorted(progress))
        and budget - 20 < tokens_seen.total() <= budget
    )
    assert all(
        abs(tokens_seen[source] - target) <= 40 for source, target in targets.items()
    )
    assert_same_rows(
        build_mix(documents(spark, rows[::-1]).repartition(3)).shares(), shares
    )


def test_excludes_unweighted_sources_and_caps_can_leave_budget_unused(spark):
    docs = documents(
        spark,
        [
            (1, "a b", "wanted"),
            (2, "c", None),
            (3, "d e", "unnamed"),
            (4, "f", "negative"),
        ],
    )
    weights = named_weights({"wanted": 1, None: 9, "negative": -1})
    shares = mix_sources(
        docs, weights, word_count(), budget_share=5, max_epochs=3
    ).shares()
    assert_same_rows(
        shares.select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 3.0, 3), (3, 0.0, 0), (4, 0.0, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    mix = mix_sources(documents(spark, []), cyclic_weights([1]), word_count())
    assert mix.shares().collect() == mix.documents().collect() == []
