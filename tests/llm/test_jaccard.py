import random
from collections import Counter
from itertools import combinations

import pytest

from spendloom.llm import jaccard, shingles
from spendloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    documents,
    min_component_ids,
    numbered_documents,
    random_text,
    random_words,
)


def shingle_set(text):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def apply_random_edits(rng, words, edit_count):
    edited_words = list(words)
    for _ in range(edit_count):
        edited_words[rng.randrange(len(edited_words))] = rng.choice(["this", "that"])
    return " ".join(edited_words)


def edge_case_rows():
    rng = random.Random(3)
    chain_words = random_words(rng, 200)
    boundary_words = random_words(rng, 44)
    long_doc_words = random_words(rng, 30_000)
    base_docs = [random_words(rng, size) for size in (40, 60, 90)]
    texts = [
        None,
        "",
        " \n\t",
        "",
        "one",
        "ONE\n",
        "one two",
        "É",
        "é",
        "a b",
        "a b",
        "go go go go go",
        "go " * 50,
    ]
    # Boundary cases: sharing 30 of 40 shingles exactly meets the threshold, while 22 of 30 falls just below it.
    texts += [" ".join(boundary_words[:count]) for count in (44, 34, 26)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [
        apply_random_edits(rng, rng.choice(base_docs), rng.randint(1, 3))
        for _ in range(90)
    ]
    texts += [
        apply_random_edits(rng, long_doc_words, 100),
        apply_random_edits(rng, long_doc_words, 100),
        *(random_text(rng, 30) for _ in range(10)),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (7, texts[7]),
        (8, random_text(rng, 9)),
        (None, " ".join(boundary_words)),
        (None, random_text(rng, 9)),
    ]


def test_classes_and_pairs_match_brute_force(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard, "POSTINGS_PER_PART", 4)
    monkeypatch.setattr(jaccard, "SHINGLES_PER_TILE", 5000)
    rows = edge_case_rows()
    ids = [id_ for id_, _ in rows]
    sets = [shingle_set(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if sets[i]
        and 175 * len(sets[i] & sets[j]) >= 75 * (len(sets[i]) + len(sets[j]))
    ]
    join = JaccardJoin.of(documents(spark, rows))
    assert Counter(map(tuple, join.classes().collect())) == Counter(
        zip(ids, map(len, sets), min_component_ids(ids, edges))
    )

    canonical_ids = min_component_ids(
        ids, [(i, j) for i, j in edges if sets[i] == sets[j]]
    )
    assert Counter(map(tuple, join.representatives().collect())) == Counter(
        zip(ids, canonical_ids)
    )
    expected_pairs = {
        (
            *sorted([canonical_ids[i], canonical_ids[j]]),
            len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
        )
        for i, j in edges
        if sets[i] != sets[j]
    }
    assert sorted(map(tuple, join.pairs().collect())) == sorted(expected_pairs)
    assert min(similarity for *_, similarity in expected_pairs) == 0.75


def test_large_cluster_is_deduplicated_without_all_pairs_comparison(spark, monkeypatch):
    verified_dfs, verify = [], JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda *args: verified_dfs.append(verify(*args)) or verified_dfs[-1],
    )
    rng = random.Random(4)
    base_words = random_words(rng, 300)
    duplicate_text = random_text(rng, 20)
    unique_text = random_text(rng, 20)
    cluster_rows = [
        (id_, apply_random_edits(rng, base_words, 2)) for id_ in (None, *range(10, 410))
    ]
    other_rows = [(1, duplicate_text), (2, ""), (3, ""), (4, None), (11, unique_text)]
    deduped_rows = drop_near_duplicates(
        documents(spark, [*cluster_rows, *other_rows, (1, duplicate_text)])
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduped_rows) == Counter(
        [cluster_rows[1], *other_rows]
    )
    assert all(row.key == "clash" for row in deduped_rows)
    assert sum(pairs_df.count() for pairs_df in verified_dfs) < 2 * len(cluster_rows)


def test_ranking_is_unchanged_when_buckets_outnumber_shingles_per_block(
    spark, monkeypatch
):
    rng = random.Random(5)
    base_words = random_words(rng, 30)
    texts = [
        None,
        "",
        *(apply_random_edits(rng, base_words, 1) for _ in range(60)),
        *(random_text(rng, 30) for _ in range(20)),
    ]
    docs_df = numbered_documents(spark, texts).selectExpr(
        "doc_id", "binary(nvl(text, '')) AS text"
    )
    single_bucket_rows = sorted(
        shingles.build_ranked_shingle_sets(docs_df, 5, 75).collect()
    )
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 100)
    assert (
        sorted(shingles.build_ranked_shingle_sets(docs_df, 5, 75).collect())
        == single_bucket_rows
    )
    assert sum(bool(row.shared) for row in single_bucket_rows) == 60


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin.of(numbered_documents(spark, [])).classes().collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="min_percent"):
        JaccardJoin.of(numbered_documents(spark, []), min_percent=0)
