import numpy as np
import pytest

from spendloom.llm import neighbours
from spendloom.llm.dimension_scan import Candidates, Scan, SearchSpace
from spendloom.llm.neighbours import VectorIndex
from tests.llm.corpora import embeddings


def brute_force_neighbours(vectors, query_id, k):
    scores = (vectors.astype(float) * vectors[query_id]).sum(1)
    return [
        (i, scores[i])
        for i in np.lexsort((np.arange(len(vectors)), -scores))
        if i != query_id
    ][:k]


@pytest.fixture
def vectors():
    """Return random vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(1500, 48)) * rng.uniform(0.5, 2, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    return vectors


def test_recall_scores_and_ties_against_brute_force(spark, vectors, monkeypatch):
    for name, value in {
        "ROWS_PER_PIECE": 50,
        "ROWS_PER_SHARD": 200,
        "QUERIES_PER_TASK": 100,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(df)
    queries = df.filter("vec_id % 10 = 0")
    assert index.pieces.selectExpr("max(length(ids) / 8)").first()[0] < 100
    exact = {
        query_id: brute_force_neighbours(vectors, query_id, 10)
        for query_id in range(0, len(vectors), 10)
    }

    approximate = index.search(queries, 10, max_tuning_queries=60)
    pairs = {(row.query_id, row.vec_id) for row in approximate.collect()}
    recall = np.mean(
        [
            (query_id, vec_id) in pairs
            for query_id, top_k in exact.items()
            for vec_id, _ in top_k
        ]
    )
    assert len(pairs) == 10 * len(exact) and recall >= 0.9
    assert index.recall(queries, approximate, 10) == pytest.approx(recall)

    exhaustive = index.search(
        queries, 10, probes=len(vectors), significance=0
    ).collect()
    assert sorted(map(tuple, exhaustive)) == [
        (query_id, rank, *neighbour)
        for query_id in exact
        for rank, neighbour in enumerate(exact[query_id], 1)
    ]


def test_partial_distances_prune_most_candidates_with_high_recall():
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(4000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    space = SearchSpace.random(64, 1.0, rng)
    query_ids = np.arange(50)
    scan = Scan(space, query_ids, rows[query_ids], k=5, block=16, significance=0.002)
    for batch_ids in np.split(np.arange(len(rows)), 20):
        scan.visit(
            query_ids,
            Candidates(batch_ids, rows[batch_ids], space.rows(rows[batch_ids]).T),
        )
    hits = [
        i in scan.ids[query_id]
        for query_id in query_ids
        for i, _ in brute_force_neighbours(rows, query_id, 5)
    ]
    assert np.mean(hits) >= 0.98

    # Set each row's last block to the query's, so only a check on an earlier block can prune it.
    columns = space.rows(rows).T
    columns[48:] = space.queries(rows[:1]).T[48:]
    _, unpruned = scan._survivors(
        query_ids[:1], Candidates(np.arange(len(rows)), rows, columns)
    )
    assert len(unpruned) < 0.25 * len(rows)


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 4)])
    actual = (
        VectorIndex.build(df).search(df.filter("vec_id NOT IN (1, 2, 3)"), 20).collect()
    )
    assert sorted(map(tuple, actual)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_empty_index_returns_no_rows(spark):
    index = VectorIndex.build(embeddings(spark, []))
    assert index.search(embeddings(spark, []), 3).collect() == []
    assert index.search(embeddings(spark, [(0, [1.0])]), 3).collect() == []
