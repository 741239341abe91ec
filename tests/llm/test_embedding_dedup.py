from collections import Counter

import numpy as np
import pytest

from spendloom.llm.cover_tree import CoverTree, find_similar_node_pairs
from spendloom.llm.embedding_dedup import CosineJoin
from tests.llm.corpora import embeddings, min_component_ids


def brute_force_pairs(vectors, min_cosine):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return [
        tuple(pair)
        for pair in np.argwhere(
            np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
        ).tolist()
    ]


def make_clustered_vectors(rng, size, dimensions):
    """Generate clusters whose spread ranges from far tighter than the similarity threshold to about as wide."""
    cluster_ids = rng.integers(8, size=size)
    spreads = np.array([0, 1e-6, 0.02, 0.1, 0.14, 0.2, 1, 5])[cluster_ids, None]
    return rng.normal(size=(8, dimensions))[cluster_ids] + spreads * rng.normal(
        size=(size, dimensions)
    )


def node_points(tree, node):
    return tree.order[tree.start[node] :][: tree.size[node]].tolist()


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"),
    [(2, 0.98), (3, 0.5), (16, 0.98), (64, 0.98), (5, -0.2)],
)
def test_traversal_finds_each_pair_once(dimensions, min_cosine):
    vectors = make_clustered_vectors(np.random.default_rng(dimensions), 500, dimensions)
    tree = CoverTree(vectors)
    pairs = [
        tuple(sorted([left_point, right_point]))
        for batch in find_similar_node_pairs(tree, tree, min_cosine)
        for left_node, right_node in zip(*batch)
        for left_point in node_points(tree, left_node)
        for right_point in node_points(tree, right_node)
        if left_node != right_node or left_point < right_point
    ]
    assert sorted(pairs) == brute_force_pairs(vectors, min_cosine)


def test_levels_are_nested_and_their_radii_halve():
    tree = CoverTree(np.random.default_rng(8).normal(size=(2000, 3)))
    for node in np.flatnonzero(tree.size > 8):
        children = tree.first_child[node] + np.arange(tree.children[node])
        level_radius = 2 ** np.floor(np.log2(tree.radius[node]))
        distances = np.linalg.norm(
            tree.centres[children, None] - tree.centres[children], axis=2
        )
        assert (
            tree.start[children[0]] == tree.start[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert (
            tree.radius[children].max()
            <= level_radius
            < distances[np.triu_indices(len(children), 1)].min()
        )


def test_tight_cluster_yields_few_node_pairs():
    tree = CoverTree(1 + 0.01 * np.random.default_rng(9).normal(size=(3000, 4)))
    assert (
        sum(
            len(left_nodes)
            for left_nodes, _ in find_similar_node_pairs(tree, tree, 0.98)
        )
        < 3000
    )


def test_classes_and_pairs_match_brute_force(spark, as_if_huge):
    rng = np.random.default_rng(10)
    vectors = make_clustered_vectors(rng, 400, 6).astype(np.float32)
    vectors[:2] = [1, 2, 0, 0, 0, 0]
    ids = [*rng.permutation(398).tolist(), 5, None]
    labels = [0, 0, *rng.choice([0, 0, 0, 1], 398).tolist()]
    rows = [(ids[0], [1.0, 2.0], 0), *list(zip(ids, vectors.tolist(), labels))[1:]]
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        [1.0, None],
        [float("nan")],
        [float("inf")],
    ]
    singletons = [(500 + i, vector, 0) for i, vector in enumerate(invalid_vectors)] + [
        (600, [1.0]),
        (601, [1.0]),
    ]

    edges = [
        (i, j) for i, j in brute_force_pairs(vectors, 0.98) if labels[i] == labels[j]
    ]
    degrees = Counter(row for edge in edges for row in edge)
    expected = [
        (ids[i], degrees[i], min_id, ids[i] == min_id)
        for i, min_id in enumerate(min_component_ids(ids, edges))
    ]
    expected += [(id_, 0, id_, True) for id_, *_ in singletons]
    join = CosineJoin.of(embeddings(spark, rows + singletons), 0.98, points_per_part=25)
    assert Counter(map(tuple, join.classes().collect())) == Counter(expected)

    canonical_ids = min_component_ids(
        ids, [(i, j) for i, j in edges if rows[i][1] == rows[j][1]]
    )
    expected_pairs = {
        frozenset([canonical_ids[i], canonical_ids[j]])
        for i, j in edges
        if rows[i][1] != rows[j][1]
    }
    assert set(map(frozenset, join.pairs().collect())) == expected_pairs


def test_dense_near_duplicate_cluster_is_linked_without_cross_partition_comparisons(
    spark,
):
    rng = np.random.default_rng(11)
    vectors = np.vstack(
        [1 + 0.05 * rng.normal(size=(1000, 32)), rng.normal(size=(1000, 32))]
    )
    embeddings_df = embeddings(
        spark, [(id_, vector, 0) for id_, vector in enumerate(vectors.tolist())]
    )
    join = CosineJoin.of(embeddings_df, 0.98, points_per_part=200)
    assert join.placed.filter("cell < 0 AND NOT visits").count() >= 1000
    expected = [(id_, 999, 0, id_ == 0) for id_ in range(1000)] + [
        (id_, 0, id_, True) for id_ in range(1000, 2000)
    ]
    assert sorted(map(tuple, join.classes().collect())) == expected


def test_empty_input_returns_no_rows(spark):
    assert CosineJoin.of(embeddings(spark, []), 0.98).classes().collect() == []
