"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with the
logarithm of a component's size, not with its diameter. Between steps each task also contracts the edges in its own
partition, which resolves most small components immediately.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.groups import with_group_aggregates
from spendloom.workspace import checkpoint

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at a time.
_BATCHES_PER_CONTRACTION = 100


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected edges as two columns of non-null nodes.

    The root is the minimum node in the component. Roots and isolated nodes have no output row.
    """
    edges = input_edges.toDF("node", "root").filter("node != root")
    while True:
        # Sort to make chunking deterministic, so a retried task's output is consistent with what was already read.
        sorted_edges = edges.distinct().sortWithinPartitions("root", "node")
        edges = checkpoint(
            sorted_edges.mapInArrow(_contract_edges, edges.schema).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint(_large_star(edges)))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the ``left``-``right`` edges into ``roots``, which maps each node index to its component's minimum."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each bounded chunk of edges with star graphs that have the same connected components."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
        ).sort()
        left, right = (
            pc.index_in(column, nodes).to_numpy() for column in edges.columns
        )
        node_indices = np.arange(len(nodes))
        roots = merge_roots(node_indices.copy(), left, right)
        yield pa.record_batch(
            [nodes, nodes.take(roots)], names=["node", "root"]
        ).filter(roots != node_indices)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and no root is also a leaf."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_leaf) = 1 AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        directed_edges, ["node"], lowest=F.min(F.least("node", "neighbour"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directed_edges = _with_min_neighbour(
        edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")
    )
    return (
        directed_edges.filter("neighbour > node")
        .selectExpr("neighbour AS node", "lowest AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    directed_edges = _with_min_neighbour(edges.withColumnRenamed("root", "neighbour"))
    return directed_edges.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS root"
    )
