"""Cover trees over unit vectors, with a dual-tree traversal to find all pairs with high cosine similarity.

Each level covers a node's points with balls of half the radius. Their centres are more than that radius apart and
include the parent's centre. A node pair is pruned if its covering radii show that no point pair can match, accepted if
they show that all point pairs match, and otherwise expanded into child pairs. See Beygelzimer, Kakade and
Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin et al., "Tree-Independent Dual-Tree Algorithms" (2013).
"""

import math
from collections.abc import Iterator

import numpy as np

from spendloom.llm.arrays import (
    bounded_slices,
    concat_ranges,
    lengths_to_row_indices,
    find_runs,
)
from spendloom.llm.vectors import rowwise_dot, normalise_rows

# Error bound for a distance derived from a cosine. Pairs this close to the threshold are compared by cosine directly.
TOLERANCE = 1e-6

_LEAVES_PER_NODE = 8
_CENTRES_PER_STEP = 128
_PAIRS_PER_STEP = 2**14
# With at least this many child pairs, one matrix multiplication is cheaper than gathering the pairs.
_WIDE_PAIR_THRESHOLD = 256


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of a centre within ``radius`` of each unit vector.

    The first point is always a centre, and centres are more than ``radius`` apart.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_CENTRES_PER_STEP]
        is_near = np.tril(points[candidates] @ points[candidates].T >= min_cosine, -1)
        is_centre = ~is_near.any(1)
        for row in np.flatnonzero(~is_centre):
            is_centre[row] = not is_near[row] @ is_centre
        cosines = points[uncovered] @ points[candidates[is_centre]].T
        assignments[uncovered] = candidates[is_centre][cosines.argmax(1)]
        uncovered = uncovered[cosines.max(1) < min_cosine]
    return assignments


class CoverTree:
    """A cover tree stored as parallel node arrays, with the root at index 0.

    A node's points are ``order[start : start + size]``, centre first. A leaf (a single point) is its own only child.
    """

    def __init__(self, vectors: np.ndarray):
        points = normalise_rows(vectors)
        self.order = np.arange(len(vectors))
        spans, nodes = [(0, len(points))], []
        for node, (start, size) in enumerate(spans):
            if size == 1:
                nodes.append((0.0, node, 1))
                continue
            members = self.order[start : start + size]
            radius = float(distance((points[members] @ points[members[0]]).min()))
            assignments = np.arange(size)
            if size > _LEAVES_PER_NODE and radius > 10 * TOLERANCE:
                # Skip levels at which the node would be its own only child.
                assignments = assign_centres(
                    points[members], 2.0 ** math.floor(math.log2(radius - TOLERANCE))
                )
            sort_order = np.lexsort((assignments != np.arange(size), assignments))
            members[:] = members[sort_order]
            child_starts, child_sizes = find_runs(assignments[sort_order])
            nodes.append((radius, len(spans), len(child_starts)))
            spans.extend(zip((start + child_starts).tolist(), child_sizes.tolist()))
        self.start, self.size = map(np.array, zip(*spans))
        self.radius, self.first_child, self.children = map(np.array, zip(*nodes))
        self.centres = points[self.order[self.start]]
        # Scaling by a power of two prevents overflow when squaring and keeps every cosine bit-identical.
        self._vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1]
        )

    def spans(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's start and end offsets into ``order``, as an array of shape (2, len(nodes))."""
        return np.stack([self.start[nodes], self.start[nodes] + self.size[nodes]])

    def centre_vectors(self, nodes: np.ndarray) -> np.ndarray:
        """Return the nodes' centre vectors without unit normalisation, which would add rounding error."""
        return self._vectors[self.order[self.start[nodes]]]


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs whose point pairs all have a cosine similarity of at least ``min_cosine``.

    Each matching point pair is covered exactly once. In a self-join (``left is right``), symmetric duplicates are
    omitted and a node may be paired with itself.
    """
    max_distance = float(distance(min_cosine))
    stack = [
        _candidate_child_pairs(
            left, right, np.zeros(1, int), np.zeros(1, int), max_distance
        )
    ]
    while stack:
        if (batch := next(stack[-1], None)) is None:
            stack.pop()
            continue
        left_nodes, right_nodes, distances = batch
        if left is right:
            is_ordered = left.start[left_nodes] <= left.start[right_nodes]
            left_nodes, right_nodes, distances = (field[is_ordered] for field in batch)
        is_match = (
            distances + left.radius[left_nodes] + right.radius[right_nodes]
            <= max_distance - TOLERANCE
        )
        is_leaf_pair = (left.size[left_nodes] == 1) & (right.size[right_nodes] == 1)
        borderline = np.flatnonzero(is_leaf_pair & ~is_match)
        exact_cosines = _cosines(
            left.centre_vectors(left_nodes[borderline]),
            right.centre_vectors(right_nodes[borderline]),
        )
        is_match[borderline] = exact_cosines >= min_cosine
        yield left_nodes[is_match], right_nodes[is_match]
        should_expand = ~is_match & ~is_leaf_pair
        stack.append(
            _candidate_child_pairs(
                left,
                right,
                left_nodes[should_expand],
                right_nodes[should_expand],
                max_distance,
            )
        )


def _candidate_child_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of child pairs not pruned by their covering radii, with the distances between their centres."""
    pair_counts = left.children[left_nodes] * right.children[right_nodes]
    is_wide = pair_counts >= _WIDE_PAIR_THRESHOLD
    for left_node, right_node in zip(left_nodes[is_wide], right_nodes[is_wide]):
        right_children = right.first_child[right_node] + np.arange(
            right.children[right_node]
        )
        left_children = left.first_child[left_node] + np.arange(
            left.children[left_node]
        )
        right_centres = right.centres[right_children].T
        bounds = right.radius[right_children] + max_distance + TOLERANCE
        for batch in np.array_split(
            left_children, -(-len(left_children) // _CENTRES_PER_STEP)
        ):
            cosines = left.centres[batch] @ right_centres
            pair_indices = np.nonzero(
                2 - 2 * cosines <= np.square(left.radius[batch, None] + bounds)
            )
            yield batch[pair_indices[0]], right_children[pair_indices[1]], distance(
                cosines[pair_indices]
            )

    left_nodes, right_nodes, pair_counts = (
        field[~is_wide] for field in (left_nodes, right_nodes, pair_counts)
    )
    for batch in bounded_slices(pair_counts, _PAIRS_PER_STEP):
        parents = batch.start + lengths_to_row_indices(pair_counts[batch])
        left_children, right_children = np.divmod(
            concat_ranges(0, pair_counts[batch]), right.children[right_nodes[parents]]
        )
        left_children = left_children + left.first_child[left_nodes[parents]]
        right_children = right_children + right.first_child[right_nodes[parents]]
        distances = distance(
            rowwise_dot(left.centres[left_children], right.centres[right_children])
        )
        is_candidate = (
            distances - left.radius[left_children] - right.radius[right_children]
            <= max_distance + TOLERANCE
        )
        yield left_children[is_candidate], right_children[is_candidate], distances[
            is_candidate
        ]


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return rowwise_dot(left, right) / (
        np.sqrt(rowwise_dot(left, left)) * np.sqrt(rowwise_dot(right, right))
    )
