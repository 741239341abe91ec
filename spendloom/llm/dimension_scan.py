"""Top-k search that scans candidates one block of dimensions at a time and prunes distant ones early.

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows a
Beta(d / 2, (D - d) / 2) distribution, regardless of the data. A partial distance can therefore reject, at a chosen
significance level, the hypothesis that a candidate is as close as the current k-th best. See Gao and Long,
"High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance Comparison Operations"
(2023). For the columnar layout, see Kuffo et al., "PDX: A Data Layout for Vector Similarity Search" (2025).
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from spendloom.llm.arrays import bounded_slices, find_runs
from spendloom.llm.vectors import rowwise_dot, normalise_rows

# Upper bound on the float32 rounding error in a squared distance between unit vectors.
TOLERANCE = 1e-4

# While more than this fraction of pairs remains, a dense matrix multiplication is cheaper than gathering them.
_DENSE_FRACTION = 0.05
_VALUES_PER_RESCORING = 2**20


@dataclass(frozen=True)
class SearchSpace:
    """A transform that reduces maximum inner product search to nearest neighbour search.

    Vectors are mapped to unit vectors with one extra dimension, then rotated.
    """

    rotation: np.ndarray
    largest_norm: float

    @classmethod
    def random(
        cls, dimensions: int, largest_norm: float, rng: np.random.Generator
    ) -> Self:
        return cls(
            np.linalg.qr(rng.normal(size=(dimensions + 1, dimensions + 1)))[0],
            largest_norm,
        )

    @property
    def dimensions(self) -> int:
        """The number of dimensions in the original vectors."""
        return len(self.rotation) - 1

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        extra_coordinate = np.sqrt(np.maximum(1 - rowwise_dot(scaled, scaled), 0))
        return (np.column_stack([scaled, extra_coordinate]) @ self.rotation).astype(
            np.float32
        )

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return (normalise_rows(vectors) @ self.rotation[:-1]).astype(np.float32)


class Candidates(NamedTuple):
    """Candidate rows with their original ``vectors``. ``columns`` holds the rotated vectors, shaped (dims, rows)."""

    ids: np.ndarray
    vectors: np.ndarray
    columns: np.ndarray


class Scan:
    """The running top-``k`` ``ids`` and ``scores`` for each query in a batch. Unfilled slots have a score of -inf."""

    def __init__(
        self,
        space: SearchSpace,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        k: int,
        block: int,
        significance: float,
    ):
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.scores = np.full((len(query_ids), k), -np.inf)
        self._own_ids = query_ids
        self._vectors = query_vectors
        self._rotated = space.queries(query_vectors)
        self._k = k
        self._scales = np.linalg.norm(query_vectors, axis=1) * space.largest_norm
        total_dims = space.dimensions + 1
        block_starts = range(0, max(total_dims - block + 1, 1), block)
        self._tests = [
            (slice(start, end), _distance_fraction_bound(end, total_dims, significance))
            for start, end in zip(block_starts, [*block_starts[1:], total_dims])
        ]

    def visit(self, query_indices: np.ndarray, candidates: Candidates) -> None:
        """Scan the candidates and update the top-k results for the given queries."""
        pair_queries, pair_rows = self._survivors(query_indices, candidates)
        pair_queries = query_indices[pair_queries]
        for batch in bounded_slices(
            np.full(len(pair_rows), self._vectors.shape[1]), _VALUES_PER_RESCORING
        ):
            scores = rowwise_dot(
                self._vectors[pair_queries[batch]], candidates.vectors[pair_rows[batch]]
            )
            self._keep_best(
                pair_queries[batch], candidates.ids[pair_rows[batch]], scores
            )

    def _survivors(
        self, query_indices: np.ndarray, candidates: Candidates
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs that pass every pruning test."""
        rotated_queries = self._rotated[query_indices]
        tests = iter(self._tests)
        squared_radii = (
            2
            - 2 * self.scores[query_indices, -1] / self._scales[query_indices]
            + TOLERANCE
        ).astype(np.float32)
        is_active = self._own_ids[query_indices, None] != candidates.ids
        partial_distances = np.zeros(is_active.shape, np.float32)
        for block, max_fraction in tests:
            query_block = rotated_queries[:, block]
            candidate_block = candidates.columns[block]
            partial_distances -= (2 * query_block) @ candidate_block
            partial_distances += np.square(query_block).sum(1, keepdims=True)
            partial_distances += np.square(candidate_block).sum(0)
            is_active &= partial_distances <= max_fraction * squared_radii[:, None]
            if np.count_nonzero(is_active) < _DENSE_FRACTION * is_active.size:
                break
        else:
            # All dimensions were scanned, so keep only the nearest k + 1 candidates. One may be the query's own row.
            cutoff_index = min(self._k, partial_distances.shape[1] - 1)
            is_active &= (
                partial_distances
                <= np.partition(partial_distances, cutoff_index, axis=1)[
                    :, [cutoff_index]
                ]
                + TOLERANCE
            )

        pair_queries, pair_rows = np.nonzero(is_active)
        partial_distances = partial_distances[pair_queries, pair_rows]
        for block, max_fraction in tests:
            partial_distances += np.square(
                rotated_queries[pair_queries, block]
                - candidates.columns[block, pair_rows].T
            ).sum(1)
            is_within_bound = (
                partial_distances <= max_fraction * squared_radii[pair_queries]
            )
            pair_queries = pair_queries[is_within_bound]
            pair_rows = pair_rows[is_within_bound]
            partial_distances = partial_distances[is_within_bound]
        return pair_queries, pair_rows

    def _keep_best(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected_queries = np.unique(query_indices)
        query_indices = np.concatenate(
            [np.repeat(affected_queries, self._k), query_indices]
        )
        ids = np.append(self.ids[affected_queries], ids)
        scores = np.append(self.scores[affected_queries], scores)
        sort_order = np.lexsort((ids, -scores, query_indices))
        top_k_indices = sort_order[
            find_runs(query_indices[sort_order])[0][:, None] + np.arange(self._k)
        ]
        self.ids[affected_queries], self.scores[affected_queries] = (
            ids[top_k_indices],
            scores[top_k_indices],
        )


def _distance_fraction_bound(
    scanned_dims: int, total_dims: int, significance: float
) -> float:
    """Return the ``1 - significance`` quantile of the fraction of a squared distance in the scanned dimensions."""
    if scanned_dims == total_dims or significance == 0:
        return 1.0
    fractions = np.linspace(0, 1, 10_001)[1:-1]
    log_density = (scanned_dims / 2 - 1) * np.log(fractions) + (
        (total_dims - scanned_dims) / 2 - 1
    ) * np.log1p(-fractions)
    unnormalised_cdf = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        fractions[
            np.searchsorted(unnormalised_cdf, (1 - significance) * unnormalised_cdf[-1])
        ]
    )
