"""Approximate nearest neighbours by inner product, using an inverted file (IVF) index and an adaptive dimension scan.

Each row is assigned to the inverted list of its nearest centroid. Lists are split into pieces and packed into shards of
similar size, so a skewed list is spread across many tasks. A query is sent once to each shard with a list it probes.

Rows with a null id are dropped, as are vectors that are null, empty, zero, or have a null or non-finite component.
Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector in sort order. Other columns
are ignored, and an empty index or query set gives an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.arrays import lengths_to_offsets, concat_ranges
from spendloom.llm.dimension_scan import TOLERANCE, Candidates, Scan, SearchSpace
from spendloom.llm.frames import map_chunks, stored, with_fields
from spendloom.llm.vectors import (
    as_matrix,
    is_valid_vector,
    sample_vectors,
    normalise_rows,
)

ROWS_PER_PIECE = 1024
ROWS_PER_SHARD = 16_384
QUERIES_PER_TASK = 16_384

_ROWS_PER_PRODUCT = 2048
_SAMPLE_PER_LIST = 32
_LLOYD_STEPS = 8
_FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IvfQuantizer:
    """A coarse quantizer: a search space and the unit-length centroids of its inverted lists."""

    space: SearchSpace
    centroids: np.ndarray

    @classmethod
    def fit(
        cls,
        space: SearchSpace,
        sample: np.ndarray,
        count: int,
        rng: np.random.Generator,
    ) -> Self:
        """Fit spherical k-means. The sample is deduplicated so that repeated vectors do not dominate the centroids."""
        points = (
            np.unique(space.rows(sample), axis=0)
            if len(sample)
            else space.rotation[:1].astype(np.float32)
        )
        quantizer = cls(space, rng.permutation(points)[:count])
        for _ in range(_LLOYD_STEPS):
            sums = TOLERANCE * quantizer.centroids
            np.add.at(sums, quantizer.nearest(points), points)
            quantizer = cls(space, normalise_rows(sums))
        return quantizer

    def nearest(self, rotated: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each rotated row."""
        return np.concatenate(
            [
                (rotated[batch] @ self.centroids.T).argmax(1)
                for batch in _batch_slices(len(rotated))
            ]
        )

    def affinities(self, queries: np.ndarray) -> np.ndarray:
        """Return the similarity of each query to each centroid."""
        return self.space.queries(queries) @ self.centroids.T


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``rows`` holds ``id``, ``vector`` and ``list``; ``pieces`` is the same data packed for scanning."""

    lists: IvfQuantizer
    list_sizes: np.ndarray
    rows: DataFrame
    pieces: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        max_sample: int = 65_536,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> Self:
        """Index every row. Centroids are fitted on at most ``max_sample`` rows, which also caps the centroid count."""
        rows = stored(_select_valid_vectors(vectors, id_col, vector_col))
        norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
        count, dimensions, max_norm = rows.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        rng = np.random.default_rng(seed)
        space = SearchSpace.random(dimensions or 1, max_norm or 1.0, rng)
        n_lists = max(min(math.isqrt(count), max_sample // _SAMPLE_PER_LIST), 1)
        sample = sample_vectors(
            rows, min(n_lists * _SAMPLE_PER_LIST, max_sample), space.dimensions, seed
        )
        quantizer = IvfQuantizer.fit(space, sample, n_lists, rng)

        def assign_lists(chunk: pa.Array) -> list[np.ndarray]:
            return [
                quantizer.nearest(
                    space.rows(as_matrix(chunk, space.dimensions))
                ).astype(np.int32)
            ]

        def pack_piece(piece: pa.Table) -> pa.Table:
            matrix = as_matrix(piece["vector"], space.dimensions)
            candidates = Candidates(
                piece["id"].to_numpy(), matrix, space.rows(matrix).T
            )
            fields = {
                name: [array.tobytes()] for name, array in candidates._asdict().items()
            }
            return pa.table(
                {name: piece[name][:1] for name in ("shard", "list", "part")} | fields
            )

        rows = stored(
            with_fields(
                rows, map_chunks(F.col("vector"), "list int", lambda: assign_lists)
            )
        )
        sizes = np.zeros(len(quantizer.centroids), np.int64)
        list_counts = rows.groupBy("list").count().toArrow()
        sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
        n_pieces, starts, strides = (
            F.get(F.lit(values), "list") for values in _compute_list_layout(sizes)
        )
        sharded = rows.withColumn("part", F.pmod(F.xxhash64("id"), n_pieces))
        sharded = sharded.withColumn(
            "shard", F.floor((starts + F.col("part") * strides) / ROWS_PER_SHARD)
        )
        schema = "shard bigint, list int, part bigint, ids binary, vectors binary, columns binary"
        return cls(
            quantizer,
            sizes,
            rows,
            stored(sharded.groupBy("list", "part").applyInArrow(pack_piece, schema)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        probes: int | None = None,
        target_recall: float = 0.97,
        max_tuning_queries: int = 256,
        block: int = 16,
        significance: float = 0.002,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Find each query's approximate top ``k`` neighbours (all rows if there are fewer), excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product of the
        original vectors. Ties go to the lower id. If ``probes`` is not given, it is tuned to reach ``target_recall``
        against brute-force results for up to ``max_tuning_queries`` queries. A pruning test runs after every ``block``
        dimensions, and each test discards a true neighbour with probability at most ``significance``.
        """
        queries = stored(self._as_queries(queries, id_col, vector_col))
        quantizer = self.lists
        n_groups = math.ceil(max(queries.count(), 1) / QUERIES_PER_TASK)
        probes = probes or self._probes_for(
            _sample_queries(queries, max_tuning_queries), k, target_recall
        )

        def scan_shard(pieces: pa.Table, shard_queries: pa.Table) -> pa.Table:
            pieces = pieces.sort_by(
                [("list", "ascending"), ("part", "ascending")]
            ).to_pylist()
            results = []
            for batch in _batch_slices(max(len(shard_queries), 1)):
                vectors = as_matrix(
                    shard_queries["vector"][batch], quantizer.space.dimensions
                )
                is_probed = (
                    quantizer.affinities(vectors)
                    >= shard_queries["reach"][batch].to_numpy()[:, None] - TOLERANCE
                )
                scan = Scan(
                    quantizer.space,
                    shard_queries["id"][batch].to_numpy(),
                    vectors,
                    k,
                    block,
                    significance,
                )
                for piece in pieces:
                    scan.visit(
                        np.flatnonzero(is_probed[:, piece["list"]]),
                        _unpack_candidates(piece),
                    )
                results.append(_build_result_batch(shard_queries["id"][batch], scan))
            return pa.Table.from_batches(results)

        routed = with_fields(queries, self._route(F.col("vector"), probes, k))
        routed = routed.selectExpr(
            "explode(shards) AS shard", f"pmod(hash(id), {n_groups}) AS group", "*"
        ).drop("shards")
        pieces = self.pieces.withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
        )
        cogrouped = pieces.groupBy("shard", "group").cogroup(
            routed.groupBy("shard", "group")
        )
        return _select_top_k(cogrouped.applyInArrow(scan_shard, _FOUND), k)

    def recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int,
        *,
        max_queries: int = 1024,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> float:
        """Compute recall@k of the ``results`` of ``search`` against brute force, on up to ``max_queries`` queries."""
        exact = self._brute_force(
            _sample_queries(
                self._as_queries(queries, id_col, vector_col), max_queries, seed=1
            ),
            k,
        )
        hits = exact.join(
            results.select("query_id", "vec_id", F.lit(1).alias("hit")),
            ["query_id", "vec_id"],
            "left",
        )
        return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]

    def _as_queries(
        self, queries: DataFrame, id_col: str, vector_col: str
    ) -> DataFrame:
        """Truncate queries to the index dimensions and drop invalid ones. Extra components do not affect scores."""
        truncated = queries.withColumn(
            vector_col, F.slice(vector_col, 1, self.lists.space.dimensions)
        )
        return _select_valid_vectors(truncated, id_col, vector_col)

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Run an exact search for a bounded set of queries, without shuffling the indexed rows."""
        space = self.lists.space
        ids = queries["id"]
        vectors = as_matrix(queries["vector"], space.dimensions)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scan = Scan(
                space,
                ids.to_numpy(),
                vectors,
                k,
                block=space.dimensions + 1,
                significance=0,
            )
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in _batch_slices(len(batch))
            ):
                matrix = as_matrix(rows["vector"], space.dimensions)
                scan.visit(
                    np.arange(len(ids)),
                    Candidates(rows["id"].to_numpy(), matrix, space.rows(matrix).T),
                )
            yield _build_result_batch(ids, scan)

        return _select_top_k(
            self.rows.select("id", "vector").mapInArrow(scan_partition, _FOUND), k
        )

    def _probes_for(self, queries: pa.Table, k: int, target_recall: float) -> int:
        list_assignments = self.rows.select(F.col("id").alias("vec_id"), "list")
        exact = list_assignments.join(
            F.broadcast(self._brute_force(queries, k)), "vec_id"
        ).toArrow()
        if len(exact) == 0:
            return 1
        similarities = self.lists.affinities(
            as_matrix(queries["vector"], self.lists.space.dimensions)
        )
        probe_ranks = np.argsort(np.argsort(-similarities, axis=1), axis=1) + 1
        query_indices = np.searchsorted(
            queries["id"].to_numpy(), exact["query_id"].to_numpy()
        )
        return int(
            np.quantile(
                probe_ranks[query_indices, exact["list"].to_numpy()],
                target_recall,
                method="higher",
            )
        )

    def _route(self, vector: Column, probes: int, k: int) -> Column:
        """Return a query's ``shards`` and lowest probed similarity. Probes extra lists if needed for ``k`` results."""
        quantizer, sizes = self.lists, self.list_sizes
        n_pieces, starts, strides = _compute_list_layout(sizes)
        first_shards = starts // ROWS_PER_SHARD
        shard_counts = (
            (starts + (n_pieces - 1) * strides) // ROWS_PER_SHARD - first_shards + 1
        )

        def route_queries(chunk: pa.Array) -> list[pa.Array | np.ndarray]:
            thresholds, shards = [], []
            for query in as_matrix(chunk, quantizer.space.dimensions):
                similarities = quantizer.affinities(query[None])[0]
                order = np.argsort(-similarities)
                probed = order[
                    : max(probes, np.searchsorted(np.cumsum(sizes[order]), k + 1) + 1)
                ]
                thresholds.append(similarities[probed[-1]])
                shards.append(
                    np.unique(concat_ranges(first_shards[probed], shard_counts[probed]))
                )
            return [np.array(thresholds), pa.array(shards, pa.list_(pa.int64()))]

        return map_chunks(
            vector, "reach float, shards array<bigint>", lambda: route_queries
        )


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    rows = vectors.select(
        F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    rows = rows.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))
    return rows.groupBy("id").agg(F.max("vector").alias("vector"))


def _compute_list_layout(
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's piece count, start offset and rows per piece, with the lists laid out contiguously."""
    n_pieces = np.maximum(-(-sizes // ROWS_PER_PIECE), 1)
    return n_pieces, lengths_to_offsets(sizes)[:-1], sizes // n_pieces


def _sample_queries(queries: DataFrame, size: int, seed: int = 0) -> pa.Table:
    return (
        queries.orderBy(F.xxhash64(F.lit(seed), "id"))
        .limit(size)
        .toArrow()
        .sort_by("id")
    )


def _batch_slices(rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_PRODUCT)
        for start in range(0, rows, _ROWS_PER_PRODUCT)
    ]


def _unpack_candidates(piece: dict) -> Candidates:
    ids = np.frombuffer(piece["ids"], np.int64)
    vectors = np.frombuffer(piece["vectors"])
    columns = np.frombuffer(piece["columns"], np.float32)
    return Candidates(ids, vectors.reshape(len(ids), -1), columns.reshape(-1, len(ids)))


def _build_result_batch(query_ids: pa.ChunkedArray, scan: Scan) -> pa.RecordBatch:
    valid_indices = np.nonzero(scan.scores > -np.inf)
    columns = [
        query_ids.to_numpy()[valid_indices[0]],
        scan.ids[valid_indices],
        scan.scores[valid_indices],
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
