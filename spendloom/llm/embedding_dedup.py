"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors within a group are deduplicated into one weighted point. Large groups are partitioned into Voronoi
cells around pivots. Each point is also replicated to every higher-numbered cell whose boundary is within the distance
threshold, so every matching pair is found in exactly one cell. Oversized cells are split into parts, and each task
traverses the trees of one pair of parts (a tile). Tasks emit neighbour counts and a spanning forest, so the pairs of a
dense cluster are never materialised.

The distance bounds used for pruning within a tree also apply to partitioning. A pivot's core is the set of points
within half the distance threshold of it. These points all match each other and can only match nearby points. Each core
is a separate cell whose parts are never compared with each other, so a cluster of near-duplicates has linear cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    bounded_slices,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from spendloom.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    assign_centres,
    distance,
    find_similar_node_pairs,
)
from spendloom.llm.frames import stored
from spendloom.llm.vectors import (
    as_matrix,
    is_valid_vector,
    sample_vectors,
    normalise_rows,
)
from spendloom.operators.components import connected_components, merge_roots
from spendloom.operators.joins import lookup

_VALUES_PER_STEP = 2**20
_MIN_SAMPLE_SIZE = 1024


@dataclass(frozen=True)
class CosineJoin:
    """A self-join that matches vectors in the same non-null group whose cosine similarity is at least ``min_cosine``.

    Similarity is computed in double precision, and the threshold is inclusive. Null, empty and zero vectors never
    match, nor do vectors with a null or non-finite component. Shorter vectors are zero-padded. Each row counts as a
    separate vector, even if its id is null or duplicated. Other columns are ignored. Empty input gives empty output.
    """

    members: DataFrame
    points: DataFrame
    placed: DataFrame
    min_cosine: float
    dimensions: int
    points_per_part: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        min_cosine: float,
        *,
        points_per_part: int = 4096,
        max_cells: int = 4096,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        group_col: str = "label",
    ) -> Self:
        """Deduplicate the vectors and partition them into cells.

        At most ``max_cells`` pivots are sampled. The choice of pivots affects performance only, not the result.
        """
        if not -1 < min_cosine < 1:
            raise ValueError("min_cosine must lie between -1 and 1")
        rows = vectors.select(F.col(id_col).cast("bigint"), group_col, vector_col).toDF(
            "vec_id", "group", "vector"
        )
        key = F.struct(
            *(
                F.xxhash64(F.lit(salt), "group", "vector").alias(salt)
                for salt in ("high", "low")
            )
        )
        rows = rows.withColumn(
            "key",
            F.when(F.col("group").isNotNull() & is_valid_vector(F.col("vector")), key),
        )
        points = stored(
            rows.filter("key IS NOT NULL")
            .groupBy("key", "group", "vector")
            .agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"))
            .withColumn("point", F.monotonically_increasing_id())
        )
        group_stats = points.groupBy("group").agg(
            F.count("*").alias("points"), F.max(F.size("vector")).alias("size")
        )
        max_group_size, dimensions = (
            value or 1
            for value in group_stats.agg(F.max("points"), F.max("size")).first()
        )
        n_cells = math.ceil(max_group_size / points_per_part)
        radius = float(distance(min_cosine))
        sample = sample_vectors(
            points.select("vector"),
            min(max(n_cells, _MIN_SAMPLE_SIZE), max_cells),
            dimensions,
            seed=0,
        )
        pivots = _select_pivots(normalise_rows(sample), n_cells, radius)

        cell_counts = group_stats.select(
            "group", F.ceil(F.col("points") / points_per_part).alias("cells")
        )
        assignments = stored(
            _assign_cells(
                lookup(points.drop("key", "first_id"), cell_counts, ["group"]),
                pivots,
                radius,
            )
        )
        members = rows.select("vec_id", "key")
        points = points.drop("group", "vector")
        return cls(
            members, points, assignments, min_cosine, dimensions, points_per_part
        )

    def classes(self) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

        ``n_links`` is the number of other rows it matches, ``component_id`` is the minimum id in its connected
        component, and ``kept`` is true if the row has that id.
        """
        min_cosine = self.min_cosine
        dimensions = self.dimensions
        schema = "point bigint, linked bigint, root bigint"
        tiles = _group_into_tiles(self.placed, self.points_per_part, within_cores=False)
        summaries = tiles.applyInArrow(
            lambda rows: _Tile(rows, dimensions).summary(min_cosine), schema
        )
        summaries = stored(summaries.union(_summarise_cores(self.placed)))
        roots = connected_components(summaries.select("point", "root")).toDF(
            "point", "root"
        )
        points = stored(
            self.points.join(
                summaries.groupBy("point").agg(F.sum("linked").alias("linked")),
                "point",
                "left",
            )
            .join(roots, "point", "left")
            .selectExpr(
                "key",
                "first_id",
                "weight - 1 + zeroifnull(linked) AS n_links",
                "nvl(root, point) AS root",
            )
        )
        component_ids = points.groupBy("root").agg(F.min("first_id").alias("lowest"))
        points = lookup(points, component_ids, ["root"]).select(
            "key", "n_links", "lowest"
        )
        return (
            lookup(self.members, points, ["key"])
            .selectExpr(
                "vec_id",
                "zeroifnull(n_links) AS n_links",
                "nvl(lowest, vec_id) AS component_id",
            )
            .withColumn("kept", F.expr("vec_id <=> component_id"))
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct vectors as ``left_id`` and ``right_id``.

        Each vector is represented by the minimum id among its exact duplicates.
        """
        min_cosine = self.min_cosine
        dimensions = self.dimensions

        def find_tile_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _Tile(pa.Table.from_batches(batches), dimensions).pairs(
                min_cosine
            )

        ids = self.points.select("point", "first_id")
        return (
            _group_into_tiles(self.placed, self.points_per_part, within_cores=True)
            .applyInArrow(find_tile_pairs, "left bigint, right bigint")
            .join(ids.toDF("left", "one"), "left")
            .join(ids.toDF("right", "other"), "right")
            .selectExpr("sort_array(array(one, other)) AS ids")
            .selectExpr("ids[0] AS left_id", "ids[1] AS right_id")
        )


def _select_pivots(sample: np.ndarray, max_pivots: int, radius: float) -> np.ndarray:
    """Select up to ``max_pivots`` neighbourhood centroids, spaced so that points in different cores cannot match."""
    pivots = sample[:max_pivots]
    is_neighbour = pivots @ sample.T >= max(1 - radius**2 / 2, 0) - TOLERANCE
    pivots = normalise_rows(is_neighbour @ sample)
    return pivots[np.unique(assign_centres(pivots, 2 * radius + TOLERANCE))]


def _assign_cells(points: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Assign each point to its primary ``cell`` and replicate it to nearby cells, with one row per assignment.

    Replicas are flagged by ``visits``. Cores have negative cell ids.
    """
    pivot_ids = np.arange(len(pivots))

    def find_cells(rows: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        cosines = normalise_rows(as_matrix(rows["vector"], pivots.shape[1])) @ pivots.T
        cosines[pivot_ids >= rows["cells"].to_numpy()[:, None]] = -np.inf
        nearest = cosines.argmax(1)
        max_cosine = cosines.max(1, keepdims=True)
        # The distance to the bisector of two pivots is the difference in cosines divided by the distance between them.
        is_near = max_cosine - cosines <= (radius + TOLERANCE) * distance(
            pivots[nearest] @ pivots.T
        )
        is_near &= pivot_ids >= nearest[:, None]
        in_core = distance(max_cosine) <= radius / 2 - TOLERANCE
        is_near_core = np.where(
            in_core,
            pivot_ids == nearest[:, None],
            distance(cosines) <= 1.5 * radius + TOLERANCE,
        )
        cell_mask = np.hstack([is_near_core, is_near & ~in_core])
        primary = nearest - len(pivots) * in_core[:, 0]
        return pa.array(primary), list_array(
            np.nonzero(cell_mask)[1] - len(pivots), lengths_to_offsets(cell_mask.sum(1))
        )

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                np.full(len(batch), len(pivots)), _VALUES_PER_STEP
            ):
                primary, nearby = find_cells(batch[chunk])
                yield batch[chunk].append_column("home", primary).append_column(
                    "near", nearby
                )

    df = points.mapInArrow(
        add_cell_columns,
        points.selectExpr("*", "0L AS home", "array(0L) AS near").schema.toNullable(),
    )
    df = df.withColumn("cell", F.explode("near"))
    return df.selectExpr(
        "group", "cell", "cell != home AS visits", "point", "weight", "vector"
    )


def _summarise_cores(assignments: DataFrame) -> DataFrame:
    """Summarise the matches within each core, using the same schema as ``_Tile.summary``."""
    members = assignments.filter("cell < 0 AND NOT visits").drop("vector")
    cores = members.groupBy("group", "cell").agg(
        F.sum("weight").alias("total"), F.min("point").alias("root")
    )
    return lookup(members, cores, ["group", "cell"]).selectExpr(
        "point", "total - weight AS linked", "root"
    )


def _group_into_tiles(
    assignments: DataFrame, points_per_part: int, within_cores: bool
) -> GroupedData:
    """Group the rows into tiles, one for each pair of parts to compare within a cell.

    Parts holding primary points (``residents``) are numbered before those holding replicas (``visitors``). Replicas
    are never compared with each other.
    """
    part_counts = assignments.groupBy("group", "cell").agg(
        F.ceil(F.count_if(~F.col("visits")) / points_per_part).alias("residents"),
        F.ceil(F.count_if("visits") / points_per_part).alias("visitors"),
    )
    return (
        lookup(assignments, part_counts.filter("residents > 0"), ["group", "cell"])
        .withColumn(
            "part",
            F.expr(
                "if(visits, residents + pmod(hash(point), visitors), pmod(hash(point), residents))"
            ),
        )
        .withColumn(
            "first_met",
            F.expr(f"if(visits OR cell >= 0 OR {within_cores}, 0, residents)"),
        )
        .withColumn("last_met", F.expr("residents + if(visits, 0, visitors) - 1"))
        .filter("first_met <= last_met")
        .withColumn("other", F.explode(F.sequence("first_met", "last_met")))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .select("group", "cell", "low", "high", "part", "point", "weight", "vector")
        .groupBy("group", "cell", "low", "high")
    )


class _Tile:
    """The points of two parts, or of one self-joined part, stored in cover tree order."""

    def __init__(self, rows: pa.Table, dimensions: int):
        parts = {rows["low"][0].as_py(), rows["high"][0].as_py()}
        sides = [
            rows.filter(rows["part"].to_numpy() == part).sort_by("point")
            for part in sorted(parts)
        ]
        self.trees = (
            [CoverTree(as_matrix(side["vector"], dimensions)) for side in sides]
            if all(sides)
            else []
        )
        rows = pa.concat_tables(
            [
                rows[:0],
                *(side.take(tree.order) for side, tree in zip(sides, self.trees)),
            ]
        )
        self.points = rows["point"].to_numpy()
        self.weights = rows["weight"].to_numpy()

    def summary(self, min_cosine: float) -> pa.Table:
        """Return the total neighbour weight (``linked``) and component ``root`` of each point that has a match."""
        cumulative_weights = lengths_to_offsets(self.weights)
        n_points = len(self.points)
        # Use difference arrays so that updating a whole range takes only two writes.
        neighbour_weights, merge_deltas = np.zeros((2, n_points + 1), np.int64)
        roots = np.arange(n_points)
        for left, right in self._linked_ranges(min_cosine):
            is_distinct = left[0] != right[0]
            for source, target in (
                (left, right),
                (right[:, is_distinct], left[:, is_distinct]),
            ):
                weights = cumulative_weights[target[1]] - cumulative_weights[target[0]]
                np.add.at(neighbour_weights, source[0], weights)
                np.add.at(neighbour_weights, source[1], -weights)
                np.add.at(merge_deltas, source[0], 1)
                np.add.at(merge_deltas, source[1] - 1, -1)
            roots = merge_roots(roots, left[0], right[0])
        merge_indices = np.flatnonzero(np.cumsum(merge_deltas))
        roots = merge_roots(roots, merge_indices, merge_indices + 1)
        neighbour_weights = np.cumsum(neighbour_weights)[:-1] - self.weights * (
            len(self.trees) == 1
        )
        return pa.table(
            {
                "point": self.points,
                "linked": neighbour_weights,
                "root": self.points[roots],
            }
        ).filter(neighbour_weights > 0)

    def pairs(self, min_cosine: float) -> Iterator[pa.RecordBatch]:
        """Yield each matching pair of distinct points exactly once, in batches."""
        for left, right in self._linked_ranges(min_cosine):
            left_idx, (starts, ends) = (
                concat_ranges(left[0], left[1] - left[0]),
                right[:, lengths_to_row_indices(left[1] - left[0])],
            )
            starts = np.where(
                (starts <= left_idx) & (left_idx < ends), left_idx + 1, starts
            )
            for chunk in bounded_slices(ends - starts, _VALUES_PER_STEP):
                counts = ends[chunk] - starts[chunk]
                columns = [
                    np.repeat(self.points[left_idx[chunk]], counts),
                    self.points[concat_ranges(starts[chunk], counts)],
                ]
                yield pa.record_batch(columns, ["left", "right"])

    def _linked_ranges(
        self, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``find_similar_node_pairs`` results as (2, n_pairs) arrays of start and end offsets into ``points``."""
        if self.trees:
            left, right = self.trees[0], self.trees[-1]
            for left_nodes, right_nodes in find_similar_node_pairs(
                left, right, min_cosine
            ):
                yield left.spans(left_nodes), right.spans(right_nodes) + len(
                    self.points
                ) - len(right.order)
