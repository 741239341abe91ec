"""Cluster records by the shape of their yearly unit price path, such as flat, rising, declining or jumping.

K-means needs many restarts to find small clusters. To avoid a scan per restart, they run on a summary: the
highest-weight cells of a grid scaled to the paths' standard deviation. The best result is then refined with Lloyd's
algorithm on the full dataset.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import clamp, total
from spendloom.models.series import get_log_series, with_log_metrics
from spendloom.schema import YEARS
from spendloom.sources.tables import read_table
from spendloom.workspace import checkpoint

DEFAULT_NUM_CLUSTERS = 5
MAX_LOG_PRICE_CHANGE = 1.5
_PRICE_METRIC = "avg_spend_per_dosage_unit"
_CELLS_PER_DEVIATION = 8
_MAX_CELLS = 5000
_RESTARTS = 12
_MAX_ITERATIONS = 100
# Convergence threshold: stop when an iteration explains less than this fraction of the variance.
_TOLERANCE = 1e-4
_PRICE_CHANGE_COLUMNS = tuple(f"move_{year}" for year in YEARS[1:])


def price_paths(records: DataFrame) -> DataFrame:
    """Return each later year's log price change from the first year.

    Changes are clamped to +/- ``MAX_LOG_PRICE_CHANGE`` and are null where a price is missing.
    """
    base_price, *later_prices = get_log_series(_PRICE_METRIC)
    price_changes = (
        clamp(price - base_price, -MAX_LOG_PRICE_CHANGE, MAX_LOG_PRICE_CHANGE).alias(
            name
        )
        for price, name in zip(later_prices, _PRICE_CHANGE_COLUMNS)
    )
    return with_log_metrics(records, [_PRICE_METRIC]).select(
        "row_offset", *price_changes
    )


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's algorithm with k-means++ seeding and return the cost and cluster centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centres, sampling_weights = points[:0], weights
    while len(centres) < num_clusters and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = squared_distances(centres).argmin(axis=1)
        cluster_masks = (labels == cluster_id for cluster_id in np.unique(labels))
        new_centres = np.array(
            [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return weights @ squared_distances(centres).min(axis=1), centres


def _squared_distance(centre: list[float]) -> Column:
    return total(
        (F.col(name) - value) ** 2 for name, value in zip(_PRICE_CHANGE_COLUMNS, centre)
    )


def _nearest_centre(centres: list[list[float]]) -> Column:
    distances = F.array(*map(_squared_distance, centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_group_means(
    paths: DataFrame, group_key: Column, *extra_aggregates: Column
) -> DataFrame:
    mean = F.array(*map(F.avg, _PRICE_CHANGE_COLUMNS)).alias("mean")
    return paths.groupBy(group_key.alias("group")).agg(
        F.count("*").alias("paths"), mean, *extra_aggregates
    )


def _seed_centres(
    paths: DataFrame, num_clusters: int, mean: list[float], variance: float
) -> list[list[float]]:
    """Return the lowest-cost centres across all restarts, in ascending order of final price change.

    Grid cells are weighted by both path count and distance from the mean, so the summary retains dense regions as
    well as outliers.
    """
    cell_width = variance**0.5 / _CELLS_PER_DEVIATION or 1.0
    cell_key = F.array(
        *(F.rint(F.col(name) / cell_width) for name in _PRICE_CHANGE_COLUMNS)
    )
    cells = _compute_group_means(
        paths, cell_key, F.sum(_squared_distance(mean) + variance).alias("weight")
    )
    cells = sorted(cells.orderBy(F.desc("weight"), "group").limit(_MAX_CELLS).collect())
    points = np.array([row["mean"] for row in cells])
    weights = np.array([row["paths"] for row in cells], dtype=float)
    fits = (
        _weighted_kmeans(points, weights, num_clusters, seed)
        for seed in range(_RESTARTS)
    )
    _, centres = min(fits, key=lambda fit: fit[0])
    return sorted(centres.tolist(), key=lambda centre: centre[::-1])


def cluster_price_paths(
    records: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Return each complete path's ``cluster_id`` and its Euclidean ``distance`` from the exact cluster mean."""
    paths = checkpoint(price_paths(records)).dropna()
    count, mean, variance = paths.agg(
        F.count("*"),
        F.array(*map(F.avg, _PRICE_CHANGE_COLUMNS)),
        total(map(F.var_pop, _PRICE_CHANGE_COLUMNS)),
    ).first()
    if not count:
        return paths.selectExpr("row_offset", "0 AS cluster_id", "0d AS distance")
    means = _seed_centres(paths, num_clusters, mean, variance)
    for _ in range(_MAX_ITERATIONS):
        centres = means
        means = list(means)
        cost_reduction = 0.0
        for cluster_id, size, new_centre in _compute_group_means(
            paths, _nearest_centre(centres)
        ).collect():
            means[cluster_id] = new_centre
            cost_reduction += size * math.dist(new_centre, centres[cluster_id]) ** 2
        if cost_reduction <= _TOLERANCE * count * variance or not variance:
            break
    clustered_df = paths.withColumn("cluster_id", _nearest_centre(centres))
    distance = F.sqrt(F.get(F.array(*map(_squared_distance, means)), "cluster_id"))
    return clustered_df.select("row_offset", "cluster_id", distance.alias("distance"))


def price_path_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the source records into at most five clusters by the shape of their unit price path."""
    return cluster_price_paths(read_table(spark, tables_dir, "source_records"))
