"""Deterministic k-means for low-dimensional data, independent of partitioning.

MLlib's k-means samples its initial centroids per partition, so its result depends on the file layout.
Here they are initialized from a coarse grid over all rows, and all sums use exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from climbout.sources.scratch import materialize

MAX_GRID_CELLS = 100_000
GRID_SPAN_IN_DEVIATIONS = 5
NUM_RESTARTS = 16
MAX_ITERATIONS = 200


def with_cluster(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    output_col: str,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add a 0-based cluster ID. All ``k`` clusters are used if there are enough distinct points.

    Runs Lloyd's algorithm, one Spark aggregation per iteration, until the fraction of rows closer
    to another cluster's mean than to their own is at most ``tolerance``.
    """
    points_df = materialize(df)
    cells, weights = _aggregate_to_grid(points_df, features)
    if not len(cells):
        return points_df.withColumn(output_col, F.lit(0))

    centroids = _initialize_centroids(cells, weights, k)
    prev_centroids = None
    for _ in range(MAX_ITERATIONS):
        clusters = _summarize_clusters(
            points_df,
            features,
            centroids,
            centroids if prev_centroids is None else prev_centroids,
        )
        means = [cluster.mean for cluster in clusters]
        splittable = [
            index
            for index, cluster in enumerate(clusters)
            if cluster.least != cluster.most
        ]
        if len(clusters) < k and splittable:
            cluster_to_split = clusters[splittable[0]]
            means[splittable[0] : splittable[0] + 1] = [
                cluster_to_split.least,
                cluster_to_split.most,
            ]
            centroids, prev_centroids = means, None
            continue
        num_reassigned = sum(cluster.moved for cluster in clusters)
        if prev_centroids is not None and num_reassigned <= tolerance * weights.sum():
            return points_df.withColumn(
                output_col, _nearest_centroid(features, prev_centroids)
            )
        centroids, prev_centroids = means, centroids
    raise ArithmeticError(f"k-means did not settle in {MAX_ITERATIONS} passes")


def _exact_means(columns: Sequence[Column]) -> Column:
    sums = (F.sum(column.cast("decimal(28,16)")).cast("double") for column in columns)
    return F.array(*(total / F.count("*") for total in sums))


def _aggregate_to_grid(
    points_df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Bin points into a grid of bounded size and return each non-empty cell's mean and count."""
    columns = [F.col(feature) for feature in features]
    moments_df = points_df.agg(
        _exact_means(columns), _exact_means([column * column for column in columns])
    )
    means, mean_squares = moments_df.first()
    if means[0] is None:
        return np.empty((0, len(features))), np.empty(0)

    num_bins = max(int(MAX_GRID_CELLS ** (1 / len(features)) + 1e-9), 1)
    bin_indices = []
    for column, mean, mean_square in zip(columns, means, mean_squares):
        bin_width = (
            max(mean_square - mean**2, 0) ** 0.5 * GRID_SPAN_IN_DEVIATIONS / num_bins
            or 1.0
        )
        bin_index = F.floor((column - mean) / bin_width + num_bins / 2)
        bin_indices.append(
            F.least(F.greatest(bin_index, F.lit(0)), F.lit(num_bins - 1))
        )
    cells = sorted(
        points_df.groupBy(F.array(*bin_indices))
        .agg(_exact_means(columns), F.count("*"))
        .collect()
    )
    return np.array([cell[1] for cell in cells]), np.array(
        [cell[2] for cell in cells], dtype=float
    )


def _initialize_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int
) -> list[list[float]]:
    """Return the lowest-inertia centroids from several weighted k-means++ runs on the grid cells."""
    if len(cells) <= k:
        return cells.tolist()
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, list[list[float]]]:
        seed_indices, sampling_weights = [], weights
        while len(seed_indices) < k and sampling_weights.any():
            seed_indices.append(
                rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(cells[seed_indices]).min(
                axis=1
            )
        centroids = cells[seed_indices]
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids, prev_centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, prev_centroids):
                break
        return weights @ squared_distances(centroids).min(axis=1), sorted(
            centroids.tolist(), key=sum
        )

    return min(run_kmeans() for _ in range(NUM_RESTARTS))[1]


def _nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    def build_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(`{name}` - {coordinate!r}D, 2)"
            for name, coordinate in zip(features, centroid)
        )

    candidates = (
        f"struct({build_distance_sql(centroid)} AS distance, {i} AS id)"
        for i, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).id")


def _summarize_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Sequence[float]],
    prev_centroids: Sequence[Sequence[float]],
) -> list[Row]:
    """Return each non-empty cluster's mean, min and max points, and count of newly assigned rows."""
    clusters_df = (
        points_df.withColumn("_cluster", _nearest_centroid(features, centroids))
        .groupBy("_cluster")
        .agg(
            _exact_means([F.col(feature) for feature in features]).alias("mean"),
            F.min(F.array(*features)).alias("least"),
            F.max(F.array(*features)).alias("most"),
            F.count_if(
                F.col("_cluster") != _nearest_centroid(features, prev_centroids)
            ).alias("moved"),
        )
    )
    return sorted(clusters_df.collect())
