"""Weighted k-means with multiple initializations.

Spark's built-in k-means does not accept initial centroids, and its initialization misses clusters
made up of a few high-weight points. This module runs k-means++ (Arthur and Vassilvitskii, 2007)
repeatedly on a bounded sample, then refines the best centroids on the full dataset in Spark.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    desc,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from feedloom.functions.constants import typed_literal

SAMPLE_POINTS = 10_000
MAX_ITERATIONS = 100

# Refinement stops once no centroid moves further than this distance.
TOLERANCE = 0.02


def fit_kmeans(
    points_df: DataFrame, k: int, starts: int, sample_points: int = SAMPLE_POINTS
) -> np.ndarray:
    """Fit ``k`` centroids to more than ``k`` distinct rows of ``point`` and integer ``weight``.

    If the coordinates are also integers, the result does not depend on partitioning.
    """
    sample, weights = _priority_sample(points_df, sample_points)
    fits = (
        _run_kmeans(sample, weights, k, np.random.default_rng(seed))
        for seed in range(starts)
    )
    _, centroids = min(fits, key=lambda fit: fit[0])
    weighted_sum = Summarizer.sum(
        array_to_vector(col("point")), col("weight").cast("double")
    )
    for _ in range(MAX_ITERATIONS):
        clusters = points_df.groupBy(
            nearest_centre(col("point"), centroids).alias("cluster")
        )
        previous, centroids = centroids, centroids.copy()
        for cluster, sums, weight in clusters.agg(
            weighted_sum, F.sum("weight")
        ).collect():
            centroids[cluster] = sums.toArray().round(3) / weight
        if np.linalg.norm(centroids - previous, axis=1).max() <= TOLERANCE:
            break
    return centroids


def nearest_centre(point: Column, centroids: np.ndarray) -> Column:
    """Return the zero-based index of the nearest centroid, breaking ties by lowest index."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    indexed_distances = transform(
        typed_literal(centroids.tolist(), "array<array<double>>"),
        lambda centroid, index: struct(
            squared_distance(centroid), index.alias("number")
        ),
    )
    return array_min(indexed_distances)["number"]


def _priority_sample(points_df: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw a priority sample, raising low weights to the threshold (Duffield et al., 2007)."""
    uniform_draw = (pmod(xxhash64("point"), lit(1 << 52)) + 1) / (1 << 52)
    priority_df = points_df.withColumn("priority", col("weight") / uniform_draw)
    rows = (
        priority_df.orderBy(desc("priority"), "point")
        .limit(size + 1)
        .toArrow()
        .to_pylist()
    )
    threshold = rows.pop()["priority"] if len(rows) > size else 0
    weights = np.maximum([row["weight"] for row in rows], threshold)
    return np.array([row["point"] for row in rows], float), weights


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return the cost and centroids."""
    sq_norms = (points**2).sum(axis=1)[:, None]

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return np.maximum(
            sq_norms - points @ (2 * centroids.T) + (centroids**2).sum(axis=1), 0
        )

    centroids, init_weights = points[:0], weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=init_weights / init_weights.sum())]
        )
        init_weights = weights * sq_distances(centroids).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        member_weights = (
            sq_distances(centroids).argmin(axis=1) == np.arange(k)[:, None]
        ) * weights
        totals = member_weights.sum(axis=1, keepdims=True)
        previous, centroids = centroids, np.divide(
            member_weights @ points, totals, centroids.copy(), where=totals > 0
        )
        if np.array_equal(previous, centroids):
            break
    return weights @ sq_distances(centroids).min(axis=1), centroids
