"""Deterministic weighted k-means whose result is independent of partitioning.

Initial centroids are sampled as in k-means++ (Arthur and Vassilvitskii, 2007), with a hash of each
point in place of a random number. Lloyd's iterations aggregate decimals, whose sums are exact in
any order. Multiple runs share each pass over the data, and only their centroids are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]

NUM_STARTS = 6
_MAX_ITERATIONS = 300


def exact_weighted_sum(values: Column) -> Column:
    """Sum ``values`` times ``weight`` as decimals, so the result is independent of row order."""
    return F.sum((F.col("weight") * values).cast("decimal(28, 12)"))


def nearest_centroid(centroids: Column) -> Column:
    """Return the ``squared`` distance and ``cluster`` index of the nearest centroid to ``point``."""

    def compute_distance(centroid: Column, cluster_index: Column) -> Column:
        squared_diffs = F.zip_with("point", centroid, lambda a, b: (a - b) * (a - b))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(
            squared_distance.alias("squared"), cluster_index.alias("cluster")
        )

    return F.array_min(F.transform(centroids, compute_distance))


def fit_k_means(points: DataFrame, k: int, num_starts: int = NUM_STARTS) -> Column:
    """Fit k-means from ``num_starts`` initializations and return the lowest-cost centroids.

    ``points`` must have more than ``k`` distinct rows of ``point`` and ``weight``.
    """
    runs: list[Centroids] = [[] for _ in range(num_starts)]
    for iteration in range(_MAX_ITERATIONS):
        # A run that lost a centroid to an empty cluster samples a replacement.
        if any(len(centroids) < k for centroids in runs):
            sampled = _sample_next_centroids(points, runs, iteration)
            runs = [
                [*centroids, sampled[run]][:k] for run, centroids in enumerate(runs)
            ]
            continue
        updated_runs, costs = _update_centroids(points, runs)
        best_run = costs.index(min(costs))
        if updated_runs[best_run] == runs[best_run]:
            return _centroids_literal(runs)[best_run]
        runs = updated_runs
    raise RuntimeError(f"k-means has not settled after {_MAX_ITERATIONS} passes")


def _centroids_literal(runs: Sequence[Centroids]) -> Column:
    return F.from_json(F.lit(str(runs)), "array<array<array<double>>>")


def _assign_clusters(points: DataFrame, runs: Sequence[Centroids]) -> DataFrame:
    per_run = points.select(
        "point",
        "weight",
        F.posexplode(_centroids_literal(runs)).alias("run", "centres"),
    )
    return per_run.withColumn("nearest", nearest_centroid(F.col("centres")))


def _sample_next_centroids(
    points: DataFrame, runs: Sequence[Centroids], seed: int
) -> dict[int, list[float]]:
    """Sample a point per run, in proportion to weight times squared distance to its centroid."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "run", "point"), 11) + 1
    ) / 2.0**53
    sampling_weight = F.col("weight") * F.coalesce("nearest.squared", F.lit(1.0))
    sampled_point = F.min(F.struct(-F.log(uniform) / sampling_weight, "point"))["point"]
    samples = (
        _assign_clusters(points, runs)
        .filter(sampling_weight > 0)
        .groupBy("run")
        .agg(sampled_point)
    )
    return dict(samples.collect())


def _update_centroids(
    points: DataFrame, runs: Sequence[Centroids]
) -> tuple[list[Centroids], list]:
    """Return each run's cluster means and the cost of its current centroids."""
    sum_exprs = (
        exact_weighted_sum(F.col("point")[dim]) for dim in range(len(runs[0][0]))
    )
    clusters = _assign_clusters(points, runs).groupBy("run", "nearest.cluster")
    cluster_stats = clusters.agg(
        exact_weighted_sum(F.col("nearest.squared")), F.sum("weight"), *sum_exprs
    )
    means, costs = [[] for _ in runs], [0] * len(runs)
    for run, _, cost, weight, *totals in sorted(cluster_stats.collect()):
        means[run].append([float(total / weight) for total in totals])
        costs[run] += cost
    return means, costs
