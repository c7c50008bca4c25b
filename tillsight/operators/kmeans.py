"""Fit k-means to all customers: a sweep over k, or a warm start from existing centers."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tillsight.operators.centroids import (
    Clustering,
    ClusterStats,
    compute_cluster_stats,
    compute_silhouette_scores,
    total_cost,
)
from tillsight.operators.features import RFM
from tillsight.operators.scaling import SCALED_COLUMNS, fit_divisors, scale
from tillsight.operators.training_data import cached, create_fit_semaphore
from tillsight.runtime import map_concurrently, run_concurrently

MAX_ITERATIONS = 20
TOLERANCE = 1e-4
MIN_INIT_SAMPLES = 20


class KMeansFit(NamedTuple):
    """A fitted model and its metrics for one k in a sweep. The model id is k."""

    model: Clustering
    stats: list[ClusterStats]
    wcss: float
    silhouette: float | None


def sweep(
    customers: DataFrame, k_values: Sequence[int], seed: int
) -> dict[int, KMeansFit]:
    """Fit one model per k concurrently and evaluate them all in two shared passes.

    Apply ``repartition_deterministically`` first for reproducible fits. A fit has fewer than k
    centers only if there are fewer than k distinct points. Empty input returns an empty dict.
    """
    spark = customers.sparkSession
    # The distinct count is only needed up to the largest k.
    count_distinct = customers.select(*RFM).distinct().limit(max(k_values)).count
    num_distinct, divisors, semaphore = run_concurrently(
        spark,
        count_distinct,
        lambda: fit_divisors(customers),
        lambda: create_fit_semaphore(customers),
    )
    if num_distinct == 0:
        return {}

    assembler = VectorAssembler(inputCols=list(SCALED_COLUMNS), outputCol="features")
    # Left uncached: with cached input, MLlib skips caching vectors and decodes them every iteration.
    points = assembler.transform(scale(customers, divisors)).select("features")

    def fit(k: int) -> Clustering:
        with semaphore:
            return Clustering(
                k, divisors, _fit_centers(points, min(k, num_distinct), seed)
            )

    models = map_concurrently(spark, fit, sorted(set(k_values)))
    stats = compute_cluster_stats(customers, models)
    scores = compute_silhouette_scores(customers, models, stats)
    return {
        k: KMeansFit(model, stats[k], total_cost(stats[k]), scores[k])
        for k, model in zip(stats, models)
    }


def _fit_centers(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k centers and return them sorted. Requires at least k distinct points."""
    if k == 1:
        return [points.first().features.toArray().tolist()]
    # Each initialization step samples about 2k points, and MLlib fails if no step samples any.
    init_steps = max(2, math.ceil(MIN_INIT_SAMPLES / (2 * k)))
    kmeans = KMeans(
        k=k, seed=seed, initSteps=init_steps, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    centers = kmeans.fit(points).clusterCenters()
    if len(centers) < k:
        # Retry with more steps, since each extreme outlier can consume a whole step.
        centers = kmeans.setInitSteps(init_steps + k).fit(points).clusterCenters()
    return sorted(center.tolist() for center in centers)


def refine_centers(
    customers: DataFrame, model: Clustering
) -> tuple[Clustering, list[ClusterStats], int]:
    """Warm-start Lloyd's iterations from a model's centers, keeping cluster ids stable.

    MLlib's DataFrame API does not accept initial centers. Each iteration is one aggregation, and
    an empty cluster keeps its center. Returns the new model, its statistics and the number of
    iterations run.
    """
    with cached(customers.select(*RFM)) as points:
        stats = compute_cluster_stats(points, [model])[model.model_id]
        for iteration in range(1, MAX_ITERATIONS + 1):
            new_centers = [
                cluster.mean or center for cluster, center in zip(stats, model.centers)
            ]
            max_shift = max(map(math.dist, new_centers, model.centers))
            model = model._replace(centers=new_centers)
            stats = compute_cluster_stats(points, [model])[model.model_id]
            if max_shift <= TOLERANCE:
                break
    return model, stats, iteration
