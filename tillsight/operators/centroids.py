"""Assign customers to clusters and evaluate centroid-based clustering models.

Any number of models is handled in a single pass over the customers, without a join.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import evaluate_once
from tillsight.operators.features import RFM
from tillsight.operators.scaling import SCALED_COLUMNS, scaled_features
from tillsight.operators.silhouette_scores import point_scores
from tillsight.runtime import literal_rows, register_module_by_value

MODEL_SCHEMA = "model_id bigint, divisors array<double>, centers array<array<double>>"


class Clustering(NamedTuple):
    """Feature scaling divisors and the centroids in scaled space, indexed by cluster ID."""

    model_id: int
    divisors: list[float]
    centers: list[list[float]]


class ClusterStats(NamedTuple):
    """A cluster's size, WCSS around its centroid, mean, and mean squared distance to that mean."""

    customer_count: int = 0
    wcss: float = 0.0
    mean: list[float] | None = None
    spread: float | None = None


def squared_distances(points_col: str) -> Column:
    """Compute the squared distance from the row's scaled features to each point in an array.

    Looping over the array is many times faster than using one expression per point, which would
    generate a method too large for the JVM to compile.
    """
    squared_diffs = (
        f"pow({name} - point[{axis}], 2)" for axis, name in enumerate(SCALED_COLUMNS)
    )
    return F.expr(f"transform({points_col}, point -> {' + '.join(squared_diffs)})")


def with_nearest_center(df: DataFrame) -> DataFrame:
    """Scale each row by its own ``divisors`` and find the nearest of its own ``centers``.

    Adds ``cluster`` and ``squared_distance``. Ties resolve to the lowest cluster ID, and rows with
    a missing feature get a null cluster.
    """
    min_distance = F.when(F.isnotnull("monetary"), F.array_min("distances"))
    return (
        df.withColumns(scaled_features())
        .withColumn("distances", evaluate_once(squared_distances("centers")))
        .withColumn("squared_distance", min_distance)
        .withColumn(
            "cluster", F.expr("int(array_position(distances, squared_distance)) - 1")
        )
        .drop("distances")
    )


def assign(customers: DataFrame, models: Sequence[Clustering]) -> DataFrame:
    """Assign each customer to its nearest cluster, returning one row per customer and model.

    If ``models`` is empty, each customer is returned once with nulls in the added columns.
    """
    customer_models = customers.select(
        "*", F.inline_outer(literal_rows(models, MODEL_SCHEMA))
    )
    return with_nearest_center(customer_models).drop("divisors", "centers")


def compute_cluster_stats(
    customers: DataFrame, models: Sequence[Clustering]
) -> dict[int, list[ClusterStats]]:
    """Return per-cluster statistics keyed by model ID, including empty clusters."""
    stats_df = (
        assign(customers, models)
        .groupBy("model_id", "cluster")
        .agg(
            F.count("*"),
            F.sum("squared_distance"),
            F.array(*map(F.avg, SCALED_COLUMNS)),
            F.expr(" + ".join(f"var_pop({name})" for name in SCALED_COLUMNS)),
        )
    )
    # Safe to collect: at most one row per centroid of the given models.
    stats_by_cluster = {
        (model_id, cluster): ClusterStats(*metrics)
        for model_id, cluster, *metrics in stats_df.collect()
    }
    return {
        model.model_id: [
            stats_by_cluster.get((model.model_id, cluster), ClusterStats())
            for cluster in range(len(model.centers))
        ]
        for model in models
    }


def total_cost(stats: Sequence[ClusterStats]) -> float:
    """Return the total within-cluster sum of squares (WCSS)."""
    return sum(cluster.wcss for cluster in stats)


def count_nonempty_clusters(stats: Sequence[ClusterStats]) -> int:
    """Count the clusters with at least one customer."""
    return sum(cluster.customer_count > 0 for cluster in stats)


def compute_silhouette_scores(
    customers: DataFrame,
    models: Sequence[Clustering],
    stats: dict[int, list[ClusterStats]],
) -> dict[int, float | None]:
    """Return the mean silhouette score by model ID, using squared Euclidean distance.

    The score is None for models with fewer than two non-empty clusters.

    The mean squared distance from a point to a cluster's members equals its squared distance to
    their mean plus their variance. This gives an exact score in one pass, without pairwise distances.
    """
    scores = dict.fromkeys(stats)
    models = [
        model for model in models if count_nonempty_clusters(stats[model.model_id]) > 1
    ]
    if not models:
        return scores

    models_with_stats = [
        (*model, list(map(tuple, stats[model.model_id]))) for model in models
    ]
    register_module_by_value(point_scores.__module__)

    def sum_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            partial_sums = [
                (model_id, point_scores(features, *model).sum(), len(batch))
                for model_id, *model in models_with_stats
            ]
            yield pa.record_batch(
                list(map(list, zip(*partial_sums))), ["model_id", "total", "points"]
            )

    mean_scores = (
        customers.select(*(F.col(name).cast("double") for name in RFM))
        .mapInArrow(sum_scores, "model_id bigint, total double, points bigint")
        .groupBy("model_id")
        .agg(F.try_divide(F.sum("total"), F.sum("points")))
    )
    # Safe to collect: one row per model.
    return scores | dict(mean_scores.collect())
