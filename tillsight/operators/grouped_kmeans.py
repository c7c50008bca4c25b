"""Fit a separate k-means model per group, even when group sizes are heavily skewed.

All groups are fitted together and their models stay in a DataFrame. Each group is initialized from
a bounded-size summary, then refined by Lloyd's iterations over all its customers, which are never
collected into one task. A group with too few centers adds its farthest point as a new center.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.centroids import with_nearest_center
from tillsight.operators.features import RFM
from tillsight.operators.joins import join_lookup, join_null_safe
from tillsight.operators.kmeans import MAX_ITERATIONS
from tillsight.operators.scaling import SCALED_COLUMNS, stddev_agg, scaled_features
from tillsight.operators.seeding import seed_centers
from tillsight.runtime import (
    materialize,
    register_module_by_value,
    repartition_without_coalescing,
)

# Iterations run on the summary. The rest of MAX_ITERATIONS run on the full data.
SUMMARY_ITERATIONS = 10
CELLS_PER_DEVIATION = 4
# A group has converged once updating its centers lowers its cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002


def fit_per_group(customers: DataFrame, group: str, k: int, seed: int) -> DataFrame:
    """Return the fitted ``divisors`` and ``centers`` for each value of ``group``, including null.

    A group has fewer than k centers only if it has fewer than k distinct points.
    """
    points = customers.select(group, *RFM)
    scaling_stats = materialize(
        points.groupBy(group).agg(
            stddev_agg(), F.array(*map(F.avg, RFM)).alias("origin")
        )
    )
    initial_centers = _init_centers(
        join_lookup(points, scaling_stats, [group]), group, k, seed
    )
    models = materialize(
        join_null_safe(scaling_stats, initial_centers, [group]).select(
            group, "divisors", "centers", F.lit("moving").alias("state")
        )
    )

    def apply_step(
        models: DataFrame, state: str, step: Callable[..., DataFrame]
    ) -> DataFrame:
        in_state = F.col("state") == state
        if models.filter(in_state).isEmpty():
            return models
        updated = step(points, models.filter(in_state), group)
        return materialize(models.filter(~in_state).unionByName(updated))

    for _ in range(MAX_ITERATIONS - SUMMARY_ITERATIONS):
        updated_models = apply_step(models, "moving", partial(_update_centers, k=k))
        if updated_models is models:
            break
        models = apply_step(updated_models, "short", _add_farthest_center)
    return models.drop("state")


def assign_per_group(customers: DataFrame, models: DataFrame, group: str) -> DataFrame:
    """Assign each customer a ``cluster`` using the model for their group."""
    assigned = with_nearest_center(join_lookup(customers, models, [group]))
    return assigned.select(*customers.columns, "cluster")


def _summary_cell(k: int) -> Column:
    """Return the key of a point's grid cell in its group's summary.

    Cells widen with the distance from the mean, so even a trillion points span little more than
    a hundred per axis. Each is split into k hash buckets, so that a tightly clustered group still
    yields several candidate centers.
    """
    standardized = (
        F.try_divide(F.col(name) - F.col("origin")[axis], F.col("divisors")[axis])
        for axis, name in enumerate(RFM)
    )
    grid = (
        F.floor(F.zeroifnull(F.asinh(value)) * CELLS_PER_DEVIATION)
        for value in standardized
    )
    return F.xxhash64(*grid, F.pmod(F.xxhash64(*RFM), k))


def _init_centers(points: DataFrame, group: str, k: int, seed: int) -> DataFrame:
    register_module_by_value(seed_centers.__module__)

    @F.pandas_udf("array<array<double>>")
    def seed_centers_udf(means: pd.Series, weights: pd.Series) -> list:
        return seed_centers(
            np.stack(means), weights.to_numpy(float), k, SUMMARY_ITERATIONS, seed
        )

    summaries = (
        points.withColumns(scaled_features())
        .groupBy(group, _summary_cell(k).alias("cell"))
        .agg(
            F.array(*map(F.avg, SCALED_COLUMNS)).alias("mean"),
            F.count("*").alias("weight"),
        )
    )
    centers = seed_centers_udf("mean", "weight").alias("centers")
    return repartition_without_coalescing(summaries, group).groupBy(group).agg(centers)


def _update_centers(
    points: DataFrame, models: DataFrame, group: str, k: int
) -> DataFrame:
    """Run one Lloyd's iteration. Empty clusters are dropped, which may mark a group ``short``."""
    means = (
        with_nearest_center(join_lookup(points, models, [group]))
        .groupBy(group, "cluster")
        .agg(
            F.array(*map(F.avg, SCALED_COLUMNS)).alias("mean"),
            F.sum("squared_distance").alias("old_cost"),
            (F.count("*") * sum(map(F.var_pop, SCALED_COLUMNS))).alias("new_cost"),
            (
                F.array(*map(F.min, SCALED_COLUMNS))
                != F.array(*map(F.max, SCALED_COLUMNS))
            ).alias("divisible"),
        )
        .groupBy(group)
        .agg(
            F.sort_array(F.collect_list(F.struct("cluster", "mean")))["mean"].alias(
                "means"
            ),
            F.sum(F.col("old_cost") - F.col("new_cost")).alias("gain"),
            F.sum("old_cost").alias("cost"),
            F.bool_or("divisible").alias("divisible"),
        )
    )
    state = (
        F.when((F.size("means") < k) & F.col("divisible"), "short")
        # The epsilon lets a perfect fit converge despite floating-point noise in its cost.
        .when(
            F.col("gain") <= F.col("cost") * CONVERGENCE_TOLERANCE + 1e-12, "settled"
        ).otherwise("moving")
    )
    return join_null_safe(models, means, [group]).select(
        group, "divisors", F.col("means").alias("centers"), state.alias("state")
    )


def _add_farthest_center(points: DataFrame, models: DataFrame, group: str) -> DataFrame:
    """Add one center to each group: the point farthest from its nearest existing center."""
    candidate = F.struct("squared_distance", F.array(*SCALED_COLUMNS).alias("point"))
    farthest = (
        with_nearest_center(join_lookup(points, models, [group]))
        .groupBy(group)
        .agg(F.max(candidate)["point"].alias("point"))
    )
    return join_null_safe(models, farthest, [group]).select(
        group,
        "divisors",
        F.array_append("centers", F.col("point")).alias("centers"),
        F.lit("moving").alias("state"),
    )
