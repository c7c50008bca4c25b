"""Score customers with decision trees and forests stored as node tables."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.features import RFM
from tillsight.operators.tree_walk import Tree, class_probabilities
from tillsight.runtime import literal_rows, register_module_by_value

PROBABILITY_DECIMALS = 9
CHURNED_CLASS = "1"
CHURN_CLASSES = ("0", CHURNED_CLASS)


class Forest(NamedTuple):
    """An ensemble of one or more decision trees over unscaled RFM features."""

    model_id: int
    classes: list[str]
    trees: list[Tree]


def with_probabilities(customers: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Return one row per customer and forest with ``model_id``, ``classes`` and ``probabilities``.

    Thousands of nested conditions would exceed Spark's codegen limits, so an Arrow UDF traverses
    the trees instead. No shuffle is needed, and the features are sent to Python once for all
    forests.
    """
    register_module_by_value(class_probabilities.__module__)
    broadcast_trees = customers.sparkSession.sparkContext.broadcast(
        [forest.trees for forest in forests]
    )

    @F.arrow_udf("array<double>")
    def score_forests(
        recency: pa.Array, frequency: pa.Array, monetary: pa.Array
    ) -> pa.Array:
        features = np.column_stack([recency, frequency, monetary]).astype(float)
        forest_probs = [
            class_probabilities(trees, features) for trees in broadcast_trees.value
        ]
        prob_matrix = np.hstack([np.empty((len(features), 0)), *forest_probs])
        offsets = np.arange(len(prob_matrix) + 1, dtype=np.int32) * prob_matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, prob_matrix.ravel())

    slice_starts = np.cumsum([1, *(len(forest.classes) for forest in forests)]).tolist()
    model_metadata = literal_rows(
        [
            (forest.model_id, forest.classes, start)
            for forest, start in zip(forests, slice_starts)
        ],
        "model_id bigint, classes array<string>, _start int",
    )
    return (
        customers.withColumn("_all", score_forests(*RFM))
        .select("*", F.inline(model_metadata))
        .withColumn("probabilities", F.slice("_all", "_start", F.size("classes")))
        .drop("_all", "_start")
    )


def predict_labels(customers: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Add each forest's ``predicted_label`` and ``probability``; ties go to the earlier class."""
    max_prob = F.array_max("rounded")
    return (
        with_probabilities(customers, forests)
        .withColumn("rounded", F.transform("probabilities", _round_probability))
        .select(
            *customers.columns,
            "model_id",
            F.col("classes")[F.array_position("rounded", max_prob) - 1].alias(
                "predicted_label"
            ),
            max_prob.alias("probability"),
        )
    )


def predict_churn(customers: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Add each forest's ``churn_probability``."""
    churn_prob = F.col("probabilities")[F.array_position("classes", CHURNED_CLASS) - 1]
    return with_probabilities(customers, forests).select(
        *customers.columns,
        "model_id",
        _round_probability(churn_prob).alias("churn_probability"),
    )


def _round_probability(probability: Column) -> Column:
    return F.round(probability, PROBABILITY_DECIMALS)
