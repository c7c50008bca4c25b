"""Classifier evaluation metrics: accuracy, confusion matrix, gain curves and ROC AUC.

The churn metrics expect the columns ``model_id``, ``churn_probability`` and ``is_churned``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.ranking import with_running_totals

SKETCH_POINTS = 1000
SKETCH_ACCURACY = 10_000


def is_correct() -> Column:
    """Return whether ``predicted_label`` matches the true ``segment_label``."""
    return F.col("predicted_label") == F.col("segment_label")


def compute_confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Count customers per true and predicted label. Diagonal shares are recall and precision."""
    count = F.col("customer_count")
    return (
        predictions_df.groupBy("segment_label", "predicted_label")
        .agg(F.count("*").alias("customer_count"))
        .withColumns(
            {
                "share_of_true": count
                / F.sum(count).over(Window.partitionBy("segment_label")),
                "share_of_predicted": count
                / F.sum(count).over(Window.partitionBy("predicted_label")),
            }
        )
    )


def _count_by_score(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy("model_id", F.col("churn_probability").alias("score")).agg(
        F.count_if(F.col("is_churned") == 1).alias("positives"),
        F.count_if(F.col("is_churned") == 0).alias("negatives"),
    )


def _compute_roc_steps(scored_df: DataFrame) -> DataFrame:
    """Return class counts per model and score, plus cumulative counts at or above that score."""
    return with_running_totals(
        _count_by_score(scored_df),
        ["model_id"],
        [F.desc("score")],
        {
            "positives_reached": F.col("positives"),
            "negatives_reached": F.col("negatives"),
        },
    )


def _auc_agg() -> Column:
    """Aggregate ROC steps to AUC: the fraction of concordant pairs, counting ties as half."""
    concordant = F.sum(
        F.col("negatives") * (F.col("positives_reached") - F.col("positives") / 2)
    )
    return F.try_divide(
        concordant, F.sum("positives").cast("double") * F.sum("negatives")
    ).alias("auc")


def compute_exact_auc(scored_df: DataFrame) -> DataFrame:
    """Compute class counts and ROC AUC per model. The AUC is null if either class is absent."""
    return (
        _compute_roc_steps(scored_df)
        .groupBy("model_id")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _auc_agg(),
        )
    )


def compute_approximate_auc(scored_df: DataFrame) -> DataFrame:
    """Approximate ``compute_exact_auc`` within 0.0012 in one pass, shuffling only quantile sketches.

    Each class is summarized by 1,000 evenly spaced quantiles of its scores. Unlike with fixed score
    bins, the error bound holds even when all scores fall in a narrow range.
    """
    ranks = ", ".join(f"{(i + 0.5) / SKETCH_POINTS}d" for i in range(SKETCH_POINTS))
    quantiles = F.percentile_approx(
        "churn_probability", F.expr(f"array({ranks})"), SKETCH_ACCURACY
    )

    def mask_by_class(label: int, value: Column) -> Column:
        return F.when(F.col("is_churned") == label, value).otherwise(0)

    # Each model has at most 2,000 ROC steps here, so a plain window is enough.
    score_desc_window = Window.partitionBy("model_id").orderBy(F.desc("score"))
    return (
        scored_df.groupBy("model_id", "is_churned")
        .agg(F.count("*").alias("rows"), quantiles.alias("scores"))
        .withColumn("score", F.explode("scores"))
        .groupBy("model_id", "score")
        .agg(
            F.sum(mask_by_class(1, F.lit(1))).alias("positives"),
            F.sum(mask_by_class(0, F.lit(1))).alias("negatives"),
            F.max(mask_by_class(1, F.col("rows"))).alias("all_positives"),
            F.max(mask_by_class(0, F.col("rows"))).alias("all_negatives"),
        )
        .withColumn("positives_reached", F.sum("positives").over(score_desc_window))
        .groupBy("model_id")
        .agg(
            F.max("all_positives").alias("positives"),
            F.max("all_negatives").alias("negatives"),
            _auc_agg(),
        )
    )


def compute_gain_curve(scored_df: DataFrame) -> DataFrame:
    """Count the customers a campaign would contact and churners reached, per model and threshold."""
    roc_steps_df = _compute_roc_steps(scored_df)
    # Small enough to broadcast: one row per saved model.
    class_counts_df = roc_steps_df.groupBy("model_id").agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
    )
    return roc_steps_df.join(F.broadcast(class_counts_df), "model_id").select(
        "model_id",
        F.col("score").cast("decimal(10,9)").alias("threshold"),
        (F.col("positives_reached") + F.col("negatives_reached")).alias("contacted"),
        F.col("positives_reached").alias("churners_reached"),
        F.try_divide("positives_reached", "all_positives").alias("true_positive_rate"),
        F.try_divide("negatives_reached", "all_negatives").alias("false_positive_rate"),
    )
