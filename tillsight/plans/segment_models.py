"""Train, apply and evaluate classifiers for segment labels and clusters."""

import json
import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.splits import fold, is_test
from tillsight.operators import classifiers
from tillsight.operators.centroids import assign
from tillsight.operators.evaluation import compute_confusion_matrix, is_correct
from tillsight.operators.features import (
    RFM,
    build_features_from_totals,
    build_cutoff_features,
    filter_complete_features,
)
from tillsight.operators.forests import predict_labels
from tillsight.operators.training_data import repartition_deterministically
from tillsight.plans.inputs import (
    load_clean,
    load_customers,
    load_saved_clusterings,
    load_saved_forests,
)
from tillsight.runtime import (
    create_empty_df,
    map_concurrently,
    materialize,
    run_concurrently,
    create_literal_df,
    union_all,
)
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.run_store import MetricPoint, RunStore
from tillsight.sources.saved_models import publish_trees, save_fitted
from tillsight.sources.workspace import Workspace

log = logging.getLogger(__name__)

CLUSTER_FOREST_DEPTH = 10
PREDICTION_TABLE = "segment_test_predictions"
PREDICTION_SCHEMA = (
    "model_name string, customer_id string, segment_label string, predicted_label string, "
    "accuracy double"
)


def store_segment_classifiers(
    workspace: Workspace, labeled: DataFrame, settings: Settings
) -> DataFrame:
    """Tune, refit, evaluate and save each classifier type, and write the test predictions.

    Each type is tracked as its own run. If one fails, the others finish before the error is raised.
    """
    spark = workspace.spark
    train_df, test_df = _split_examples(labeled)
    if train_df.isEmpty():
        log.warning(
            "There are no training customers, so no segment classifier is fitted."
        )
        return workspace.write(
            PREDICTION_TABLE, create_empty_df(spark, PREDICTION_SCHEMA)
        )

    folds, full_training_set = run_concurrently(
        spark,
        lambda: classifiers.prepare_folds(train_df),
        lambda: classifiers.prepare_training_data(train_df),
    )
    params = {"seed": settings.seed, "grids": json.dumps(settings.grids)}

    def train(name: str) -> tuple[classifiers.Trial, PipelineModel, DataFrame]:
        with RunStore(workspace).tracking(name, **params) as run:
            candidates = classifiers.list_candidates(settings.grids, [name])
            trials = classifiers.cross_validate(folds, candidates, settings.seed)
            (best_trial,) = classifiers.select_best_trials(trials)
            run.params.update(best_trial.candidate.params)
            run.points.append(MetricPoint("cv/accuracy", best_trial.mean_accuracy))
            model = full_training_set.fit(best_trial.candidate, settings.seed)
            (test_predictions, accuracy), run.artifacts["model"] = run_concurrently(
                spark,
                lambda: _test_predictions(name, model, test_df),
                lambda: save_fitted(workspace.models, f"segment_{name}", model),
            )
            log.info(
                "%s (%s) has a test accuracy of %s.",
                name,
                best_trial.candidate.setting,
                accuracy,
            )
            run.points.append(MetricPoint("accuracy", accuracy))
        return best_trial, model, test_predictions

    trials, models, predictions = zip(
        *map_concurrently(spark, train, classifiers.CLASSIFIERS)
    )
    best_tree_trial = classifiers.select_best_tree_trial(trials)
    saved_model_name = f"segment_{best_tree_trial.candidate.model_name}"
    labels, divisors = classifiers.get_labels_and_divisors(
        models[trials.index(best_tree_trial)]
    )
    stored_predictions, _ = run_concurrently(
        spark,
        lambda: workspace.write(PREDICTION_TABLE, union_all(predictions)),
        lambda: publish_trees(
            workspace.models, "segment", saved_model_name, labels, divisors
        ),
    )
    return stored_predictions


def train_segment_classifiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune and evaluate random forest, logistic regression and decision tree segment classifiers.

    Each type is refitted on the full training set with its best hyperparameters by three-fold
    cross-validation accuracy, saved under ``models`` and tracked as a run. The better of the two
    tree-based models is also published there for ``score_segments``. Returns the test predictions.
    """
    labeled = load_customers(spark, data_dir, settings)
    return store_segment_classifiers(Workspace(spark, out_dir), labeled, settings)


def cross_validate_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report per-fold results for every grid candidate and flag the best per classifier type."""
    train_df, _ = _split_examples(load_customers(spark, data_dir, settings))
    candidates = classifiers.list_candidates(settings.grids)
    folds = classifiers.prepare_folds(train_df)
    trials = classifiers.cross_validate(folds, candidates, settings.seed)
    best_trials = classifiers.select_best_trials(trials)
    rows = [
        (
            candidate.model_name,
            candidate.setting,
            fold_index,
            *counts,
            trial.mean_accuracy,
            trial in best_trials,
        )
        for candidate, trial in zip(candidates, trials)
        for fold_index, counts in enumerate(trial.folds)
    ]
    schema = (
        "model_name string, setting string, fold int, validation_rows bigint, correct_rows bigint, "
        "mean_accuracy double, is_best boolean"
    )
    return create_literal_df(spark, rows, schema)


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the train/test split and the training folds based only on customer ID."""
    customer_ids = load_clean(spark, data_dir).select("customer_id").distinct()
    split = F.when(is_test("customer_id"), "test").otherwise("train")
    return customer_ids.withColumns({"split": split, "fold": fold("customer_id")})


def index_segment_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Index labels by descending frequency and save the mapping as ``label_order``."""
    labeled = load_customers(spark, data_dir, settings).select(
        "customer_id", "segment_label"
    )
    # Safe to collect: the labeling rules produce at most five labels.
    counts = labeled.groupBy("segment_label").count().collect()
    sorted_counts = sorted(counts, key=lambda row: (-row["count"], row.segment_label))
    label_order = create_literal_df(
        spark,
        [(label, index, count) for index, (label, count) in enumerate(sorted_counts)],
        "segment_label string, label_index int, label_count bigint",
    )
    label_order = Workspace(spark, out_dir).models.write("label_order", label_order)
    return labeled.join(F.broadcast(label_order), "segment_label").select(
        "customer_id", *label_order.columns
    )


def score_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    as_of: date | None = None,
) -> DataFrame:
    """Score current customers with the latest saved segment model.

    Overwrites only the report date's partition of ``segment_scores``. Pass ``as_of`` to backfill
    a missed date.
    """
    predictions = _predict_with_latest_model(spark, data_dir, settings, as_of)
    scores = materialize(
        predictions.select(
            "customer_id", "as_of", "model_id", "predicted_label", "probability"
        )
    )
    Workspace(spark, out_dir).replace_partitions("segment_scores", scores, "as_of")
    return scores


def segment_model_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all saved segment models by accuracy on current customers."""
    forests = load_saved_forests(spark, data_dir, settings, "segment")
    customers = filter_complete_features(load_customers(spark, data_dir, settings))
    # Safe to collect: one row per saved model.
    count_rows = (
        predict_labels(customers, forests)
        .groupBy("model_id")
        .agg(F.struct(F.count("*"), F.count_if(is_correct())))
        .collect()
    )
    counts_by_model = {forest.model_id: (0, 0) for forest in forests} | dict(count_rows)
    ranked_models = sorted(
        counts_by_model.items(), key=lambda item: (-item[1][1], item[0])
    )
    rows = [
        (model_id, total, correct, correct / total if total else None, position)
        for position, (model_id, (total, correct)) in enumerate(ranked_models, start=1)
    ]
    schema = (
        "model_id bigint, customer_count bigint, correct_count bigint, accuracy double, "
        "position int"
    )
    return create_literal_df(spark, rows, schema)


def segment_confusion_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the confusion matrix for the latest saved segment model."""
    return compute_confusion_matrix(
        _predict_with_latest_model(spark, data_dir, settings)
    )


def cluster_classifier_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a classifier for the saved clusters on historical features and score current ones.

    The forest is saved as ``cluster_classifier`` and reloaded for scoring, as in a scheduled job.
    Writes ``cluster_predictions``, including the nearest-centroid cluster for comparison.
    """
    workspace = Workspace(spark, out_dir)
    latest_clusterings = load_saved_clusterings(
        spark, data_dir, settings, newest_only=True
    )
    customers = materialize(
        build_cutoff_features(load_clean(spark, data_dir), settings.churn_days)
    )
    historical_assignments = assign(customers, latest_clusterings).dropna(
        subset="cluster"
    )
    train_df = repartition_deterministically(
        historical_assignments.select("customer_id", *RFM, "cluster")
    )
    if train_df.isEmpty():
        log.warning("There are no older clustered customers to learn from.")
        schema = "customer_id string, predicted_cluster int, nearest_cluster int"
        return workspace.write("cluster_predictions", create_empty_df(spark, schema))

    forest = classifiers.fit_forest(
        train_df,
        RFM,
        "cluster",
        len(latest_clusterings[0].centers),
        CLUSTER_FOREST_DEPTH,
        settings.seed,
    )
    loaded_model = PipelineModel.load(
        save_fitted(workspace.models, "cluster_classifier", forest)
    )
    current_features = build_features_from_totals(
        customers.select("customer_id", "now.*"), settings.churn_days
    )
    current_assignments = assign(
        filter_complete_features(current_features), latest_clusterings
    )
    scores = loaded_model.transform(current_assignments).select(
        "customer_id",
        F.col("prediction").cast("int").alias("predicted_cluster"),
        F.col("cluster").alias("nearest_cluster"),
    )
    return workspace.write("cluster_predictions", scores)


def _split_examples(labeled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, dropping extra columns such as a stale feature vector."""
    examples = filter_complete_features(labeled).select(
        "customer_id", *RFM, "segment_label"
    )
    is_test_row = is_test("customer_id")
    return repartition_deterministically(
        examples.filter(~is_test_row)
    ), examples.filter(is_test_row)


def _test_predictions(
    name: str, model: PipelineModel, test_df: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return a model's rows for the prediction table and its test accuracy."""
    predictions = materialize(
        model.transform(test_df).select(
            F.lit(name).alias("model_name"),
            "customer_id",
            "segment_label",
            "predicted_label",
        )
    )
    accuracy = predictions.agg(F.avg(is_correct().cast("int"))).first()[0]
    return predictions.withColumn("accuracy", F.lit(accuracy).cast("double")), accuracy


def _predict_with_latest_model(
    spark: SparkSession, data_dir: str, settings: Settings, as_of: date | None = None
) -> DataFrame:
    forests = load_saved_forests(spark, data_dir, settings, "segment", newest_only=True)
    customers = filter_complete_features(
        load_customers(spark, data_dir, settings, as_of)
    )
    return predict_labels(customers, forests)
