"""Tests for segment and churn models: holdout metrics, reproducibility and persistence."""

import json
from datetime import date
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.awkward_data import make_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    make_sale,
    stored,
    write_tables,
)
from tillsight.functions.splits import is_test
from tillsight.operators import classifiers
from tillsight.operators.evaluation import compute_approximate_auc, compute_exact_auc
from tillsight.operators.forests import predict_churn
from tillsight.plans import churn, segment_models, tracking
from tillsight.plans.inputs import load_customers
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.saved_models import load_forests
from tillsight.sources.workspace import Workspace

FAST_SETTINGS = Settings(
    grids={"RandomForest": {"num_trees": [3]}, "LogisticRegression": {"maxIter": [5]}}
)


def brute_force_auc(predictions):
    scores = predictions.churn_probability.to_numpy()
    pairwise_diffs = (
        scores[predictions.is_churned == 1][:, None]
        - scores[predictions.is_churned == 0]
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_grid_params_are_passed_to_estimators(spark):
    grids = {
        "RandomForest": {
            "min_rows": [4.0],
            "num_trees": [7.0],
            "subsamplingRate": [0.5],
        },
        "LogisticRegression": {"regParam": [0.1]},
    }
    forest, regression, tree = (
        candidate.estimator(9) for candidate in classifiers.list_candidates(grids)
    )
    assert (forest.getMinInstancesPerNode(), forest.getNumTrees()) == (4, 7)
    assert (forest.getSubsamplingRate(), regression.getRegParam(), tree.getSeed()) == (
        0.5,
        0.1,
        9,
    )


@pytest.mark.parametrize(
    "grids",
    [
        {"Net": {}},
        {"DecisionTree": {"max_depth": []}},
        {"DecisionTree": {"trees": [1]}},
    ],
)
def test_invalid_grid_raises_value_error(spark, grids):
    with pytest.raises(ValueError):
        [candidate.estimator(1) for candidate in classifiers.list_candidates(grids)]


def test_tie_break_prefers_smaller_hyperparameter_values():
    shallow, deep = classifiers.list_candidates(
        {"RandomForest": {"max_depth": [10, 5]}}
    )[:2]
    trials = [
        classifiers.Trial(shallow, [(10, 3), (10, 2), (10, 1)]),
        classifiers.Trial(deep, [(10, 1), (10, 3), (0, 0)]),
    ]
    assert classifiers.select_best_trials(trials) == trials[:1]


def test_cross_validation_covers_every_param_combination_and_fold(spark, medium_dir):
    rows = segment_models.cross_validate_grid(spark, medium_dir).toPandas()
    scaled_features = run_reference_sql(medium_dir, "scale_rfm_features").to_pandas()
    fold_ids = scaled_features.merge(
        run_reference_sql(medium_dir, "split_customers").to_pandas()
    ).fold
    assert len(rows) == 27
    assert (rows.validation_rows == rows.fold.map(fold_ids.value_counts())).all()
    assert {"max_depth=10,num_trees=20", "regParam=0.01", "max_depth=3"} < set(
        rows.setting
    )
    fold_accuracies = (rows.correct_rows / rows.validation_rows).groupby(
        [rows.model_name, rows.setting]
    )
    assert np.allclose(rows.mean_accuracy, fold_accuracies.transform("mean"))
    for name, group in rows.groupby("model_name"):
        best = group[group.is_best]
        assert list(best.mean_accuracy) == [group.mean_accuracy.max()] * 3
        assert name == "LogisticRegression" or group.mean_accuracy.max() >= 0.95


def test_segment_classifiers_are_accurate_saved_and_tracked(spark, medium_dir, out_dir):
    result = segment_models.train_segment_classifiers(spark, medium_dir, out_dir)
    test_df = (
        load_customers(spark, medium_dir, DEFAULTS)
        .dropna()
        .filter(is_test("customer_id"))
    )
    for name, rows in result.toPandas().groupby("model_name"):
        accuracy = (rows.segment_label == rows.predicted_label).mean()
        majority_baseline = rows.segment_label.value_counts(normalize=True).max()
        assert np.allclose(rows.accuracy, accuracy)
        assert accuracy > (majority_baseline if name == "LogisticRegression" else 0.95)
        reloaded_predictions = PipelineModel.load(
            f"{out_dir}/models/segment_{name}"
        ).transform(test_df)
        columns = ["customer_id", "predicted_label"]
        assert_same_rows(
            reloaded_predictions.select(columns), rows[columns].to_numpy().tolist()
        )

    tracked_runs = tracking.build_run_table(spark, f"{out_dir}/run_store")
    assert_same_rows(
        tracked_runs.select(F.col("run_name").alias("model_name"), "accuracy"),
        result.select("model_name", "accuracy").distinct(),
    )
    grids = (
        stored(spark, f"{out_dir}/run_store", "run_params")
        .filter("param = 'grids'")
        .collect()
    )
    assert [json.loads(row.value) for row in grids] == [DEFAULTS.grids] * 3


def test_training_ignores_test_labels_stale_features_and_partitioning(spark, small_dir):
    labeled_df = load_customers(spark, small_dir, DEFAULTS)
    perturbed_df = labeled_df.repartition(3).withColumns(
        {
            "segment_label": F.when(is_test("customer_id"), "?").otherwise(
                F.col("segment_label")
            ),
            "features": F.lit("stale"),
        }
    )
    baseline_predictions, perturbed_predictions = (
        segment_models.store_segment_classifiers(
            Workspace(spark), df, FAST_SETTINGS
        ).drop("segment_label", "accuracy")
        for df in (labeled_df, perturbed_df)
    )
    assert_same_rows(baseline_predictions, perturbed_predictions)


def test_churn_model_learns_labeling_rule(spark, medium_dir, out_dir):
    result = churn.train_churn_model(spark, medium_dir, out_dir)
    rows = result.toPandas()
    holdout_sql = "SELECT customer_id FROM result WHERE split = 'test'"
    assert_same_rows(
        result[["customer_id"]],
        run_reference_sql(medium_dir, "split_customers", holdout_sql),
    )
    assert np.allclose(rows.auc, brute_force_auc(rows)) and rows.auc[0] >= 0.99
    assert (rows.predicted == (rows.churn_probability > 0.5)).all()
    assert (
        tracking.build_run_table(spark, f"{out_dir}/run_store").first().auc
        == rows.auc[0]
    )
    assert PipelineModel.load(f"{out_dir}/models/churn").stages[-1].getNumTrees == 20
    assert_same_rows(churn.train_churn_model(spark, medium_dir), result)


def test_forward_churn_auc_is_competitive_with_recency_baseline(spark, medium_dir):
    examples = run_reference_sql(medium_dir, "churn_training_set").to_pandas()
    rows = churn.train_forward_churn_model(spark, medium_dir).toPandas().merge(examples)
    assert np.allclose(rows.auc, brute_force_auc(rows))
    assert (
        rows.auc[0]
        >= brute_force_auc(rows.assign(churn_probability=rows.recency)) - 0.03
    )


@pytest.mark.parametrize(
    ("winner", "loser"),
    [("RandomForest", "DecisionTree"), ("DecisionTree", "RandomForest")],
)
def test_best_tree_model_is_published_for_scoring(
    spark, small_dir, out_dir, winner, loser
):
    grids = FAST_SETTINGS.grids | {loser: {"max_depth": [0]}}
    settings = Settings(grids=grids, model_dir=f"{out_dir}/models")
    segment_models.train_segment_classifiers(spark, small_dir, out_dir, settings)
    customers = load_customers(spark, small_dir, DEFAULTS).dropna()
    actual, expected = (
        df.filter(~is_test("customer_id")).select("customer_id", "predicted_label")
        for df in (
            segment_models.score_segments(spark, small_dir, settings=settings),
            PipelineModel.load(f"{out_dir}/models/segment_{winner}").transform(
                customers
            ),
        )
    )
    assert expected.select("predicted_label").distinct().count() > 2
    assert_same_rows(actual, expected)


def test_challenger_churn_model_is_compared_to_saved_models_and_published(
    spark, medium_dir, out_dir
):
    result = churn.challenge_churn_models(spark, medium_dir, out_dir)
    test_predictions = stored(spark, out_dir, "forward_churn_test_predictions")
    challenger_scores = test_predictions.toPandas()
    scores_sql = "FROM result WHERE period = 'earlier' AND class_name = '1'"
    saved_scores = (
        run_reference_sql(medium_dir, "class_probabilities", scores_sql)
        .to_pandas()
        .merge(challenger_scores)
    )
    expected = []
    challenger_auc = brute_force_auc(challenger_scores)
    for model_id, rows in saved_scores.groupby("model_id"):
        auc = brute_force_auc(rows.assign(churn_probability=rows.probability))
        num_churned = int(rows.is_churned.sum())
        expected.append(
            (
                model_id,
                num_churned,
                len(rows) - num_churned,
                auc,
                challenger_auc,
                challenger_auc - auc,
            )
        )
    assert_same_rows(result, expected)

    published_models = load_forests(spark, f"{out_dir}/models", "churn")
    rescored_df = predict_churn(
        test_predictions.withColumnRenamed("churn_probability", "before"),
        published_models,
    )
    rows = rescored_df.toPandas()
    assert len(rows) == len(challenger_scores) and np.allclose(
        rows.churn_probability, rows.before
    )


def test_cluster_classifier_agrees_with_nearest_center(spark, medium_dir):
    scores = segment_models.cluster_classifier_scoring(spark, medium_dir)
    nearest_cluster_sql = "SELECT customer_id, cluster AS nearest_cluster FROM result"
    expected = run_reference_sql(medium_dir, "assign_clusters", nearest_cluster_sql)
    assert_same_rows(scores.drop("predicted_cluster"), expected)
    assert (
        scores.filter("predicted_cluster = nearest_cluster").count()
        >= 0.95 * scores.count()
    )


def test_reloaded_cluster_classifier_matches_fitted_model(spark, small_dir, out_dir):
    with patch.object(
        segment_models, "save_fitted", wraps=segment_models.save_fitted
    ) as save_spy:
        scores = segment_models.cluster_classifier_scoring(spark, small_dir, out_dir)
    current_features = load_customers(spark, small_dir, DEFAULTS).dropna(
        subset="monetary"
    )
    fitted_model = save_spy.call_args.args[2]
    for model in (
        fitted_model,
        PipelineModel.load(f"{out_dir}/models/cluster_classifier"),
    ):
        predictions = model.transform(current_features).withColumn(
            "predicted_cluster", F.expr("int(prediction)")
        )
        assert_same_rows(
            scores.drop("nearest_cluster"),
            predictions["customer_id", "predicted_cluster"],
        )


def test_label_order_is_saved(spark, small_dir, out_dir):
    segment_models.index_segment_labels(spark, small_dir, out_dir)
    label_order_sql = "SELECT DISTINCT * EXCLUDE (customer_id) FROM result"
    saved_df = stored(spark, f"{out_dir}/models", "label_order")
    assert_same_rows(
        saved_df, run_reference_sql(small_dir, "index_segment_labels", label_order_sql)
    )


def test_models_handle_single_training_row_and_single_class(spark, tmp_path):
    # Customer 1 falls in the training split and customer 3 in the test split.
    data_dir = write_tables(tmp_path, transactions_raw=[make_sale("1"), make_sale("3")])
    (churn_prediction,) = churn.train_churn_model(spark, data_dir).collect()
    assert (churn_prediction.churn_probability, churn_prediction.auc) == (0.0, None)
    segment_predictions = segment_models.train_segment_classifiers(
        spark, data_dir, settings=FAST_SETTINGS
    )
    assert_same_rows(
        segment_predictions.select("predicted_label", "accuracy"),
        [("New Customer", 1.0)] * 3,
    )


@pytest.mark.parametrize("width", [1.0, 1e-6, 0.0])
def test_approximate_auc_is_accurate_regardless_of_score_spread(spark, width):
    predictions = spark.range(50_000).select(
        F.lit(1).alias("model_id"),
        (F.rand(1) < 0.1).cast("int").alias("is_churned"),
        ((F.rand(2) + F.col("is_churned") * 0.3) * width / 2).alias(
            "churn_probability"
        ),
    )
    exact = compute_exact_auc(predictions).first()
    estimate = compute_approximate_auc(predictions).first()
    assert estimate[:3] == exact[:3]
    assert estimate.auc == pytest.approx(exact.auc, abs=0.0012)


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir", "models_only_dir"])
def test_approximate_auc_of_saved_models_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = (
        run_reference_sql(data_dir, "churn_model_auc").sort_by("model_id").to_pylist()
    )
    estimates = [
        row.asDict()
        for row in sorted(churn.approx_churn_auc(spark, data_dir).collect())
    ]
    assert estimates == [pytest.approx(row, abs=0.0012) for row in exact]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (segment_models.score_segments, "segment_scores"),
        (churn.score_churn_risk, "churn_scores"),
    ],
)
def test_rescoring_overwrites_only_matching_as_of_date(
    spark, tmp_path, out_dir, job, table
):
    for customer_id, month in [("a", 3), ("b", 4), ("c", 4)]:
        sales = {
            "transactions_raw": [make_sale(customer_id, f"2024-0{month}-04 10:00:00")]
        }
        job(
            spark,
            write_tables(tmp_path / customer_id, **make_edge_case_tables() | sales),
            out_dir,
        )
    expected = [("a", date(2024, 4, 1)), ("c", date(2024, 5, 1))]
    assert_same_rows(
        stored(spark, out_dir, table).select("customer_id", "as_of"), expected
    )

    job(spark, str(tmp_path / "a"), out_dir, as_of=date(2024, 3, 15))
    scores = stored(spark, out_dir, table).select("customer_id", "as_of")
    assert_same_rows(scores, [*expected, ("a", date(2024, 3, 15))])


def test_scoring_traverses_very_deep_saved_tree_to_leaf(spark, tmp_path):
    depth = 3000
    internal_nodes = [
        (3, 0, node_id, 0, 1e9, node_id + 1, depth + 1, [1, 1])
        for node_id in range(depth)
    ]
    leaves = [
        (3, 0, depth + offset, -1, 0.0, -1, -1, [1, 3 - offset]) for offset in (0, 1)
    ]
    tables = make_edge_case_tables() | {
        "tree_nodes": internal_nodes + leaves,
        "transactions_raw": [make_sale()],
    }
    prediction = churn.score_churn_risk(spark, write_tables(tmp_path, **tables)).first()
    assert prediction.churn_probability == 0.25
