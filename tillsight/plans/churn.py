"""Train, apply and evaluate churn models."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.splits import is_test
from tillsight.operators.classifiers import fit_forest
from tillsight.operators.evaluation import (
    compute_approximate_auc,
    compute_exact_auc,
    compute_gain_curve,
)
from tillsight.operators.features import (
    RFM,
    build_churn_examples,
    build_cutoff_features,
    filter_complete_features,
)
from tillsight.operators.forests import CHURN_CLASSES, Forest, predict_churn
from tillsight.operators.ranking import with_rank
from tillsight.operators.training_data import repartition_deterministically
from tillsight.plans.customers import CHURN_COLUMNS, CHURN_TABLE
from tillsight.plans.inputs import load_clean, load_customers, load_saved_forests
from tillsight.runtime import materialize, run_concurrently, create_literal_df
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.run_store import MetricPoint, RunStore
from tillsight.sources.saved_models import publish_trees, save_fitted
from tillsight.sources.workspace import Workspace

log = logging.getLogger(__name__)

FOREST_DEPTH = 5


class ChurnModelSpec(NamedTuple):
    """Configuration for a churn model variant.

    Attributes:
        name: Name under which the model is saved.
        run_name: Name of its tracked runs.
        features: Input feature columns.
        published: Whether the model is published for the scoring jobs.
    """

    name: str
    run_name: str
    features: Sequence[str]
    published: bool


LAST_PURCHASE_SPEC = ChurnModelSpec(
    "churn", "Churn_Prediction", ["last_purchase_day"], published=False
)
FORWARD_CHURN_SPEC = ChurnModelSpec(
    "forward_churn", "Forward_Churn_Prediction", RFM, published=True
)


def store_churn_model(workspace: Workspace, settings: Settings) -> DataFrame:
    """Train and evaluate the last-purchase model on the churn table, save it and log the run."""
    examples = workspace.read(CHURN_TABLE).withColumn(
        "last_purchase_day", F.unix_date("last_purchase")
    )
    predicted = (F.col("churn_probability") > 0.5).cast("int").alias("predicted")
    return _train_and_test(workspace, examples, LAST_PURCHASE_SPEC, settings).select(
        *CHURN_COLUMNS, "churn_probability", predicted, "auc"
    )


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model of the current churn flag on the last purchase date, and score the test set.

    The flag is derived from that date, so the near-perfect AUC only reflects target leakage. To
    predict future churn, use ``train_forward_churn_model``.
    """
    workspace = Workspace(spark, out_dir)
    workspace.write(
        CHURN_TABLE, load_customers(spark, data_dir, settings).select(*CHURN_COLUMNS)
    )
    return store_churn_model(workspace, settings)


def churn_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ``churn_examples`` with pre-cutoff features and post-cutoff churn labels."""
    examples = _load_examples(spark, data_dir, settings)
    return Workspace(spark, out_dir).write("churn_examples", examples)


def train_forward_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model to predict future churn from pre-cutoff RFM features, and score the test set.

    The model is saved under ``models`` and published there for ``score_churn_risk``.
    """
    examples = materialize(
        filter_complete_features(_load_examples(spark, data_dir, settings))
    )
    test_predictions = _train_and_test(
        Workspace(spark, out_dir), examples, FORWARD_CHURN_SPEC, settings
    )
    return test_predictions.select(
        "customer_id", "is_churned", "churn_probability", "auc"
    )


def challenge_churn_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain the churn model and compare its AUC with that of every saved model.

    All models are evaluated on the same test set. ``gain`` is the AUC improvement from retraining.
    """
    examples = materialize(
        filter_complete_features(_load_examples(spark, data_dir, settings))
    )
    forests = load_saved_forests(spark, data_dir, settings, "churn")
    retrained_predictions, saved_aucs = run_concurrently(
        spark,
        lambda: _train_and_test(
            Workspace(spark, out_dir), examples, FORWARD_CHURN_SPEC, settings
        ),
        lambda: compute_exact_auc(
            predict_churn(examples.filter(is_test("customer_id")), forests)
        ),
    )
    return (
        _fill_missing_models(saved_aucs, forests)
        .withColumn(
            "retrained_auc", retrained_predictions.select(F.max("auc")).scalar()
        )
        .withColumn("gain", F.col("retrained_auc") - F.col("auc"))
    )


def score_churn_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    as_of: date | None = None,
) -> DataFrame:
    """Score current customers with the latest saved churn model and rank them by descending risk.

    Overwrites only the report date's partition of ``churn_scores``. Pass ``as_of`` to backfill a
    missed date.
    """
    forests = load_saved_forests(spark, data_dir, settings, "churn", newest_only=True)
    customers = filter_complete_features(
        load_customers(spark, data_dir, settings, as_of)
    )
    predictions = predict_churn(customers, forests)
    scores = materialize(
        predictions.select("customer_id", "as_of", "model_id", "churn_probability")
    )
    risk_order = [F.desc("churn_probability"), F.asc("customer_id")]
    ranked = materialize(with_rank(scores, "risk_rank", ["model_id"], risk_order))
    Workspace(spark, out_dir).replace_partitions("churn_scores", ranked, "as_of")
    return ranked


def churn_model_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each saved churn model's exact AUC against observed churn."""
    forests, predictions = _backtest(spark, data_dir, settings)
    return _fill_missing_models(compute_exact_auc(predictions), forests)


def approx_churn_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each saved churn model's AUC to within 0.0012, without sorting the scores."""
    forests, predictions = _backtest(spark, data_dir, settings)
    return _fill_missing_models(compute_approximate_auc(predictions), forests)


def churn_gain_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's gain curve: customers targeted and churners reached by risk threshold."""
    _, predictions = _backtest(spark, data_dir, settings)
    return compute_gain_curve(predictions)


def _load_examples(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return build_churn_examples(
        build_cutoff_features(load_clean(spark, data_dir), settings.churn_days)
    )


def _backtest(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[list[Forest], DataFrame]:
    """Return all saved churn models and their predictions for the labeled examples."""
    forests = load_saved_forests(spark, data_dir, settings, "churn")
    examples = filter_complete_features(_load_examples(spark, data_dir, settings))
    return forests, predict_churn(examples, forests)


def _fill_missing_models(aucs: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    model_ids = create_literal_df(
        aucs.sparkSession, [(forest.model_id,) for forest in forests], "model_id bigint"
    )
    return model_ids.join(aucs, "model_id", "left").fillna(
        0, ["positives", "negatives"]
    )


def _train_and_test(
    workspace: Workspace, examples: DataFrame, kind: ChurnModelSpec, settings: Settings
) -> DataFrame:
    """Train, save and track a model; return the test set with ``churn_probability`` and ``auc``."""
    is_holdout = is_test("customer_id")
    train_df = repartition_deterministically(examples.filter(~is_holdout))
    if train_df.isEmpty():
        log.warning("There are no training customers, so no churn model is fitted.")
        null_double = F.lit(None).cast("double")
        return train_df.withColumns(
            {"churn_probability": null_double, "auc": null_double}
        )

    params = {"churn_days": settings.churn_days, "seed": settings.seed}
    with RunStore(workspace).tracking(kind.run_name, **params) as run:
        model = fit_forest(
            train_df, kind.features, "is_churned", 2, FOREST_DEPTH, settings.seed
        )
        probability = vector_to_array(F.col("probability"))[1].alias(
            "churn_probability"
        )
        test_predictions = workspace.write(
            f"{kind.name}_test_predictions",
            model.transform(examples.filter(is_holdout)).select(
                *examples.columns, probability
            ),
        )
        run.artifacts["model"], auc_row = run_concurrently(
            workspace.spark,
            lambda: _save_model(workspace.models, kind, model),
            lambda: compute_exact_auc(
                test_predictions.withColumn("model_id", F.lit(0))
            ).first(),
        )
        auc = auc_row.auc if auc_row else None
        log.info("%s has a test AUC of %s.", kind.run_name, auc)
        run.points.append(MetricPoint("auc", auc))
    return test_predictions.withColumn("auc", F.lit(auc).cast("double"))


def _save_model(
    model_workspace: Workspace, kind: ChurnModelSpec, model: PipelineModel
) -> str:
    path = save_fitted(model_workspace, kind.name, model)
    if kind.published:
        publish_trees(model_workspace, "churn", kind.name, CHURN_CLASSES)
    return path
