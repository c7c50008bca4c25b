"""Score all customers on a schedule with the saved models and report cluster or label changes."""

import hashlib
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.centroids import Clustering, assign
from tillsight.operators.features import RFM, rfm_features, filter_complete_features
from tillsight.operators.forests import Forest, predict_churn, predict_labels
from tillsight.plans.incremental import MergedLines
from tillsight.plans.inputs import load_saved_clusterings, load_saved_forests
from tillsight.runtime import (
    create_empty_df,
    literal_rows,
    run_concurrently,
    create_literal_df,
    union_all,
)
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.batch_tables import BatchTable
from tillsight.sources.workspace import Workspace

PREDICTION_COLUMNS = ("cluster", "predicted_label", "churn_probability")
PREDICTION_SCHEMA = "cluster int, predicted_label string, churn_probability double"
# Assessment lineage: the last merge batch included and the ids of the models applied.
LINEAGE_SCHEMA = (
    "last_merge bigint, cluster_model bigint, segment_model bigint, churn_model bigint"
)
ASSESSMENT_SCHEMA = (
    "customer_id string, as_of date, recency int, frequency bigint, monetary double, "
    f"{PREDICTION_SCHEMA}, {LINEAGE_SCHEMA}"
)


def scheduled_scoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge new exports, score all customers with the latest saved models, and report changes.

    Each assessment is stored in ``assessments`` with its model ids; the first is a baseline of the
    lines that predate any export. Returns the latest assessment joined to the previous one, with
    each customer marked ``new``, ``moved`` (cluster or label changed) or ``same``. A run without
    new files or models returns the same result as the last run.
    """
    workspace = Workspace(spark, out_dir)
    merged = MergedLines(workspace)
    assessments = BatchTable(workspace, "assessments", ASSESSMENT_SCHEMA)
    # Lineage is written last as the commit marker; an assessment without it is recomputed.
    lineage_table = BatchTable(
        workspace, "assessment_bases", f"{LINEAGE_SCHEMA}, models_digest string"
    )
    _, *models = run_concurrently(
        spark,
        lambda: merged.merge(data_dir),
        lambda: load_saved_clusterings(spark, data_dir, settings, newest_only=True),
        lambda: load_saved_forests(
            spark, data_dir, settings, "segment", newest_only=True
        ),
        lambda: load_saved_forests(
            spark, data_dir, settings, "churn", newest_only=True
        ),
    )
    # A retrained model may be published under its predecessor's id, so also hash its content.
    digest = hashlib.sha256(
        json.dumps(models, default=np.ndarray.tolist).encode()
    ).hexdigest()
    model_versions = (
        *(loaded[0].model_id if loaded else None for loaded in models),
        digest,
    )

    def write_assessment(last_merge: int) -> None:
        batch_id = lineage_table.next_batch()
        lineage = (last_merge, *model_versions)
        customers = rfm_features(
            merged.lines.read(before=last_merge + 1), settings.churn_days
        )
        lineage_columns = F.inline(literal_rows([lineage], lineage_table.schema))
        assessments.write(
            batch_id, _with_predictions(customers, *models).select("*", lineage_columns)
        )
        lineage_table.write(
            batch_id, create_literal_df(spark, [lineage], lineage_table.schema)
        )

    if lineage_table.next_batch() == 0:
        write_assessment(last_merge=0)
    last_batch = lineage_table.next_batch() - 1
    last_merge = merged.last_batch()
    if last_batch == 0 or lineage_table.read_batches([last_batch]).drop(
        "batch"
    ).first() != (last_merge, *model_versions):
        write_assessment(last_merge)
        last_batch += 1
    return _compare_with_previous(
        assessments.read_batches([last_batch]),
        assessments.read_batches([last_batch - 1]),
    )


def _with_predictions(
    customers: DataFrame,
    clusterings: list[Clustering],
    segment: list[Forest],
    churn: list[Forest],
) -> DataFrame:
    """Add ``PREDICTION_COLUMNS``; each is null if its model is missing or ``monetary`` is null."""
    scored = assign(filter_complete_features(customers), clusterings).select(
        *customers.columns, "cluster"
    )
    for forests, predict in ((segment, predict_labels), (churn, predict_churn)):
        if forests:
            scored = predict(scored, forests).drop("model_id")
    empty_predictions = create_empty_df(customers.sparkSession, PREDICTION_SCHEMA)
    return union_all(
        [scored, customers.filter(F.isnull("monetary")), empty_predictions]
    )


def _compare_with_previous(current: DataFrame, previous: DataFrame) -> DataFrame:
    classes = F.struct("cluster", "predicted_label")
    change = (
        F.when(F.isnull("previous"), "new")
        .when(classes == F.col("previous"), "same")
        .otherwise("moved")
    )
    previous_classes = previous.select("customer_id", classes.alias("previous"))
    return current.join(previous_classes, "customer_id", "left").select(
        "customer_id",
        "as_of",
        *RFM,
        *PREDICTION_COLUMNS,
        F.col("previous.cluster").alias("previous_cluster"),
        F.col("previous.predicted_label").alias("previous_label"),
        change.alias("change"),
    )
