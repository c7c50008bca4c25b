"""End-to-end batch pipelines whose stages exchange data through persisted tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.labels import segment_label
from tillsight.operators.centroids import assign
from tillsight.operators.classifiers import CLASSIFIERS
from tillsight.operators.features import RFM
from tillsight.operators.runs import summarize_run_outcomes
from tillsight.plans.churn import store_churn_model
from tillsight.plans.clustering import CLUSTER_TABLE, store_clusters
from tillsight.plans.customers import CHURN_TABLE, RFM_TABLE, store_features
from tillsight.plans.forecasts import store_revenue_forecast
from tillsight.plans.ingestion import (
    BAD_DATE_TABLE,
    LANDED_TABLE,
    REJECT_TABLE,
    store_clean_lines,
    store_landed_lines,
)
from tillsight.plans.inputs import CLEAN_TABLE, load_raw, load_saved_clusterings
from tillsight.plans.sales import WEEKLY_TABLE, store_weekly_revenue
from tillsight.plans.segment_models import PREDICTION_TABLE, store_segment_classifiers
from tillsight.plans.segments import (
    LABEL_TABLE,
    SUMMARY_TABLE,
    store_labels,
    store_summary,
)
from tillsight.plans.stages import Stage, attempt_number_at, run_stages
from tillsight.runtime import read_in_small_splits
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import forecast_csv, run_store
from tillsight.sources.saved_models import published_folders
from tillsight.sources.workspace import Workspace

CUSTOMER_TABLE = "customer_overview"

Step = Callable[[Workspace, DataFrame, Settings], DataFrame]


def full_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Run the full pipeline from raw lines and exports to clusters, classifiers and the forecast.

    Tables, models and run records from an earlier batch in ``out_dir`` are first archived to
    ``_retired``; other files are left in place. The batch stops at the first failed stage, and
    ``resume`` restarts from that stage. Returns ``customer_overview``.
    """
    workspace = Workspace(spark, out_dir)

    def load_raw_and_landed_lines() -> DataFrame:
        landed = read_in_small_splits(
            spark, lambda session: Workspace(session, workspace.root).read(LANDED_TABLE)
        )
        return load_raw(spark, data_dir).unionByName(landed, allowMissingColumns=True)

    landing_stage = Stage(
        "land",
        lambda: store_landed_lines(workspace, data_dir),
        [LANDED_TABLE, REJECT_TABLE],
    )
    if not resume:
        workspace.retire([run_store.FOLDER])
    run_stages(
        workspace,
        [
            landing_stage,
            *_build_stages(workspace, load_raw_and_landed_lines, settings).values(),
        ],
        resume,
    )
    return workspace.read(CUSTOMER_TABLE)


def training_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Retrain all models on the raw lines only, and return every tracked run with its outcome.

    The run store is append-only, so a failed run is still listed after it is retried with
    ``resume``. Runs that predate the batch's first attempt are listed as attempt 0.
    """
    workspace = Workspace(spark, out_dir)
    stages = _build_stages(workspace, lambda: load_raw(spark, data_dir), settings)
    run_stages(workspace, list(stages.values()), resume)
    tables = map(
        run_store.RunStore(workspace).read, ["tracked_runs", "run_metrics", "run_tags"]
    )
    attempt = attempt_number_at(workspace, F.col("start_time")).alias("attempt")
    return summarize_run_outcomes(*tables).select(
        attempt, "run_name", "status", "has_ended", "has_model", "score"
    )


def build_labeling_stages(
    workspace: Workspace, data_dir: str, settings: Settings
) -> list[Stage]:
    """Build the stages from raw lines to labels and summary, using the latest saved clustering."""
    spark = workspace.spark

    def label_customers() -> DataFrame:
        clusterings = load_saved_clusterings(
            spark, data_dir, settings, newest_only=True
        )
        return store_labels(
            workspace, assign(workspace.read(RFM_TABLE), clusterings), settings
        )

    stages = _build_stages(workspace, lambda: load_raw(spark, data_dir), settings)
    stages["labels"] = stages["labels"]._replace(run=label_customers)
    return [
        stages[name] for name in ("clean", "features", "weekly", "labels", "summary")
    ]


def labeling_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Refresh features, weekly revenue and labels without retraining, and return the stage results.

    With ``resume``, an interrupted batch in ``out_dir`` continues: completed stages are skipped,
    and any partial output from the interrupted stage is replaced.
    """
    workspace = Workspace(spark, out_dir)
    return run_stages(
        workspace, build_labeling_stages(workspace, data_dir, settings), resume
    )


def _build_stages(
    workspace: Workspace, load_lines: Callable[[], DataFrame], settings: Settings
) -> dict[str, Stage]:
    """Build the stages from raw lines to all trained models, keyed by name in execution order."""

    def bind_step(step: Step, input_table: str) -> Callable[[], DataFrame]:
        return lambda: step(workspace, workspace.read(input_table), settings)

    stages = [
        Stage(
            "clean",
            lambda: store_clean_lines(workspace, load_lines()),
            [CLEAN_TABLE, BAD_DATE_TABLE],
        ),
        Stage(
            "features", bind_step(store_features, CLEAN_TABLE), [RFM_TABLE, CHURN_TABLE]
        ),
        Stage(
            "weekly",
            lambda: store_weekly_revenue(workspace, workspace.read(CLEAN_TABLE)),
            [WEEKLY_TABLE],
        ),
        Stage(
            "clusters",
            bind_step(store_clusters, RFM_TABLE),
            [CLUSTER_TABLE, "elbow_curve", "models/cluster_models"],
        ),
        Stage("labels", bind_step(store_labels, CLUSTER_TABLE), [LABEL_TABLE]),
        Stage("summary", bind_step(store_summary, LABEL_TABLE), [SUMMARY_TABLE]),
        Stage("overview", bind_step(_store_overview, CLUSTER_TABLE), [CUSTOMER_TABLE]),
        Stage(
            "classifiers",
            bind_step(store_segment_classifiers, LABEL_TABLE),
            [PREDICTION_TABLE],
            [
                *(f"models/segment_{name}" for name in CLASSIFIERS),
                *(f"models/{folder}" for folder in published_folders("segment")),
            ],
        ),
        Stage(
            "churn",
            lambda: store_churn_model(workspace, settings),
            ["churn_test_predictions"],
            ["models/churn"],
        ),
        Stage(
            "forecast",
            lambda: store_revenue_forecast(workspace, settings),
            [
                "revenue_forecast",
                "revenue_series_too_short",
                "models/revenue_forecast_models",
            ],
            [forecast_csv.FOLDER],
        ),
    ]
    return {stage.name: stage for stage in stages}


def _store_overview(
    workspace: Workspace, clustered: DataFrame, settings: Settings
) -> DataFrame:
    # Small enough to broadcast: one row per cluster of the selected model.
    cluster_labels = workspace.read(SUMMARY_TABLE).select(
        "cluster", F.col("segment_label").alias("cluster_label")
    )
    overview = clustered.join(F.broadcast(cluster_labels), "cluster", "left").select(
        "customer_id",
        "as_of",
        *RFM,
        "is_churned",
        segment_label(settings.thresholds).alias("segment_label"),
        "cluster",
        "cluster_label",
    )
    return workspace.write(CUSTOMER_TABLE, overview)
