"""Migrate the file-based run store to tables and report on tracked runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import runs
from tillsight.operators.grids import grid_points, parse_grid_files
from tillsight.runtime import materialize, run_concurrently
from tillsight.sources import tracking_folder
from tillsight.sources.run_store import RunStore
from tillsight.sources.tables import read_table, read_tables
from tillsight.sources.workspace import Workspace

log = logging.getLogger(__name__)


def migrate_tracking_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the file-based run store into a single table of run facts.

    Only missing rows are added to the ``run_store`` tables, so the migration is idempotent.
    Malformed runs and unparseable metric lines are quarantined in ``tracking_rejects``.
    """
    workspace = Workspace(spark, out_dir)
    files = tracking_folder.read_tracking_files(spark, data_dir)
    parsed = materialize(tracking_folder.parse_tracking_files(files))
    if parsed.isEmpty():
        log.warning("There are no runs to migrate in %s.", data_dir)
        return tracking_folder.select_run_facts(parsed)

    facts = workspace.write("run_facts", tracking_folder.select_run_facts(parsed))

    def select_facts_by_kind(kind: str, *value_exprs: str) -> DataFrame:
        return facts.filter(F.col("kind") == kind).selectExpr(
            "run_id", f"name AS {kind}", *value_exprs
        )

    tables = {
        "experiments": tracking_folder.parse_experiments(files),
        "tracked_runs": tracking_folder.parse_runs(files),
        "run_metrics": select_facts_by_kind("metric", "value", "step", "logged_at"),
        "run_params": select_facts_by_kind("param", "text_value AS value"),
        "run_tags": select_facts_by_kind("tag", "text_value AS value"),
    }
    run_concurrently(
        spark,
        lambda: RunStore(workspace).add(tables),
        lambda: workspace.quarantine(
            "tracking_rejects", tracking_folder.select_rejected_entries(parsed)
        ),
    )
    return facts


def expand_param_grids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand stored grids into parameter combinations; invalid files go to ``grid_rejects``."""
    files = tracking_folder.select_grid_files(
        tracking_folder.read_tracking_files(spark, data_dir)
    )
    parsed = materialize(parse_grid_files(files))
    invalid_files = parsed.filter(F.isnotnull("problem")).select("file_path", "problem")
    Workspace(spark, out_dir).quarantine("grid_rejects", invalid_files)
    return grid_points(parsed)


def build_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's metric history, keeping the latest logged value per step."""
    return runs.build_metric_curves(read_table(spark, data_dir, "run_metrics"))


def build_run_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the active runs with their main metrics, parameters and tags.

    Also writes ``runs_wide``, which has a column for every metric, parameter and tag found.
    """
    tracked_runs, metrics, params, tags = read_tables(
        spark, data_dir, "tracked_runs", "run_metrics", "run_params", "run_tags"
    )
    latest_metrics = materialize(runs.get_latest_metrics(metrics))
    runs_wide = runs.pivot_run_fields(
        tracked_runs, runs.build_run_fields(latest_metrics, params, tags)
    )
    Workspace(spark, out_dir).write("runs_wide", runs_wide)
    return runs.build_run_overview(tracked_runs, latest_metrics, params, tags)


def list_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active experiments with their run counts and latest run."""
    return runs.build_experiment_overview(
        *read_tables(spark, data_dir, "experiments", "tracked_runs")
    )


def get_latest_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost and silhouette score by k for each experiment's latest clustering sweep."""
    return runs.get_latest_sweep_curves(
        *read_tables(spark, data_dir, "tracked_runs", "run_metrics")
    )


def elbow_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k for each sweep by the elbow method and flag whether the silhouette score agrees."""
    return runs.select_k_per_sweep(read_table(spark, data_dir, "run_metrics"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's runs by accuracy and by AUC, using model display names."""
    return runs.rank_models(
        *read_tables(spark, data_dir, "tracked_runs", "run_metrics")
    )


def compute_param_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which parameter values achieved the best accuracy for each model type."""
    tables = read_tables(spark, data_dir, "tracked_runs", "run_metrics", "run_params")
    return runs.summarize_accuracy_by_parameter(*tables)
