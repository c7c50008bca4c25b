"""Build one table per dashboard panel, containing its source rows and chart points."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import finite_or_null
from tillsight.operators import runs
from tillsight.operators.centroids import assign
from tillsight.operators.features import rfm_features
from tillsight.operators.published_forecasts import get_latest_forecasts
from tillsight.operators.segments import summarize_clusters
from tillsight.plans.batch import full_batch_run
from tillsight.plans.inputs import (
    CLEAN_TABLE,
    has_lines,
    load_clean,
    load_saved_clusterings,
)
from tillsight.plans.segments import SUMMARY_TABLE
from tillsight.runtime import map_concurrently, materialize, run_concurrently, union_all
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import run_store
from tillsight.sources.forecast_csv import read_forecast_csv
from tillsight.sources.tables import read_table_or_empty
from tillsight.sources.workspace import Workspace

log = logging.getLogger(__name__)

DEFAULT_SERIES = "all"
# Maps each batch segment panel to the summary column it displays.
SEGMENT_PANELS = {
    "segment_size": "customer_count",
    "segment_recency": "avg_recency",
    "segment_frequency": "avg_frequency",
    "segment_spend": "avg_monetary",
}


def refresh_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the segment, forecast, elbow and model panels, and return all their chart points.

    Panels are written to the ``dashboard`` directory. If an input is missing, only the panels that
    depend on it are empty.
    """

    def read_input(table: str) -> DataFrame:
        return read_table_or_empty(spark, data_dir, table)

    def summarize_segments() -> DataFrame:
        lines = (
            load_clean(spark, data_dir)
            if has_lines(spark, data_dir)
            else read_input(CLEAN_TABLE)
        )
        customers = rfm_features(lines, settings.churn_days)
        latest_models = load_saved_clusterings(
            spark, data_dir, settings, newest_only=True
        )
        return summarize_clusters(assign(customers, latest_models), settings.thresholds)

    tracked_runs = read_input("tracked_runs")
    metrics = read_input("run_metrics")
    segments, forecasts, curves, ranking = run_concurrently(
        spark,
        summarize_segments,
        lambda: get_latest_forecasts(read_input("forecast_files")),
        lambda: materialize(runs.get_latest_sweep_curves(tracked_runs, metrics)),
        lambda: materialize(runs.rank_models(tracked_runs, metrics)),
    )
    experiment_id = F.col("experiment_id")
    panels = {
        "segment_spend": _to_chart_points(
            segments, "cluster", "avg_monetary", series=F.lit(DEFAULT_SERIES)
        ),
        "forecast": _to_chart_points(
            forecasts, "ds", "yhat", series=F.col("stock_code")
        ),
        **_build_run_panels(curves, ranking, "run_id", series=experiment_id),
    }
    return _publish_panels(
        Workspace(spark, out_dir).child("dashboard"), panels, "series", "x", "y"
    )


def serve_batch_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the panels for a completed batch whose output directory is ``data_dir``.

    Reads only the batch's summary, forecast CSV and run store. If one is missing, only the panels
    that depend on it are empty. Writes the panels and a pivoted ``runs`` table to
    ``batch_dashboard``. Returns all chart points; segment points include their cluster's ``label``.
    """
    batch_workspace = Workspace(spark, data_dir)
    dashboard_workspace = Workspace(spark, out_dir).child("batch_dashboard")
    tracked_runs, metrics, params, tags = map_concurrently(
        spark,
        lambda table: read_table_or_empty(
            spark, batch_workspace.path(run_store.FOLDER), table
        ),
        ["tracked_runs", "run_metrics", "run_params", "run_tags"],
    )
    fields = runs.build_run_fields(runs.get_latest_metrics(metrics), params, tags)
    segments, curves, scores, _ = run_concurrently(
        spark,
        lambda: read_table_or_empty(spark, data_dir, SUMMARY_TABLE),
        lambda: materialize(runs.get_latest_sweep_curves(tracked_runs, metrics)),
        lambda: materialize(
            runs.get_model_scores(
                runs.get_latest_finished_runs(tracked_runs),
                metrics,
                runs.COMPARED_METRICS,
            )
        ),
        lambda: dashboard_workspace.write(
            "runs", runs.pivot_run_fields(tracked_runs, fields)
        ),
    )
    null_label = F.lit(None).cast("string")
    panels = {
        **{
            panel: _to_chart_points(
                segments, "cluster", column, label=F.col("segment_label")
            )
            for panel, column in SEGMENT_PANELS.items()
        },
        "forecast": _to_chart_points(
            read_forecast_csv(batch_workspace), "ds", "yhat", label=null_label
        ),
        **_build_run_panels(curves, scores, "model_label", label=null_label),
    }
    return _publish_panels(dashboard_workspace, panels, "x", "y", "label")


def batch_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full batch, publish the dashboard from its output and return the chart points."""
    batch_dir = Workspace(spark, out_dir).root
    full_batch_run(spark, data_dir, batch_dir, settings)
    return serve_batch_dashboard(spark, batch_dir, batch_dir)


def _build_run_panels(
    curves: DataFrame, scores: DataFrame, score_x_column: str, **extra_columns: Column
) -> dict[str, DataFrame]:
    return {
        name: _to_chart_points(curves, "k", name, **extra_columns)
        for name in ("wcss", "silhouette")
    } | {
        metric: _to_chart_points(
            scores.filter(F.col("metric") == metric),
            score_x_column,
            "score",
            **extra_columns
        )
        for metric in runs.COMPARED_METRICS
    }


def _to_chart_points(
    df: DataFrame, x: str, y: str, **extra_columns: Column
) -> DataFrame:
    axis_columns = {
        "x": F.col(x).cast("string"),
        "y": finite_or_null(F.col(y).cast("double")),
    }
    return df.withColumns(extra_columns | axis_columns).filter(F.isnotnull("y"))


def _publish_panels(
    workspace: Workspace, panels: Mapping[str, DataFrame], *columns: str
) -> DataFrame:
    def publish_panel(panel: str) -> DataFrame:
        panel_df = workspace.write(panel, panels[panel])
        if panel_df.isEmpty():
            log.warning("The panel %s has nothing to show.", panel)
        return panel_df.select(F.lit(panel).alias("panel"), *columns)

    return union_all(map_concurrently(workspace.spark, publish_panel, panels))
