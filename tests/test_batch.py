"""Tests for end-to-end batch runs, resuming after failure, and the CLI."""

import json
import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, run_reference_sql, to_sorted_rows, stored
from tillsight import cli
from tillsight.catalog import discover_jobs
from tillsight.plain_sql import list_sql_jobs
from tillsight.plans import batch
from tillsight.plans.dashboard import batch_dashboard_tables, serve_batch_dashboard
from tillsight.plans.stages import StageFailedError
from tillsight.plans.tracking import build_run_table
from tillsight.settings import Settings
from tillsight.sources.saved_models import load_forests

FAST_SETTINGS = Settings(
    k_values=(2, 4, 6),
    grids={"RandomForest": {"num_trees": [3]}, "LogisticRegression": {"maxIter": [5]}},
)
CUSTOMER_TOTALS_SQL = """
    SELECT
        customer_id,
        count(invoice_no) AS frequency,
        round(sum(quantity * unit_price::DECIMAL(24, 9)), 3)::DOUBLE AS monetary
    FROM result
    GROUP BY customer_id
"""
# These jobs list hyperparameters, stages or runs, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "cross_validate_grid": 27,
    "labeling_batch_run": 5,
    "training_batch_run": 2,
}


@pytest.fixture(scope="module")
def finished_batch(spark, awkward_dir, tmp_path_factory):
    """Run a full batch and return its output directory and dashboard data points."""
    output_dir = str(tmp_path_factory.mktemp("batch"))
    return (
        output_dir,
        batch_dashboard_tables(
            spark, awkward_dir, output_dir, FAST_SETTINGS
        ).toPandas(),
    )


@pytest.fixture
def batch_dir(finished_batch, out_dir):
    """Return a copy of the finished batch's output directory, excluding the dashboard."""
    shutil.copytree(
        finished_batch[0], out_dir, ignore=shutil.ignore_patterns("batch_dashboard")
    )
    return out_dir


def list_visible_files(directory):
    files = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    )
    return {path for path in files if not any(part[0] in "._" for part in path.parts)}


def test_full_batch_builds_all_outputs_and_rerun_overwrites_them(
    spark, awkward_dir, batch_dir
):
    def list_data_files():
        return {
            path
            for path in list_visible_files(batch_dir)
            if path.name.startswith(("part-", "run-"))
        }

    first_run_rows = to_sorted_rows(stored(spark, batch_dir, "customer_overview"))
    first_run_files = list_data_files()
    customers = batch.full_batch_run(spark, awkward_dir, batch_dir, FAST_SETTINGS)
    assert_same_rows(customers, first_run_rows)
    assert first_run_files & list_data_files() == set()

    totals = run_reference_sql(awkward_dir, "merge_new_exports", CUSTOMER_TOTALS_SQL)
    assert_same_rows(customers.select(totals.column_names), totals)
    assert customers.filter("(cluster IS NULL) != (monetary IS NULL)").isEmpty()
    summary = stored(spark, batch_dir, "segment_summary")
    assert_same_rows(
        customers.dropna().groupBy("cluster", "cluster_label").count(),
        to_sorted_rows(summary.select("cluster", "segment_label", "customer_count")),
    )
    assert {path.stem for path in Path(batch_dir, "models").iterdir()} >= {
        "cluster_models",
        "segment_RandomForest",
        "segment_LogisticRegression",
        "segment_DecisionTree",
        "churn",
        "revenue_forecast_models",
    }
    assert stored(spark, f"{batch_dir}/run_store", "tracked_runs").count() == 7


def test_first_stage_failure_leaves_no_stale_output(spark, awkward_dir, batch_dir):
    unrelated_files = {Path("notes.txt"), Path("models", "forward_churn")}
    for path in unrelated_files:
        Path(batch_dir, path).write_text("mine")
    with patch.object(batch, "store_landed_lines", side_effect=OSError), pytest.raises(
        StageFailedError
    ):
        batch.full_batch_run(spark, awkward_dir, batch_dir, FAST_SETTINGS)
    remaining_files = {
        path
        for path in list_visible_files(batch_dir)
        if path.parts[0] != "stage_log.parquet"
    }
    assert remaining_files == unrelated_files
    assert len(list(Path(batch_dir).glob("_retired/*/models/churn"))) == 1


def test_batch_on_empty_input_leaves_no_stale_models(spark, empty_dir, batch_dir):
    batch.full_batch_run(spark, empty_dir, batch_dir, FAST_SETTINGS)
    models = {
        path.parts[1]
        for path in list_visible_files(batch_dir)
        if path.parts[0] == "models"
    }
    assert models == {"revenue_forecast_models.parquet"}
    assert load_forests(spark, f"{batch_dir}/models", "segment") == []


def test_dashboard_matches_batch_output(spark, finished_batch):
    output_dir, points = finished_batch
    panels = {name: rows.set_index("x") for name, rows in points.groupby("panel")}
    customers = stored(spark, output_dir, "customer_overview").dropna().toPandas()
    sizes = panels["segment_size"]
    spend = panels["segment_spend"]
    assert len(panels) == 9 and not points.duplicated(["panel", "x"]).any()
    assert sizes.y.sum() == len(customers)
    assert (sizes.y * spend.y).sum() == pytest.approx(customers.monetary.sum())
    assert dict(sizes.label) == dict(
        zip(customers.cluster.map(str), customers.cluster_label)
    )
    assert (points.label.notna() == points.panel.str.startswith("segment_")).all()
    assert set(panels["wcss"].index) == {"2", "4", "6"}
    classifiers = {"Random Forest", "Logistic Regression", "Decision Tree"}
    assert set(panels["accuracy"].index) == classifiers
    assert set(panels["auc"].index) == {"Churn_Prediction"}
    forecast = stored(spark, output_dir, "revenue_forecast").collect()
    assert dict(panels["forecast"].y) == {str(row.ds): row.yhat for row in forecast}
    assert stored(spark, f"{output_dir}/batch_dashboard", "runs").count() == 7


def test_missing_batch_output_empties_only_its_panels(
    spark, finished_batch, tmp_path, caplog
):
    output_dir, points = finished_batch
    assert serve_batch_dashboard(spark, str(tmp_path)).isEmpty()
    assert "There is no revenue_forecast_csv" in caplog.text
    shutil.copytree(
        f"{output_dir}/segment_summary.parquet", tmp_path / "segment_summary.parquet"
    )
    segment_points = points[points.panel.str.startswith("segment_")].itertuples(
        index=False, name=None
    )
    assert_same_rows(serve_batch_dashboard(spark, str(tmp_path)), list(segment_points))


def test_failed_training_run_remains_tracked_after_retry(spark, small_dir, out_dir):
    invalid_settings = replace(
        FAST_SETTINGS, grids=FAST_SETTINGS.grids | {"DecisionTree": {"max_depth": [-1]}}
    )
    with pytest.raises(StageFailedError, match="classifiers"):
        batch.training_batch_run(spark, small_dir, out_dir, invalid_settings)
    initial_runs = build_run_table(spark, f"{out_dir}/run_store").collect()
    assert [run.run_name for run in initial_runs if run.status != "FINISHED"] == [
        "DecisionTree"
    ]

    training_runs = batch.training_batch_run(
        spark, small_dir, out_dir, FAST_SETTINGS, resume=True
    )
    scored_runs = [
        (1, "Customer_Clustering_Final"),
        (2, "DecisionTree"),
        (2, "Churn_Prediction"),
    ]
    scored_runs += [
        (attempt, name)
        for attempt in (1, 2)
        for name in ("RandomForest", "LogisticRegression")
    ]
    assert_same_rows(
        training_runs.withColumn("score", F.isnotnull("score")),
        [
            *((*run, "FINISHED", True, True, True) for run in scored_runs),
            (1, "Customer_Clustering", "FINISHED", True, False, False),
            (1, "DecisionTree", "FAILED", True, False, False),
            (2, "Revenue_Forecast", "FINISHED", True, True, False),
        ],
    )
    runs_after_retry = build_run_table(spark, f"{out_dir}/run_store").collect()
    assert all(run in runs_after_retry for run in initial_runs)


def test_batch_stops_on_failure_and_resumes_from_failed_stage(
    spark, small_dir, out_dir
):
    def write_invalid_output_and_fail(workspace, clean_df):
        workspace.write("weekly_revenue", spark.range(1))
        raise OSError("disk full")

    with patch.object(batch, "store_weekly_revenue", write_invalid_output_and_fail):
        with pytest.raises(StageFailedError, match="weekly"):
            batch.labeling_batch_run(spark, small_dir, out_dir)
    assert not Path(out_dir, "labeled_customers.parquet").exists()
    clean_files = set(stored(spark, out_dir, "clean_transactions").inputFiles())

    stages = batch.labeling_batch_run(spark, small_dir, out_dir, resume=True)
    assert set(stored(spark, out_dir, "clean_transactions").inputFiles()) == clean_files
    job_by_table = {
        "clean_transactions": "clean_transactions",
        "rfm_features": "customer_features",
        "weekly_revenue": "weekly_revenue",
        "labeled_customers": "label_customers",
        "segment_summary": "segment_summary",
    }
    stages = stages.orderBy("position").collect()
    assert [stage.finished_in_attempt for stage in stages] == [1, 1, 2, 2, 2]
    for stage, (table, job) in zip(stages, job_by_table.items()):
        expected = run_reference_sql(small_dir, job)
        assert stage.row_count == expected.num_rows
        assert_same_rows(stored(spark, out_dir, table), expected)


@pytest.mark.parametrize("name", sorted(discover_jobs().keys() - list_sql_jobs()))
def test_model_jobs_handle_empty_input(spark, empty_dir, name):
    assert discover_jobs()[name](
        spark, empty_dir
    ).count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_cli_runs_job_with_settings_file(spark, small_dir, tmp_path, out_dir, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"churn_days": 10_000}))
    options = [
        "--out-dir",
        out_dir,
        "--settings",
        str(settings_path),
        "--save",
        f"{tmp_path}/result",
    ]
    with patch.object(cli, "build_session", return_value=spark):
        cli.main(["customer_features", small_dir, *options])
    assert "last_purchase" in capsys.readouterr().out
    assert stored(spark, out_dir, "churn_features").agg(
        F.max("is_churned")
    ).first() == (0,)
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(saved_df, stored(spark, out_dir, "rfm_features"))


def test_cli_help_and_readme_list_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    for text in (cli.build_parser().format_help(), readme):
        assert [name for name in discover_jobs() if name not in text] == []
