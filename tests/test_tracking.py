"""Tests for run store migration, parameter grid expansion, the wide run table and the dashboard."""

import itertools
import json
import shutil
from contextlib import suppress

from pyspark.sql import functions as F

from tests.awkward_data import make_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    run_sql,
    stored,
    write_tables,
)
from tillsight.plans import tracking
from tillsight.plans.dashboard import refresh_dashboard_tables
from tillsight.sources.run_store import Run, RunStore, now
from tillsight.sources.tables import read_tables
from tillsight.sources.tracking_folder import read_tracking_files
from tillsight.sources.workspace import Workspace

RUN_TABLES = ("tracked_runs", "run_metrics", "run_params", "run_tags")


def expand_reference_grid(path, config_json):
    for model, grid in json.loads(config_json).items():
        param_names = sorted(grid)
        points = sorted(
            set(itertools.product(*(map(float, grid[name]) for name in param_names)))
        )
        yield from (
            (path, model, n, param_names, point)
            for n, point in enumerate(points, start=1)
        )


def test_migration_is_idempotent(spark, awkward_dir, out_dir):
    for _ in range(2):
        tracking.migrate_tracking_store(spark, awkward_dir, out_dir)
        tables = read_tables(spark, f"{out_dir}/run_store", *RUN_TABLES)
        assert [table.count() for table in tables] == [5, 4, 2, 1]
    reject_counts_df = (
        stored(spark, out_dir, "tracking_rejects").groupBy("reason").count()
    )
    assert_same_rows(reject_counts_df, [("broken_run", 3), ("bad_metric_line", 9)])


def test_migration_from_directory_matches_migration_from_table(
    spark, awkward_dir, tmp_path
):
    data_dir = tmp_path / "with space"
    for path, content in make_edge_case_tables()["tracking_files"]:
        file = data_dir / "tracking_files" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content)
    migrated_df = tracking.migrate_tracking_store(spark, str(data_dir))
    assert_same_rows(
        migrated_df, run_reference_sql(awkward_dir, "migrate_tracking_store")
    )
    assert not migrated_df.filter("kind = 'param' AND text_value = ''").isEmpty()


def test_directory_reader_skips_artifacts_other_than_param_grids(spark, tmp_path):
    artifacts_dir = tmp_path / "tracking_files" / "0" / "run" / "artifacts"
    artifacts_dir.mkdir(parents=True)
    for name in ("config.json", "config.json.old", "model.bin"):
        (artifacts_dir / name).write_text("{}")
    (artifacts_dir / "empty.bin").touch()
    files_df = read_tracking_files(spark, str(tmp_path))
    assert_same_rows(files_df.select("rest"), [("artifacts/config.json",)])


def test_migrated_and_recorded_runs_are_listed_by_experiment(spark, tmp_path, out_dir):
    finished_run_yaml = "name: of a run\nstatus: 3\nlifecycle_stage: active\n"
    files = [
        ("7/meta.yaml", "name: 'Spring: trial'\r\nlifecycle_stage: active\n"),
        ("8/meta.yaml", "lifecycle_stage: deleted\nname: Old\n"),
        *(
            (f"{experiment_id}/run{experiment_id}/meta.yaml", finished_run_yaml)
            for experiment_id in (7, 8, 9)
        ),
        ("meta.yaml", "name: stray"),
    ]
    tracking.migrate_tracking_store(
        spark, write_tables(tmp_path, tracking_files=files), out_dir
    )
    for run_id in ("earlier", "later"):
        RunStore(Workspace(spark, out_dir)).record(Run("Trial", now(), run_id=run_id))
    assert_same_rows(
        tracking.list_experiments(spark, f"{out_dir}/run_store"),
        [
            ("0", "Default", 2, 2, "later"),
            ("7", "Spring: trial", 1, 1, "run7"),
            ("9", "9", 1, 1, "run9"),
        ],
    )


def test_missing_store_is_skipped_with_a_warning(spark, tmp_path, out_dir, caplog):
    assert tracking.migrate_tracking_store(spark, str(tmp_path), out_dir).count() == 0
    assert "no runs to migrate" in caplog.text
    assert list(tmp_path.iterdir()) == []


def test_param_grids_expand_to_all_combinations(spark, medium_dir):
    files = run_sql(
        medium_dir, "FROM tracking_files WHERE file_path LIKE '%/config.json'"
    )
    expected = []
    for file in files.to_pylist():
        with suppress(json.JSONDecodeError):
            expected += expand_reference_grid(file["file_path"], file["content"])
    assert_same_rows(tracking.expand_param_grids(spark, medium_dir), expected)


def test_expands_edge_case_grids_and_rejects_invalid_grids(spark, tmp_path, out_dir):
    valid_grids = [
        '{"M": {"b": [2, 2.0, 1e0], "B": [10, 9], "é": [-1]},\n "m": {}, "none": {"a": []}}',
        '{"M": "replaced", "M": {"a": ["replaced"], "a": [1]}}',
        "{}",
        json.dumps({"Huge": {name: list(range(30)) for name in "abc"}}),
    ]
    # Intentionally malformed.
    invalid_grids = [
        *(
            "",
            "null",
            "[{}]",
            '{"M": {"a": [1]}',
            "{} junk",
            "{'M': {}}",
            '{"M": null}',
        ),
        *(
            f'{{"M": {{"a": {values}}}}}'
            for values in ("1", '["1"]', "[true]", "[NaN]", "[null]")
        ),
        '{"\\ud800": {}}',
    ]
    files = [
        (f"0/{n}/artifacts/config.json", text)
        for n, text in enumerate(valid_grids + invalid_grids)
    ]
    ignored_files = [
        (path, valid_grids[0])
        for path in ("0/x/config.json", "0/x/y/artifacts/config.json")
    ]
    data_dir = write_tables(tmp_path, tracking_files=files + ignored_files)
    assert_same_rows(
        tracking.expand_param_grids(spark, data_dir, out_dir),
        [
            point
            for file in files[: len(valid_grids)]
            for point in expand_reference_grid(*file)
        ],
    )
    assert stored(spark, out_dir, "grid_rejects").count() == len(invalid_grids)


def test_wide_table_pivots_metrics_params_and_tags(spark, awkward_dir, out_dir):
    tracking.build_run_table(spark, awkward_dir, out_dir)
    run = stored(spark, out_dir, "runs_wide").filter("run_id = 'r1'").first().asDict()
    assert (run["metrics.Accuracy"], run["metrics.accuracy_"]) == (0.3, 0.9)
    assert (run["params.max_depth"], run["params.optimal_k"]) == ("5", None)
    assert run["tags.odd `name`, (too)"] == "x"
    assert not any("log-model.history" in name for name in run)


def test_wide_table_has_no_column_limit(spark, tmp_path, out_dir):
    tables = dict.fromkeys(RUN_TABLES, []) | {
        "tracked_runs": make_edge_case_tables()["tracked_runs"],
        "run_params": [("r1", f"p{i}", str(i)) for i in range(1005)],
    }
    tracking.build_run_table(spark, write_tables(tmp_path, **tables), out_dir)
    run = stored(spark, out_dir, "runs_wide").filter("run_id = 'r1'").first()
    assert [run[f"params.p{i}"] for i in range(1005)] == list(map(str, range(1005)))


def test_missing_dashboard_input_empties_only_dependent_panels(
    spark, small_dir, tmp_path, caplog
):
    out_dir = str(tmp_path / "out")
    refresh_dashboard_tables(spark, small_dir, out_dir)
    shutil.copyfile(
        f"{small_dir}/forecast_files.parquet", tmp_path / "forecast_files.parquet"
    )
    points_df = refresh_dashboard_tables(spark, str(tmp_path), out_dir)
    forecast_query = "FROM result WHERE panel = 'forecast'"
    assert_same_rows(
        points_df,
        run_reference_sql(small_dir, "refresh_dashboard_tables", forecast_query),
    )
    assert "There is no tracked_runs" in caplog.text
    spend_df = stored(spark, f"{out_dir}/dashboard", "segment_spend")
    assert spend_df.agg(F.count("avg_monetary")).first() == (0,)
