"""Test input table reads and idempotent table writes."""

import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, parse_timestamp, make_sale, write_tables
from tillsight import runtime
from tillsight.functions.labels import Thresholds
from tillsight.runtime import create_literal_df
from tillsight.settings import DEFAULTS, parse_settings, read_settings
from tillsight.sources.batch_tables import BatchTable, KeyedTable
from tillsight.sources.line_ledger import LineLedger
from tillsight.sources.run_store import MetricPoint, Run, RunStore, now
from tillsight.sources.tables import SchemaError, read_table
from tillsight.sources.workspace import Workspace

KEY_VALUE_SCHEMA = "key string, value int"


def test_schema_mismatch_is_rejected(spark, tmp_path):
    pq.write_table(pa.table({"p_partkey": ["1"]}), tmp_path / "part.parquet")
    with pytest.raises(
        SchemaError, match="p_partkey should be bigint but is string.*missing"
    ):
        read_table(spark, tmp_path, "part")


def test_narrower_integers_and_extra_columns_are_accepted(spark, tmp_path):
    table = pa.table(
        {"extra": [1], "p_name": ["x"], "p_partkey": pa.array([7], pa.int16())}
    )
    pq.write_table(table, tmp_path / "part.parquet")
    part_df = read_table(spark, tmp_path, "part")
    assert part_df.dtypes == [("p_partkey", "bigint"), ("p_name", "string")]
    assert_same_rows(part_df, [(7, "x")])


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, transactions_raw=[make_sale(loaded="2024-03-10 02:30:00")]
    )
    loaded_at_df = read_table(spark, data_dir, "transactions_raw").select("loaded_at")
    assert_same_rows(loaded_at_df, [(parse_timestamp("2024-03-10 02:30:00"),)])


def test_default_workspace_is_under_checkpoint_dir(spark):
    assert Workspace(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Workspace(spark).root != Workspace(spark).root


def test_configured_checkpoint_dir_overrides_existing_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert runtime.materialize(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
    assert not list(tmp_path.rglob("part-*"))


def test_cluster_without_shared_dir_raises():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_spark)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "rows")


def test_concurrent_actions_propagate_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_retry_overwrites_batch_and_uncommitted_batch_is_ignored(spark, out_dir):
    table = BatchTable(Workspace(spark, out_dir), "pairs", KEY_VALUE_SCHEMA)
    for batch_id, key in [(0, "a"), (1, "first try"), (1, "b"), (2, "unfinished")]:
        table.write(batch_id, create_literal_df(spark, [(key, 1)], KEY_VALUE_SCHEMA))
    Path(table.path, "batch=2", "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 1, 0), ("b", 1, 1)])
    assert table.next_batch() == 2


def test_keyed_table_preserves_latest_rows_across_compaction(spark, out_dir):
    table = KeyedTable(
        Workspace(spark, out_dir), "pairs", KEY_VALUE_SCHEMA, ["key"], full_every=3
    )
    upserts = [{"a": 1, "b": 1}, {"b": None, "c": 2}, {}, {"a": 4}, {None: 5}]
    expected_states = [{}]
    for batch_id, changes in enumerate(upserts):
        table.upsert(
            batch_id, create_literal_df(spark, changes.items(), KEY_VALUE_SCHEMA)
        )
        expected_states.append(expected_states[-1] | changes)
    for batch_id, state in enumerate(expected_states):
        assert_same_rows(table.read(before=batch_id), list(state.items()))
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_ledger_prunes_month_partitions_and_compacts_files(spark, out_dir):
    schema = "invoice_no string, invoice_date timestamp"
    ledger = LineLedger(Workspace(spark, out_dir), "lines", schema, fan_in=2)

    def make_lines_df(invoices, months):
        rows = [
            (str(n), f"2024-0{month}-15T10:00:00Z")
            for n in invoices
            for month in months
        ]
        return create_literal_df(spark, rows, schema)

    file_counts = []
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7]:
        added_df = ledger.add(batch_id, make_lines_df(range(batch_id + 1), [1, 2, 3]))
        assert_same_rows(added_df, make_lines_df([batch_id], [1, 2, 3]))
        file_counts.append(len(ledger.read().inputFiles()))
    assert file_counts == [3, 3, 6, 3, 3, 6, 6, 9, 3]
    assert_same_rows(ledger.read(), make_lines_df(range(8), [1, 2, 3]))
    scanned_files = ledger.possible_originals(
        make_lines_df([9], [2]), before=7
    ).inputFiles()
    assert [Path(file).parent.name for file in scanned_files] == [
        "sale_month=2024-02-01"
    ] * 3


def test_run_is_visible_while_running_and_after_failure(spark, out_dir):
    store = RunStore(Workspace(spark, out_dir))

    def read_run_statuses():
        return store.read("tracked_runs").selectExpr(
            "run_name", "status", "end_time IS NOT NULL"
        )

    with store.tracking("First"):
        assert_same_rows(read_run_statuses(), [("First", "RUNNING", False)])
    with pytest.raises(MemoryError), store.tracking("Second", depth=5) as run:
        run.points.append(MetricPoint("loss", 0.5))
        raise MemoryError
    assert_same_rows(
        read_run_statuses(), [("First", "FINISHED", True), ("Second", "FAILED", True)]
    )
    assert_same_rows(store.read("run_metrics")["run_id", "value"], [(run.run_id, 0.5)])
    assert_same_rows(store.read("run_params"), [(run.run_id, "depth", "5")])
    assert store.read("experiments").count() == 1


def test_recording_a_run_is_idempotent(spark, out_dir):
    store = RunStore(Workspace(spark, out_dir))
    points = [MetricPoint("auc", float("nan"), 3), MetricPoint("absent", None)]
    run = Run("Trial", now(), points, {"depth": 5}, {"model": "somewhere"}, run_id="r")
    store.record(run)
    store.record(run)
    assert store.read("tracked_runs").count() == 1
    assert_same_rows(
        store.read("run_metrics").drop("logged_at"), [("r", "auc", float("nan"), 3)]
    )
    assert_same_rows(store.read("run_params"), [("r", "depth", "5")])
    assert_same_rows(store.read("run_tags"), [("r", "artifact.model", "somewhere")])


def test_settings_file_overrides_only_specified_keys(spark, tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(
        json.dumps({"churn_days": 30, "thresholds": {"recent_below": 7}}, indent=2)
    )
    settings = read_settings(spark, str(path))
    assert (settings.churn_days, settings.thresholds) == (
        30,
        Thresholds(recent_below=7),
    )
    assert settings.grids == DEFAULTS.grids


def test_settings_accept_top_level_param_grids():
    grids = parse_settings('{"DecisionTree": {"max_depth": [4, 2, 4]}}').grids
    assert grids == {"DecisionTree": {"max_depth": [2, 4]}}


@pytest.mark.parametrize(
    "text", ['{"churn": 1}', '{"churn_days": 0}', '{"k_values": [1]}', "[]"]
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        parse_settings(text)
