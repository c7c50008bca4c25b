"""Tests that the number of invoice lines per task is bounded regardless of session config."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    get_largest_task_share,
    get_physical_plan,
    make_sale,
    write_tables,
)
from tillsight import runtime
from tillsight.operators import centroids, classifiers, kmeans, training_data
from tillsight.plans.assessment import scheduled_scoring_run
from tillsight.plans.batch import full_batch_run, labeling_batch_run, training_batch_run
from tillsight.plans.incremental import MergedLines, merge_new_exports
from tillsight.plans.ingestion import (
    clean_transactions,
    duplicate_lines,
    export_clean_csv,
)
from tillsight.plans.inputs import load_raw
from tillsight.plans.stages import StageFailedError
from tillsight.sources.batch_tables import BatchTable
from tillsight.sources.exports import describe_export_files
from tillsight.sources.line_ledger import LineLedger
from tillsight.sources.schemas import TABLE_SCHEMAS
from tillsight.sources.workspace import Workspace
from tillsight.streaming.customers import stream_customer_segments
from tillsight.streaming.lines import (
    WeeklyRevenueJob,
    stream_clean_transactions,
    stream_load_monitor,
)

LINE_COUNT = 1200


@pytest.fixture(scope="module")
def lines_dir(tmp_path_factory):
    """Write two months of invoice lines to one Parquet file with small row groups.

    Every tenth line has a duplicate with a later load timestamp.
    """

    def make_line(i, load_ts=None):
        invoice_ts = f"2024-0{3 + i % 2}-{1 + i % 27:02} 10:{i % 59:02}:00"
        return make_sale(f"{i % 40}.0", invoice_ts, load_ts, invoice_no=str(i))

    duplicates = (make_line(i, "2024-06-01 08:00:00") for i in range(0, LINE_COUNT, 10))
    tables = dict.fromkeys(TABLE_SCHEMAS.keys() - {"clean_transactions"}, [])
    tables["transactions_raw"] = [*map(make_line, range(LINE_COUNT)), *duplicates]
    data_dir = write_tables(tmp_path_factory.mktemp("lines"), **tables)
    raw_path = Path(data_dir, "transactions_raw.parquet")
    pq.write_table(pq.read_table(raw_path), raw_path, row_group_size=60)
    return data_dir


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Scale task size limits to the test data and default the session to a single partition."""
    monkeypatch.setattr(runtime, "SPLIT_BYTES", 8192, raising=False)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 150, raising=False)
    single_task_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with runtime.session_settings(spark, single_task_conf):
        original_conf = spark.conf.getAll
        yield
        assert spark.conf.getAll == original_conf


@pytest.fixture
def ledger_plans(monkeypatch):
    """Capture the physical plan of each batch written to a ledger."""
    plans, original_write = [], BatchTable.write

    def write_spy(table, batch_id, batch_df):
        if table.partition_by == "sale_month":
            plans.append(get_physical_plan(batch_df))
        original_write(table, batch_id, batch_df)

    monkeypatch.setattr(BatchTable, "write", write_spy)
    return plans


def get_max_rows_per_file(directory, pattern):
    return max(
        pq.read_metadata(file).num_rows for file in Path(directory).glob(pattern)
    )


def find_invoice_line_shuffles(plan):
    nodes = plan.split("\n\n")[1:]
    return [node for node in nodes if ") Exchange\n" in node and "invoice_no" in node]


def test_stream_shuffles_lines_once_per_batch(spark, lines_dir, out_dir, ledger_plans):
    lines_df = stream_clean_transactions(spark, lines_dir, out_dir)
    assert_same_rows(
        lines_df, run_reference_sql(lines_dir, "stream_clean_transactions")
    )
    assert [len(find_invoice_line_shuffles(plan)) for plan in ledger_plans] == [1, 1, 1]


def test_ledger_deduplicates_skewed_timestamp_before_shuffle(
    spark, out_dir, ledger_plans
):
    schema = "invoice_no long, invoice_date timestamp"
    ledger = LineLedger(Workspace(spark, out_dir), "lines", schema)

    def make_lines(num_rows, num_invoices):
        sales_df = spark.range(num_rows).select(
            F.col("id") % num_invoices, F.timestamp_seconds(F.lit(0))
        )
        return sales_df.toDF("invoice_no", "invoice_date")

    assert_same_rows(ledger.add(0, make_lines(LINE_COUNT, 400)), make_lines(400, 400))
    assert_same_rows(ledger.add(1, make_lines(3, 3)), [])
    for plan in ledger_plans:
        assert "hashpartitioning(invoice_no" in find_invoice_line_shuffles(plan)[0]


def test_raw_lines_are_read_in_small_splits(spark, lines_dir):
    with runtime.session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        raw_df = load_raw(spark, lines_dir)
        assert get_largest_task_share(raw_df) < 0.3
    assert raw_df.sparkSession is spark
    assert raw_df.count() == LINE_COUNT + LINE_COUNT // 10


def test_load_raw_supports_session_reconfigured_by_get_or_create(spark, lines_dir):
    session = spark.newSession()
    # Mimic how getOrCreate applies builder options to an existing session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "7g"
    )
    assert load_raw(session, lines_dir).count() == LINE_COUNT + LINE_COUNT // 10


def test_merge_splits_large_month_partition(spark, lines_dir, out_dir):
    lines_df = merge_new_exports(spark, lines_dir, out_dir)
    assert_same_rows(
        lines_df.drop("source_file"), run_reference_sql(lines_dir, "clean_transactions")
    )
    assert get_max_rows_per_file(out_dir, "**/sale_month=*/*.parquet") < LINE_COUNT / 4


def test_scoring_run_splits_large_month_partition(spark, lines_dir, out_dir):
    customers_df = scheduled_scoring_run(spark, lines_dir, out_dir)
    assert customers_df.agg(F.count("*"), F.sum("frequency")).first() == (
        40,
        LINE_COUNT,
    )
    assert get_max_rows_per_file(out_dir, "**/sale_month=*/*.parquet") < LINE_COUNT / 4


def test_backfill_stages_input_in_small_splits(spark, lines_dir, out_dir):
    customers_df = stream_customer_segments(spark, lines_dir, out_dir)
    assert customers_df.agg(F.count("*"), F.sum("frequency")).first() == (
        40,
        LINE_COUNT,
    )
    assert get_max_rows_per_file(out_dir, "*/inbox/slice=*/*.parquet") < LINE_COUNT / 4


def test_stream_catches_up_in_small_splits(spark, lines_dir, out_dir):
    task_shares = []

    class InstrumentedJob(WeeklyRevenueJob):
        def store_batch(self, batch_df, batch_id):
            task_shares.append(get_largest_task_share(batch_df))
            super().store_batch(batch_df, batch_id)

    job = InstrumentedJob(spark, out_dir)
    job.catch_up(f"{lines_dir}/transactions_raw.*")
    assert_same_rows(
        job.result(), run_reference_sql(lines_dir, "stream_weekly_revenue")
    )
    assert max(task_shares) < 0.3


def test_duplicate_counting_limits_rows_per_task(spark, lines_dir):
    duplicates_df = duplicate_lines(spark, lines_dir)
    assert_same_rows(duplicates_df, run_reference_sql(lines_dir, "duplicate_lines"))
    assert get_largest_task_share(duplicates_df) < 0.3


def test_cleaning_limits_rows_per_task(spark, lines_dir, out_dir):
    lines_df = clean_transactions(spark, lines_dir, out_dir)
    assert_same_rows(lines_df, run_reference_sql(lines_dir, "clean_transactions"))
    assert (
        get_max_rows_per_file(out_dir, "clean_transactions.parquet/*.parquet")
        < LINE_COUNT / 4
    )


def test_csv_export_limits_rows_per_task(spark, lines_dir, out_dir):
    lines_df = export_clean_csv(spark, lines_dir, out_dir)
    assert_same_rows(lines_df, run_reference_sql(lines_dir, "clean_transactions"))
    line_counts = [
        len(file.read_text().splitlines())
        for file in Path(out_dir).glob("clean_csv/*.csv")
    ]
    assert max(line_counts) < LINE_COUNT / 4


def test_resumed_batch_cleaning_limits_rows_per_task(spark, lines_dir, out_dir):
    stages_df = labeling_batch_run(spark, lines_dir, out_dir, resume=True)
    assert stages_df.filter("stage = 'clean'").first().row_count == LINE_COUNT
    assert (
        get_max_rows_per_file(out_dir, "clean_transactions.parquet/*.parquet")
        < LINE_COUNT / 4
    )


@pytest.fixture
def customers(spark):
    return spark.range(60, numPartitions=2).selectExpr(
        "string(id) AS customer_id",
        "int(id % 7) AS recency",
        "id % 11 AS frequency",
        "double(id) AS monetary",
        "string(id < 30) AS segment_label",
    )


def test_models_fit_sequentially_when_rows_exceed_cache_limit(customers, monkeypatch):
    monkeypatch.setattr(training_data, "CACHED_ROWS_PER_CORE", 0, raising=False)
    active_fits, concurrency_levels = [], []

    def track_concurrency(fit):
        def wrapper(*args):
            active_fits.append(fit)
            concurrency_levels.append(len(active_fits))
            model = fit(*args)
            active_fits.pop()
            return model

        return wrapper

    monkeypatch.setattr(kmeans, "_fit_centers", track_concurrency(kmeans._fit_centers))
    monkeypatch.setattr(
        classifiers.TrainingData, "fit", track_concurrency(classifiers.TrainingData.fit)
    )
    kmeans.sweep(customers, [2, 3], seed=1)
    candidates = classifiers.list_candidates({}, ["DecisionTree"])
    classifiers.cross_validate(classifiers.prepare_folds(customers), candidates, seed=1)
    assert concurrency_levels == [1] * 5


def test_silhouette_is_independent_of_arrow_batch_size(spark, customers):
    centers = [[3.0, 5.0, 10.0], [3.0, 5.0, 45.0], [0.0, 0.0, 999.0]]
    models = [centroids.Clustering(1, [1.0, 1.0, 1.0], centers)]
    stats = centroids.compute_cluster_stats(customers, models)
    expected = centroids.compute_silhouette_scores(customers, models, stats)
    with runtime.session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert centroids.compute_silhouette_scores(
            customers, models, stats
        ) == pytest.approx(expected, rel=1e-12)


@pytest.fixture
def failing_features(monkeypatch):
    """Make the features stage fail so that a batch run stops right after cleaning."""

    def fail(*_):
        raise OSError

    monkeypatch.setattr("tillsight.plans.batch.store_features", fail)


def test_full_batch_cleaning_limits_rows_per_task(
    spark, lines_dir, out_dir, failing_features
):
    with pytest.raises(StageFailedError, match="features"):
        full_batch_run(spark, lines_dir, out_dir)
    assert (
        get_max_rows_per_file(out_dir, "clean_transactions.parquet/*.parquet")
        < LINE_COUNT / 4
    )


def test_training_batch_cleaning_limits_rows_per_task(
    spark, lines_dir, out_dir, failing_features
):
    with pytest.raises(StageFailedError, match="features"):
        training_batch_run(spark, lines_dir, out_dir)
    assert (
        get_max_rows_per_file(out_dir, "clean_transactions.parquet/*.parquet")
        < LINE_COUNT / 4
    )


def test_aggregation_backfill_stages_input_in_small_splits(spark, lines_dir, out_dir):
    daily_df = stream_load_monitor(spark, lines_dir, out_dir)
    assert_same_rows(daily_df, run_reference_sql(lines_dir, "stream_load_monitor"))
    assert get_max_rows_per_file(out_dir, "*/inbox/slice=*/*.parquet") < LINE_COUNT / 4


def test_scoring_run_reads_stored_lines_in_small_splits(spark, lines_dir, out_dir):
    scheduled_scoring_run(spark, lines_dir, out_dir)
    ledger = MergedLines(Workspace(spark, out_dir)).lines
    with runtime.session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        for lines_df in (
            ledger.read(),
            ledger.possible_originals(ledger.read(), before=1),
        ):
            assert lines_df.count() == LINE_COUNT
            assert get_largest_task_share(lines_df) < 0.3


def test_exports_are_read_in_small_splits(spark, tmp_path):
    # Synthetic export files for this test.
    files = [(f"{i}.csv", datetime(2024, 3, 2), f"line {i}") for i in range(LINE_COUNT)]
    data_dir = write_tables(tmp_path, export_files=files)
    table_path = Path(data_dir, "export_files.parquet")
    pq.write_table(pq.read_table(table_path), table_path, row_group_size=10)
    with runtime.session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        exports_df = describe_export_files(spark, data_dir)
        assert exports_df.count() == LINE_COUNT
        assert get_largest_task_share(exports_df) < 0.3


@pytest.fixture(scope="module")
def one_group_dir(lines_dir, tmp_path_factory):
    """Copy the invoice lines from ``lines_dir`` into a single, unsplittable row group."""
    data_dir = write_tables(tmp_path_factory.mktemp("one_group"), cluster_models=[])
    filename = "transactions_raw.parquet"
    pq.write_table(pq.read_table(Path(lines_dir, filename)), Path(data_dir, filename))
    return data_dir


def get_last_executed_plan(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


def test_backfill_writes_slices_without_sorting(
    spark, lines_dir, one_group_dir, out_dir, monkeypatch
):
    plans, original_write = {}, Workspace.write

    def write_spy(workspace, table, *args, **kwargs):
        result = original_write(workspace, table, *args, **kwargs)
        plans[table] = get_last_executed_plan(spark)
        return result

    monkeypatch.setattr(Workspace, "write", write_spy)
    customers_df = stream_customer_segments(spark, one_group_dir, out_dir)
    assert_same_rows(
        customers_df, run_reference_sql(lines_dir, "stream_customer_segments")
    )
    assert ") WriteFiles" in plans["backlog"]
    assert ") Sort" not in plans["backlog"]


def test_backfill_limits_rows_per_task_despite_large_row_group(
    spark, lines_dir, one_group_dir, out_dir
):
    largest_task_sizes = []

    class InstrumentedJob(WeeklyRevenueJob):
        def store_batch(self, batch_df, batch_id):
            largest_task_sizes.append(
                round(get_largest_task_share(batch_df) * batch_df.count())
            )
            super().store_batch(batch_df, batch_id)

    weekly_df = InstrumentedJob(spark, out_dir).backfill(one_group_dir)
    assert_same_rows(weekly_df, run_reference_sql(lines_dir, "stream_weekly_revenue"))
    assert max(largest_task_sizes) <= runtime.ROWS_PER_TASK


def test_full_batch_cleans_landed_lines_in_small_splits(
    spark, tmp_path, out_dir, monkeypatch
):
    # Synthetic export file for this test.
    export_csv = "\n".join(
        f"{i},A,Cup,1,2024-03-01 10:00:00,2.5,7.0,Eire" for i in range(LINE_COUNT)
    )
    export = ("export.csv", datetime(2024, 3, 2), export_csv)
    data_dir = write_tables(tmp_path / "in", transactions_raw=[], export_files=[export])
    input_stats = []

    def capture_stats_and_fail(_, raw_df):
        input_stats.extend([raw_df.count(), get_largest_task_share(raw_df)])
        raise OSError

    monkeypatch.setattr(
        "tillsight.plans.batch.store_clean_lines", capture_stats_and_fail
    )
    file_conf = {
        "spark.sql.files.maxRecordsPerFile": "100",
        "spark.sql.files.minPartitionNum": "1",
    }
    with runtime.session_settings(spark, file_conf), pytest.raises(
        StageFailedError, match="clean"
    ):
        full_batch_run(spark, data_dir, out_dir)
    row_count, task_share = input_stats
    assert row_count == LINE_COUNT
    assert task_share < 0.3


def test_resumed_backfill_diff_limits_rows_per_task(
    spark, lines_dir, tmp_path, out_dir, monkeypatch
):
    filename = "transactions_raw.parquet"
    pq.write_table(
        pq.read_table(Path(lines_dir, filename)).slice(0, 10), tmp_path / filename
    )
    stream_load_monitor(spark, str(tmp_path), out_dir)
    task_shares = []

    def materialize_spy(df):
        missing_df = runtime.materialize(df)
        task_shares.append(get_largest_task_share(missing_df))
        return missing_df

    monkeypatch.setattr("tillsight.streaming.base.materialize", materialize_spy)
    daily_df = stream_load_monitor(spark, lines_dir, out_dir)
    assert_same_rows(daily_df, run_reference_sql(lines_dir, "stream_load_monitor"))
    assert max(task_shares) < 0.3
