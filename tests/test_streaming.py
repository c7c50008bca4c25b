"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import INVALID_DATES, make_edge_case_tables
from tests.helpers import (
    EXPORT_HEADER,
    assert_same_rows,
    parse_timestamp,
    run_reference_sql,
    make_sale,
    write_rows,
    write_tables,
)
from tillsight.settings import Settings
from tillsight.streaming.customers import ChurnAlertsJob, CustomerSegmentsJob
from tillsight.streaming.exports import LandExportsJob
from tillsight.streaming.lines import CleanLinesJob, LoadMonitorJob, WeeklyRevenueJob
from tillsight.streaming.metrics import LatestMetricsJob

STREAMS = {
    "stream_land_exports": LandExportsJob,
    "stream_clean_transactions": CleanLinesJob,
    "stream_load_monitor": LoadMonitorJob,
    "stream_weekly_revenue": WeeklyRevenueJob,
    "stream_customer_segments": CustomerSegmentsJob,
    "stream_churn_alerts": ChurnAlertsJob,
    "stream_latest_metrics": LatestMetricsJob,
}


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to a new inbox file, runs a job and returns its result."""
    inbox = tmp_path / "inbox"

    def ingest_rows(job, *rows):
        write_rows(inbox / f"{len(list(inbox.glob('*')))}.parquet", job.table, rows)
        job.catch_up(str(inbox))
        return job.result()

    return ingest_rows


@pytest.mark.parametrize("name", STREAMS)
def test_replaying_uncommitted_batch_is_idempotent(spark, awkward_dir, out_dir, name):
    job_class = STREAMS[name]
    settings = Settings(model_dir=awkward_dir)
    original_store_batch = job_class.store_batch

    def store_then_fail(job, batch_df, batch_id):
        original_store_batch(job, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped")

    with patch.object(job_class, "store_batch", store_then_fail):
        with pytest.raises(StreamingQueryException, match="stopped"):
            job_class(spark, out_dir, settings).backfill(awkward_dir, batches=12)
    resumed_df = job_class(spark, out_dir, settings).backfill(awkward_dir, batches=1)
    assert_same_rows(resumed_df, run_reference_sql(awkward_dir, name))
    assert spark.streams.active == []


@pytest.mark.parametrize("name", STREAMS)
def test_second_backfill_ingests_equal_and_older_timestamps(
    spark, tmp_path, out_dir, name
):
    load_ts = "2024-06-01 12:00:00"
    older_ts = "2024-05-01 12:00:00"
    export_csv = f"{EXPORT_HEADER}\n1,A,MUG,2,2024-03-04 10:00:00,2.5,7,"
    first_row, *late_rows = {
        "transactions_raw": [
            make_sale("1", loaded=load_ts),
            make_sale("1", loaded=load_ts),
            make_sale("2", "2024-01-01 10:00:00", loaded=load_ts),
            make_sale("3", loaded=older_ts),
        ],
        "export_files": [
            (f"{letter}.csv", parse_timestamp(ts), export_csv + letter)
            for letter, ts in zip("abc", [load_ts, load_ts, older_ts])
        ],
        "run_metrics": [
            ("r", "loss", 0.5, 1, parse_timestamp(load_ts)),
            ("r", "auc", 0.9, 1, parse_timestamp(load_ts)),
            ("r", "loss", 0.4, 2, parse_timestamp(older_ts)),
        ],
    }[STREAMS[name].table]
    data_dir = write_tables(tmp_path, cluster_models=[], export_files=[])
    for rows in ([first_row], [first_row, *late_rows]):
        job = STREAMS[name](spark, out_dir)
        write_tables(data_dir, **{job.table: rows})
        result_df = job.backfill(data_dir, batches=1)
    assert_same_rows(result_df, run_reference_sql(data_dir, name))


def test_invalid_dates_are_quarantined_once(spark, awkward_dir, out_dir):
    job = CleanLinesJob(spark, out_dir)
    for _ in range(2):
        job.backfill(awkward_dir, batches=1)
    assert_same_rows(
        job.set_aside.read().select("invoice_date"), list(zip(INVALID_DATES))
    )


def test_churn_alerts_are_opened_closed_split_and_retracted(spark, out_dir, deliver):
    job = ChurnAlertsJob(spark, out_dir)

    def ingest_and_get_alerts(customer_id, month_day):
        alerts_df = deliver(job, make_sale(customer_id, f"2024-{month_day} 10:00:00"))
        return sorted(
            map(
                tuple,
                alerts_df.filter("customer_id = 'a'").drop("customer_id").collect(),
            )
        )

    first_alert = (date(2024, 1, 1), date(2024, 3, 2))
    assert ingest_and_get_alerts("a", "01-01") == []
    assert ingest_and_get_alerts("b", "05-20") == [(*first_alert, None)]
    assert ingest_and_get_alerts("a", "05-25") == [(*first_alert, date(2024, 5, 25))]
    second_alert = (date(2024, 3, 10), date(2024, 5, 10), date(2024, 5, 25))
    assert ingest_and_get_alerts("a", "03-10") == [
        (*first_alert, date(2024, 3, 10)),
        second_alert,
    ]
    assert ingest_and_get_alerts("a", "02-01") == [second_alert]


def test_recency_grows_with_inactivity_and_ignores_older_late_data(
    spark, out_dir, deliver
):
    job = CustomerSegmentsJob(spark, out_dir)
    deliver(job, make_sale("a", "2024-01-31 10:00:00"))
    deliver(job, make_sale("b", "2024-04-30 10:00:00"))
    state_df = deliver(
        job,
        make_sale("b", "2023-01-01 10:00:00"),
        make_sale("a", "2024-01-31 10:00:00"),
    )
    assert_same_rows(
        state_df.select("customer_id", "recency", "frequency", "segment_label"),
        [("a", 91, 1, "At-Risk/Churned"), ("b", 1, 2, "New Customer")],
    )
    updated_df = spark.read.parquet(job.workspace.path("customers/batch=2"))
    assert_same_rows(updated_df.select("customer_id"), [("b",)])


@pytest.mark.parametrize("name", ["stream_latest_metrics", "stream_land_exports"])
def test_handles_out_of_order_and_duplicate_rows(
    spark, awkward_dir, out_dir, deliver, name
):
    job = STREAMS[name](spark, out_dir)
    rows = make_edge_case_tables()[job.table]
    deliver(job, *rows[2::2])
    deliver(job, *rows)
    assert_same_rows(deliver(job, *rows[:3]), run_reference_sql(awkward_dir, name))


def test_running_query_processes_new_files(spark, tmp_path, out_dir):
    job = LoadMonitorJob(spark, out_dir)
    write_rows(tmp_path / "inbox" / "first.parquet", job.table, [make_sale()])
    write_rows(tmp_path / "second.parquet", job.table, [make_sale(quantity=0)])
    query = job.start(str(tmp_path / "inbox"), processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "inbox" / "second.parquet").hardlink_to(tmp_path / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [(date(2024, 3, 4), 2, 1, 0, 0, 1, 0)])


def test_state_store_config_is_scoped_to_query(spark, out_dir, deliver):
    original_conf = spark.conf.getAll
    deliver(LoadMonitorJob(spark, out_dir), make_sale())
    assert spark.conf.getAll == original_conf
    offset_log = Path(out_dir, LoadMonitorJob.name, "checkpoint", "offsets", "0")
    assert "RocksDBStateStoreProvider" in offset_log.read_text()
