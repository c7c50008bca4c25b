"""Tests for customer feature tables, label history and approximate aggregates."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    make_sale,
    stored,
    write_tables,
)
from tillsight.functions.labels import Thresholds
from tillsight.operators import snapshots
from tillsight.operators.estimates import estimate_weekly_customer_counts
from tillsight.plans import customers
from tillsight.plans.ingestion import clean_transactions
from tillsight.plans.inputs import CLEAN_DIR_SETTING
from tillsight.plans.segments import label_customers
from tillsight.runtime import session_settings
from tillsight.settings import Settings

EXACT_WEEKLY_COUNTS_SQL = """
    SELECT
        week,
        count(*) FILTER (week_start = week),
        count(DISTINCT customer_id) FILTER (week_start = week),
        count(DISTINCT customer_id) FILTER (day >= week + 7 - 60 AND day < week + 7)
    FROM result, (
        SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
        FROM result
    ) AS weeks (week)
    GROUP BY week
"""


def test_rerun_overwrites_feature_tables(spark, small_dir, tmp_path, out_dir):
    customers.customer_features(spark, small_dir, out_dir)
    customers.customer_features(
        spark, write_tables(tmp_path, transactions_raw=[make_sale()]), out_dir
    )
    rfm = stored(spark, out_dir, "rfm_features").select(
        "recency", "frequency", "monetary"
    )
    assert_same_rows(rfm, [(28, 1, 2.5)])
    assert_same_rows(
        stored(spark, out_dir, "churn_features"), [("1", date(2024, 3, 4), 0)]
    )


def test_clean_table_takes_precedence_when_configured_or_in_data_dir(
    spark, small_dir, tmp_path
):
    data_dir = write_tables(tmp_path, transactions_raw=[make_sale("cleaned")])
    clean_transactions(spark, data_dir, data_dir)
    write_tables(tmp_path, transactions_raw=[make_sale("raw")])
    assert_same_rows(
        customers.customer_features(spark, data_dir)[["customer_id"]], [("cleaned",)]
    )
    with session_settings(spark, {CLEAN_DIR_SETTING: data_dir}):
        assert_same_rows(
            label_customers(spark, small_dir)[["customer_id"]], [("cleaned",)]
        )


def test_features_can_be_built_from_a_stored_clean_table(spark, awkward_dir, out_dir):
    clean_transactions(spark, awkward_dir, out_dir)
    features = customers.customer_features(spark, data_dir=out_dir, out_dir=out_dir)
    assert_same_rows(features, run_reference_sql(awkward_dir, "customer_features"))


def test_point_in_time_features_match_monthly_snapshot(spark, awkward_dir):
    snapshot_sql = (
        "SELECT * EXCLUDE (segment_label) FROM result WHERE as_of = '2024-03-01'"
    )
    features = customers.customer_features(spark, awkward_dir, as_of=date(2024, 3, 1))
    expected = run_reference_sql(awkward_dir, "monthly_rfm_snapshots", snapshot_sql)
    assert_same_rows(features.drop("last_purchase"), expected)


def test_settings_override_churn_and_label_thresholds(spark, tmp_path):
    data_dir = write_tables(tmp_path, transactions_raw=[make_sale()])
    settings = Settings(
        churn_days=27, thresholds=Thresholds(frequent_from=1, high_spend_from=2)
    )
    assert (
        customers.customer_features(spark, data_dir, settings=settings)
        .first()
        .is_churned
        == 1
    )
    labeled_row = label_customers(spark, data_dir, settings=settings).first()
    assert (labeled_row.segment_label, labeled_row.cluster) == ("Champion", None)


def test_snapshot_backfill_overwrites_only_requested_month(spark, tmp_path, out_dir):
    sales = [
        make_sale(when="2024-01-10 10:00:00"),
        make_sale(when="2024-03-10 10:00:00"),
    ]
    customers.monthly_rfm_snapshots(
        spark, write_tables(tmp_path, transactions_raw=sales), out_dir
    )
    late_data_dir = write_tables(
        tmp_path, transactions_raw=[*sales, make_sale(when="2024-01-11 10:00:00")]
    )
    monthly_snapshots = customers.monthly_rfm_snapshots(
        spark, late_data_dir, out_dir, month=date(2024, 3, 15)
    )
    assert_same_rows(
        monthly_snapshots.select("as_of", "frequency"),
        [(date(2024, 2, 1), 1), (date(2024, 3, 1), 2), (date(2024, 4, 1), 2)],
    )


def test_merging_latest_snapshot_into_history_is_idempotent(spark, small_dir):
    monthly_snapshots = customers.monthly_rfm_snapshots(spark, small_dir)
    history = customers.segment_history(spark, small_dir)
    latest_snapshot = monthly_snapshots.filter(
        F.col("as_of") == monthly_snapshots.select(F.max("as_of")).scalar()
    )
    assert_same_rows(snapshots.build_label_periods(monthly_snapshots), history)
    assert_same_rows(snapshots.merge_label_periods(history, latest_snapshot), history)


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir", "empty_dir"])
def test_weekly_customer_counts_are_exact_at_low_cardinality(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = customers.approx_active_customers(spark, data_dir)
    exact = run_reference_sql(data_dir, "sales", EXACT_WEEKLY_COUNTS_SQL)
    assert_same_rows(counts, exact.rename_columns(counts.columns))


def test_weekly_customer_counts_are_accurate_and_deterministic_at_high_cardinality(
    spark,
):
    transactions = spark.range(300_000).select(
        F.col("id").cast("string").alias("customer_id"),
        F.timestamp_seconds(F.col("id") % 3 * 86_400).alias("invoice_date"),
    )
    (week_counts,) = estimate_weekly_customer_counts(transactions, 60).collect()
    assert week_counts.buying_customers == pytest.approx(300_000, rel=0.03)
    assert week_counts.active_customers == week_counts.buying_customers
    assert estimate_weekly_customer_counts(
        transactions.repartition(5), 60
    ).collect() == [week_counts]


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_approximate_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    all_customers = run_reference_sql(data_dir, "labeled_features").to_pandas()
    groups = {
        "All": all_customers,
        **dict(list(all_customers.groupby("segment_label"))),
    }
    estimates = customers.approx_rfm_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups) * 3 * 6
    for row in estimates:
        values = groups[row.segment_label][row.feature].dropna().to_numpy()
        assert row.value_count == len(values)
        assert row.estimate in values
        assert (
            np.sum(values < row.estimate)
            <= len(values) * (row.percent + 0.01) / 100 + 1
        )
        assert (
            np.sum(values <= row.estimate)
            >= len(values) * (row.percent - 0.01) / 100 - 1
        )
