"""Build current and historical customer features."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.labels import segment_label
from tillsight.operators import features, snapshots
from tillsight.operators.cleaning import clean_sales_and_returns
from tillsight.operators.estimates import (
    estimate_feature_quantiles,
    estimate_weekly_customer_counts,
)
from tillsight.plans.inputs import load_clean, load_customers, load_raw
from tillsight.runtime import run_concurrently
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.tables import read_table
from tillsight.sources.workspace import Workspace

log = logging.getLogger(__name__)

RFM_TABLE = "rfm_features"
CHURN_TABLE = "churn_features"
CHURN_COLUMNS = ("customer_id", "last_purchase", "is_churned")


def store_features(
    workspace: Workspace,
    clean: DataFrame,
    settings: Settings,
    as_of: date | None = None,
) -> DataFrame:
    """Build and write the RFM and churn feature tables from the clean table."""
    customers = features.rfm_features(clean, settings.churn_days, as_of)
    saved_features, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.write(RFM_TABLE, customers),
        lambda: workspace.write(CHURN_TABLE, customers.select(*CHURN_COLUMNS)),
        lambda: log.info(
            "The report date is %s.", customers.agg(F.max("as_of")).first()[0]
        ),
    )
    return saved_features


def customer_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    as_of: date | None = None,
) -> DataFrame:
    """Build each customer's RFM features and churn flag as of a report date.

    The report date, ``as_of``, defaults to the first day of the month after the latest sale.
    Reads the clean table and overwrites ``rfm_features`` and ``churn_features``.
    """
    return store_features(
        Workspace(spark, out_dir), load_clean(spark, data_dir), settings, as_of
    )


def rfm_from_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each user's RFM features and churn flag from the purchases in an event log."""
    return features.build_event_features(
        read_table(spark, data_dir, "events"), settings.churn_days
    )


def invoice_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-customer features for invoice count, invoice size and time between invoices."""
    return features.build_invoice_features(load_clean(spark, data_dir))


def net_customer_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's spend net of returns and the resulting segment label.

    Cleaning drops returns but keeps the original sales, so a cancelled bulk order can misclassify
    a customer as a champion.
    """
    lines = clean_sales_and_returns(load_raw(spark, data_dir))
    customers = features.build_rfm_features_with_returns(lines, settings.churn_days)
    return customers.select(
        "customer_id",
        "monetary",
        "returned_lines",
        "net_monetary",
        segment_label(settings.thresholds).alias("segment_label"),
        segment_label(settings.thresholds, monetary="net_monetary").alias("net_label"),
    )


def monthly_rfm_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    month: date | None = None,
) -> DataFrame:
    """Backfill each customer's features and segment label as of the start of each month.

    Writes ``monthly_snapshots``, partitioned by month. If ``month`` is given (as any day in that
    month), only its partition is overwritten.
    """
    workspace = Workspace(spark, out_dir)
    all_snapshots = _load_snapshots(spark, data_dir, settings)
    if month is None:
        return workspace.write(
            "monthly_snapshots", all_snapshots.hint("rebalance", "as_of"), "as_of"
        )
    month_snapshot = all_snapshots.filter(F.col("as_of") == month.replace(day=1))
    return workspace.replace_partitions("monthly_snapshots", month_snapshot, "as_of")


def segment_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build each customer's segment label history as validity periods (SCD Type 2).

    Late-arriving data can change any past month, so periods before the latest month are recomputed
    as ``segment_history_before``. The latest snapshot is merged in to produce ``segment_history``.
    """
    workspace = Workspace(spark, out_dir)
    monthly_totals = snapshots.aggregate_monthly_totals(load_clean(spark, data_dir))
    all_snapshots = snapshots.build_monthly_snapshots(
        monthly_totals, settings.churn_days, settings.thresholds
    )
    prior_snapshots = all_snapshots.filter(
        F.col("as_of") < features.report_date(monthly_totals)
    )
    prior_history = workspace.write(
        "segment_history_before", snapshots.build_label_periods(prior_snapshots)
    )
    latest_snapshot = snapshots.build_latest_snapshot(
        monthly_totals, settings.churn_days, settings.thresholds
    )
    return workspace.write(
        "segment_history", snapshots.merge_label_periods(prior_history, latest_snapshot)
    )


def segment_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count month-over-month customer transitions between segments."""
    return snapshots.count_label_transitions(_load_snapshots(spark, data_dir, settings))


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each feature's drift (0 to 1) between every past month and the latest month.

    A model fitted in a month with high drift should be retrained.
    """
    return snapshots.compute_drift_from_latest(
        _load_snapshots(spark, data_dir, settings)
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate weekly counts of purchasing customers and of customers who had not yet churned."""
    return estimate_weekly_customer_counts(
        load_clean(spark, data_dir), settings.churn_days
    )


def approx_rfm_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate feature quantiles, overall and per segment, to validate the segment thresholds."""
    return estimate_feature_quantiles(load_customers(spark, data_dir, settings))


def _load_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    monthly_totals = snapshots.aggregate_monthly_totals(load_clean(spark, data_dir))
    return snapshots.build_monthly_snapshots(
        monthly_totals, settings.churn_days, settings.thresholds
    )
