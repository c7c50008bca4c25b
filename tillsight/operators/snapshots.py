"""Build start-of-month customer snapshots and track segment label changes.

Lines are pre-aggregated to monthly totals, so each customer window holds at most one row per month
or week, regardless of that customer's purchase volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillsight.functions.dates import monthly_sequence, month_start, utc_date
from tillsight.functions.labels import NO_LABEL, Thresholds, segment_label
from tillsight.functions.money import micros_to_rounded_amount
from tillsight.operators.features import (
    RFM,
    with_rfm_features,
    rollup_total_aggs,
    aggregate_purchases,
    report_date,
)
from tillsight.operators.series import line_week
from tillsight.runtime import materialize


def line_month() -> Column:
    """Return the first day of a line's invoice month as ``month``."""
    return month_start(utc_date("invoice_date")).alias("month")


def _window_totals(window: WindowSpec) -> dict[str, Column]:
    return {
        "last_purchase": F.max("last_purchase").over(window),
        "frequency": F.sum("frequency").over(window),
        "spend_micros": F.sum("spend_micros").over(window),
    }


def _previous_label() -> Column:
    return F.lag("segment_label").over(
        Window.partitionBy("customer_id").orderBy("as_of")
    )


def aggregate_monthly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate and materialize totals per customer for each ``month`` with purchases."""
    return materialize(aggregate_purchases(lines, line_month()))


def build_monthly_snapshots(
    monthly: DataFrame, churn_days: int, thresholds: Thresholds
) -> DataFrame:
    """Build each customer's start-of-month features and label from ``aggregate_monthly_totals``."""
    month_window = Window.partitionBy("customer_id").orderBy("month")
    # Running totals are valid from the following month up to the start of the next purchase month.
    running_totals = monthly.select(
        "customer_id",
        F.add_months("month", 1).alias("holds_from"),
        F.coalesce(F.lead("month").over(month_window), report_date(monthly)).alias(
            "holds_until"
        ),
        *(total.alias(name) for name, total in _window_totals(month_window).items()),
    )
    as_of = F.explode(monthly_sequence("holds_from", "holds_until"))
    return _build_snapshots(running_totals, as_of, churn_days, thresholds)


def build_latest_snapshot(
    monthly: DataFrame, churn_days: int, thresholds: Thresholds
) -> DataFrame:
    """Build the latest month of ``build_monthly_snapshots`` without computing earlier months."""
    totals = monthly.groupBy("customer_id").agg(*rollup_total_aggs())
    return _build_snapshots(totals, report_date(monthly), churn_days, thresholds)


def _build_snapshots(
    totals: DataFrame, as_of: Column, churn_days: int, thresholds: Thresholds
) -> DataFrame:
    return with_rfm_features(totals, as_of, churn_days).select(
        "customer_id",
        "as_of",
        *RFM,
        "is_churned",
        segment_label(thresholds).alias("segment_label"),
    )


def build_label_periods(snapshots: DataFrame) -> DataFrame:
    """Collapse a customer's consecutive snapshots with the same label into one SCD Type 2 row."""
    valid_to = F.lead("as_of").over(Window.partitionBy("customer_id").orderBy("as_of"))
    return (
        snapshots.withColumn("previous_label", _previous_label())
        .filter(~F.equal_null("segment_label", "previous_label"))
        .select(
            "customer_id",
            F.col("as_of").alias("valid_from"),
            valid_to.alias("valid_to"),
            "segment_label",
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def merge_label_periods(periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge newer snapshots into stored periods, closing and opening periods where labels change.

    Each period is represented by its first snapshot, so merging a month is idempotent.
    """
    period_starts = periods.select(
        "customer_id", F.col("valid_from").alias("as_of"), "segment_label"
    )
    return build_label_periods(
        period_starts.unionByName(snapshots.select(*period_starts.columns))
    )


def count_label_transitions(snapshots: DataFrame) -> DataFrame:
    """Count customers per label transition at each snapshot."""
    from_label_window = Window.partitionBy("as_of", "from_label")
    return (
        snapshots.withColumn(
            "from_label", F.coalesce(_previous_label(), F.lit(NO_LABEL))
        )
        .groupBy("as_of", "from_label", F.col("segment_label").alias("to_label"))
        .agg(F.count("*").alias("customer_count"))
        .withColumn(
            "share",
            F.col("customer_count") / F.sum("customer_count").over(from_label_window),
        )
    )


def compute_drift_from_latest(snapshots: DataFrame) -> DataFrame:
    """Compute distribution drift from the latest snapshot, per snapshot and feature.

    Values are grouped into log2 bins. ``drift`` is the total variation distance: the share of
    customers who would have to change bins for the two distributions to match.
    """
    value = F.col("value")
    bin_index = (F.signum(value) * F.floor(F.log2(F.abs(value) + 1))).alias("band")
    # Pre-aggregate so that the windows below process only a few rows per month.
    histogram = (
        snapshots.select("as_of", *(F.col(name).cast("double") for name in RFM))
        .unpivot("as_of", list(RFM), "feature", "value")
        .filter(value.isNotNull())
        .groupBy("as_of", "feature", bin_index)
        .agg(F.count("*").alias("customers"), F.sum(value).alias("total"))
    )
    share = F.col("customers") / F.sum("customers").over(
        Window.partitionBy("feature", "as_of")
    )
    is_latest = F.col("as_of") == F.max("as_of").over(Window.partitionBy("feature"))
    latest_share = F.max(F.when(F.col("is_newest"), F.col("share")).otherwise(0))
    return (
        histogram.withColumns({"is_newest": is_latest, "share": share})
        .withColumn(
            "share_now", latest_share.over(Window.partitionBy("feature", "band"))
        )
        .groupBy("as_of", "feature")
        .agg(
            F.sum("customers").alias("customer_count"),
            (F.sum("total") / F.sum("customers")).alias("mean"),
            F.sum(F.greatest(F.col("share") - F.col("share_now"), F.lit(0))).alias(
                "drift"
            ),
        )
    )


def aggregate_revenue_by_label(
    lines: DataFrame, churn_days: int, thresholds: Thresholds
) -> DataFrame:
    """Aggregate weekly revenue by each customer's label as of the start of the purchase month."""
    prior_months_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("month"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    purchases = aggregate_purchases(lines, line_month(), line_week()).select(
        "customer_id",
        "month",
        "week_start",
        "line_count",
        F.col("spend_micros").alias("micros"),
        *(
            total.alias(name)
            for name, total in _window_totals(prior_months_window).items()
        ),
    )
    label = F.when(F.isnull("last_purchase"), NO_LABEL).otherwise(
        segment_label(thresholds)
    )
    return (
        with_rfm_features(purchases, F.col("month"), churn_days)
        .groupBy("customer_id", "week_start", label.alias("segment_label"))
        .agg(F.sum("line_count").alias("line_count"), F.sum("micros").alias("micros"))
        .groupBy("week_start", "segment_label")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("line_count").alias("line_count"),
            micros_to_rounded_amount(F.sum("micros")).alias("revenue"),
        )
    )
