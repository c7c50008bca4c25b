"""Cohort retention, reactivation rates and expected losses from churn.

Lines are first aggregated by day or month, which bounds the size of each customer's window.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import utc_date
from tillsight.functions.money import micros_to_rounded_amount
from tillsight.operators.features import aggregate_purchases, report_date
from tillsight.operators.snapshots import line_month
from tillsight.runtime import materialize


def compute_cohort_activity(lines: DataFrame) -> DataFrame:
    """Compute active customers, revenue and retention by first-purchase month and cohort age."""
    cohort_age = F.months_between("month", "cohort").cast("int").alias("months_since")
    # Every customer is active in their first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        aggregate_purchases(lines, line_month())
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", cohort_age)
        .agg(
            F.count("*").alias("active_customers"),
            micros_to_rounded_amount(F.sum("spend_micros")).alias("revenue"),
        )
        .withColumns(
            {
                "cohort_size": cohort_size,
                "retention": F.col("active_customers") / cohort_size,
            }
        )
    )


def compute_inactivity_outcomes(
    lines: DataFrame, thresholds: Iterable[int]
) -> DataFrame:
    """Count inactivity gaps longer than each threshold in days, by whether the customer returned."""
    next_purchase = F.lead("last_purchase").over(
        Window.partitionBy("customer_id").orderBy("last_purchase")
    )
    gaps = materialize(
        lines.select("customer_id", utc_date("invoice_date").alias("last_purchase"))
        .distinct()
        .withColumn("returned_on", next_purchase)
        .groupBy("last_purchase", "returned_on")
        .count()
    )
    inactive_days = F.datediff(
        F.coalesce("returned_on", report_date(gaps)), "last_purchase"
    )

    def count_long_gaps(condition: Column) -> Column:
        exceeds_threshold = F.col("days") > F.col("churn_days")
        return F.sum(F.when(exceeds_threshold & condition, F.col("count")).otherwise(0))

    return (
        gaps.withColumn("days", inactive_days)
        .withColumn("churn_days", F.explode(F.lit(sorted(thresholds))))
        .groupBy("churn_days")
        .agg(
            count_long_gaps(F.isnotnull("returned_on")).alias("returned"),
            count_long_gaps(F.isnull("returned_on")).alias("still_silent"),
        )
        .withColumn(
            "return_share", F.expr("try_divide(returned, returned + still_silent)")
        )
    )


def compute_expected_losses(scored_customers: DataFrame) -> DataFrame:
    """Total customers and spend per cluster and label, raw and weighted by ``churn_probability``."""
    return scored_customers.groupBy("cluster", "segment_label").agg(
        F.count("*").alias("customer_count"),
        F.sum("churn_probability").alias("expected_leavers"),
        F.sum("monetary").alias("spend"),
        F.sum(F.col("monetary") * F.col("churn_probability")).alias("spend_at_risk"),
    )
