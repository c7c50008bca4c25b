"""Approximate distinct counts and quantiles for large customer bases using bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import weekly_sequence, utc_date, week_start
from tillsight.operators.features import RFM
from tillsight.runtime import materialize

# Exact up to 2^14 customers, and with a standard error of 0.8% beyond.
SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 10_000
ALL_SEGMENTS_LABEL = "All"


def estimate_weekly_customer_counts(lines_df: DataFrame, churn_days: int) -> DataFrame:
    """Return weekly line counts and estimated counts of buying and active customers.

    A customer is active if they purchased in the ``churn_days`` up to the end of the week.
    Sketches are built once, then merged into every week they cover. Theta sketches give the same
    estimate regardless of row order.
    """
    day = utc_date("invoice_date")
    # The last week whose following Monday is at most churn_days after the purchase.
    active_until = week_start(F.date_add(day, churn_days - 7))
    sketches_df = materialize(
        lines_df.groupBy(
            week_start(day).alias("bought_in"), active_until.alias("active_until")
        ).agg(
            F.count("*").alias("lines"),
            F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )
    week = F.col("week_start")
    is_purchase_week = week == F.col("bought_in")

    def estimate_customers_where(condition: Column) -> Column:
        merged_sketch = F.theta_union_agg(
            F.when(condition, F.col("customers")), SKETCH_BITS
        )
        return F.theta_sketch_estimate(merged_sketch)

    covered_weeks = weekly_sequence(
        "bought_in", F.greatest("bought_in", "active_until")
    )
    counts_df = (
        sketches_df.withColumn("week_start", F.explode(covered_weeks))
        .groupBy("week_start")
        .agg(
            F.sum(F.when(is_purchase_week, F.col("lines"))).alias("line_count"),
            estimate_customers_where(is_purchase_week).alias("buying_customers"),
            estimate_customers_where(week <= F.col("active_until")).alias(
                "active_customers"
            ),
        )
    )
    week_spine_df = sketches_df.select(
        F.explode(weekly_sequence(F.min("bought_in"), F.max("bought_in"))).alias(
            "week_start"
        )
    )
    return week_spine_df.join(counts_df, "week_start", "left").fillna(0)


def estimate_feature_quantiles(customers_df: DataFrame) -> DataFrame:
    """Estimate feature quantiles per ``segment_label`` and overall, within 0.01% rank error."""
    segment_features_df = customers_df.select(
        F.explode(F.array("segment_label", F.lit(ALL_SEGMENTS_LABEL))).alias(
            "segment_label"
        ),
        *(F.col(name).cast("double") for name in RFM),
    )
    quantile_levels = [percent / 100 for percent in PERCENTILES]
    return (
        segment_features_df.unpivot("segment_label", list(RFM), "feature", "value")
        .filter(F.isnotnull("value"))
        .groupBy("segment_label", "feature")
        .agg(
            F.lit(list(PERCENTILES)).alias("percent"),
            F.count("*").alias("value_count"),
            F.percentile_approx("value", quantile_levels, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select(
            "segment_label",
            "feature",
            "value_count",
            F.inline(F.arrays_zip("percent", "estimate")),
        )
        .select("segment_label", "feature", "percent", "value_count", "estimate")
    )
