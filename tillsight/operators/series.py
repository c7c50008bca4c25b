"""Build revenue and demand time series.

Lines are pre-aggregated per series and day or week, so the length of a series is bounded by the
date range, regardless of how many lines its country or product has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import (
    day_type,
    day_type_counts,
    weekly_sequence,
    utc_date,
    week_start,
)
from tillsight.functions.money import (
    micros_to_amount,
    line_micros,
    micros_to_rounded_amount,
)
from tillsight.runtime import materialize


def line_week() -> Column:
    """Return the Monday of a line's invoice week as ``week_start``."""
    return week_start(utc_date("invoice_date")).alias("week_start")


def aggregate_weekly_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate additive weekly totals: line count, units and revenue in micros."""
    return lines.groupBy(*keys, line_week()).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_micros()).alias("micros"),
        utc_date(F.max("invoice_date")).alias("last_day"),
    )


def aggregate_weekly_revenue(lines: DataFrame) -> DataFrame:
    """Return the revenue for each week that has lines."""
    return aggregate_weekly_totals(lines).select(
        "week_start", micros_to_amount(F.col("micros")).alias("revenue")
    )


def build_dense_weekly_revenue(lines: DataFrame, key: str) -> DataFrame:
    """Return zero-filled weekly revenue per ``key``, from its first week to the table's last."""
    weekly = materialize(aggregate_weekly_totals(lines, key).drop("units", "last_day"))
    next_sale_week = F.lead("week_start").over(
        Window.partitionBy(key).orderBy("week_start")
    )
    fill_until = F.coalesce(
        F.date_sub(next_sale_week, 7), weekly.select(F.max("week_start")).scalar()
    )

    def zero_fill_gaps(value: Column) -> Column:
        return F.zeroifnull(F.when(F.col("week") == F.col("week_start"), value))

    return (
        weekly.filter(F.isnotnull(key))
        .withColumn("until", fill_until)
        .withColumn("week", F.explode(weekly_sequence("week_start", "until")))
        .select(
            key,
            F.col("week").alias("week_start"),
            zero_fill_gaps(F.col("line_count")).alias("line_count"),
            zero_fill_gaps(micros_to_rounded_amount(F.col("micros"))).alias("revenue"),
        )
    )


def aggregate_weekly_product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate units and revenue per product for each week with sales."""
    return aggregate_weekly_totals(
        lines.filter(F.isnotnull("stock_code")), "stock_code"
    ).select(
        "stock_code",
        "week_start",
        "units",
        micros_to_rounded_amount(F.col("micros")).alias("revenue"),
    )


def compute_weighted_mode(counts: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the non-null mode per key, weighted by ``line_count``; ties use the smallest value."""
    return (
        counts.filter(F.isnotnull(value_col))
        .groupBy(key, value_col)
        .agg(F.sum("line_count").alias("line_count"))
        .groupBy(key)
        .agg(
            F.min(F.struct(-F.col("line_count"), value_col))[value_col].alias(value_col)
        )
    )


def aggregate_weekly_product_sales_with_description(lines: DataFrame) -> DataFrame:
    """Return ``aggregate_weekly_product_sales`` with each product's most frequent description."""
    product_lines = lines.filter(F.isnotnull("stock_code"))
    weekly = materialize(
        aggregate_weekly_totals(product_lines, "stock_code", "description").drop(
            "last_day"
        )
    )
    return (
        weekly.groupBy("stock_code", "week_start")
        .agg(
            F.sum("units").alias("units"),
            micros_to_rounded_amount(F.sum("micros")).alias("revenue"),
        )
        .join(
            compute_weighted_mode(weekly, "stock_code", "description"),
            "stock_code",
            "left",
        )
        .select("stock_code", "week_start", "description", "units", "revenue")
    )


def aggregate_daily_units(lines: DataFrame, key: str) -> DataFrame:
    """Aggregate units (``y``) per key for each day (``ds``) with sales, including null keys."""
    return _aggregate_daily(lines, key, F.sum("quantity"))


def aggregate_daily_revenue(lines: DataFrame, key: str) -> DataFrame:
    """Like ``aggregate_daily_units``, but for revenue. Lines without a price contribute 0."""
    return _aggregate_daily(
        lines, key, F.zeroifnull(micros_to_amount(F.sum(line_micros())))
    )


def _aggregate_daily(lines: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    return lines.groupBy(key, utc_date("invoice_date").alias("ds")).agg(
        agg_expr.alias("y")
    )


def compute_calendar_uplift(lines: DataFrame) -> DataFrame:
    """Compute each product's units per day by day type, and the uplift relative to weekdays.

    Days without sales are included. They are counted arithmetically rather than generated as rows.
    """
    day = utc_date("invoice_date")
    day_counts = day_type_counts(F.col("first_day"), F.col("last_day"))
    products = (
        lines.filter(F.isnotnull("stock_code"))
        .select("stock_code", "quantity", day.alias("day"), day_type(day).alias("kind"))
        .groupBy("stock_code")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *(
                F.sum(
                    F.when(F.col("kind") == kind, F.col("quantity")).otherwise(0)
                ).alias(kind)
                for kind in day_counts
            ),
        )
    )
    day_type_structs = [
        F.struct(
            F.lit(kind).alias("day_type"),
            days.alias("day_count"),
            F.col(kind).alias("units"),
        )
        for kind, days in day_counts.items()
    ]
    weekday_rate = F.try_divide("weekday", day_counts["weekday"])
    rate = F.try_divide("units", "day_count")
    return (
        products.select(
            "stock_code",
            weekday_rate.alias("weekday_rate"),
            F.inline(F.array(*day_type_structs)),
        )
        .filter(F.col("day_count") > 0)
        .withColumns(
            {"units_per_day": rate, "uplift": F.try_divide(rate, "weekday_rate")}
        )
        .drop("weekday_rate")
    )


def with_future_days(
    series: DataFrame, keys: Sequence[str], horizon_days: int
) -> DataFrame:
    """Extend each ``ds``/``y`` series by ``horizon_days`` past its own last date."""
    is_last = F.col("ds") == F.max("ds").over(Window.partitionBy(*keys))
    days_ahead = F.col("days_ahead")
    return (
        series.withColumn("reach", F.when(is_last, horizon_days).otherwise(0))
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(0), "reach")))
        .select(
            *keys,
            F.date_add("ds", days_ahead).alias("ds"),
            F.when(days_ahead == 0, F.col("y")).alias("y"),
            (days_ahead > 0).alias("is_future"),
        )
    )
