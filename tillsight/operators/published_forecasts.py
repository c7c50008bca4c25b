"""Serve and evaluate product forecasts that were previously published as files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import micros_to_rounded_amount
from tillsight.operators.forecasting import compute_forecast_errors
from tillsight.operators.joins import semi_join
from tillsight.operators.series import aggregate_weekly_totals
from tillsight.runtime import materialize
from tillsight.sources.forecast_csv import (
    FORECAST_VALUES,
    select_forecast_points,
    parse_forecast_lines,
)


def get_latest_forecasts(files: DataFrame) -> DataFrame:
    """Return the forecast points from each product's most recently issued readable file.

    Ties go to the largest file name. Older files are parsed only if the latest yields no points.
    """
    latest_points = materialize(_parse_points(_filter_latest_files(files)))
    missing_products = materialize(
        files.select("stock_code").subtract(latest_points.select("stock_code"))
    )
    fallback_points = _filter_latest_files(
        materialize(_parse_points(semi_join(files, missing_products)))
    )
    return latest_points.unionByName(fallback_points).select(
        "stock_code", "ds", "file_name", *FORECAST_VALUES
    )


def compute_errors_per_file(points: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each file's forecast errors over completed weeks that began after its issue date."""
    weekly = materialize(
        aggregate_weekly_totals(lines, "stock_code").drop("line_count", "units")
    )
    actuals = weekly.select(
        "stock_code",
        F.col("week_start").alias("ds"),
        micros_to_rounded_amount(F.col("micros")).alias("y"),
    )
    has_ended = F.date_add("ds", 6) <= weekly.select(F.max("last_day")).scalar()
    eligible_points = points.filter(
        (F.weekday("ds") == 0) & (F.col("ds") > F.col("issued_on")) & has_ended
    )
    joined = eligible_points.join(actuals, ["stock_code", "ds"], "left").fillna(
        {"y": 0.0}
    )
    return compute_forecast_errors(joined, ["file_name", "stock_code"])


def _parse_points(files: DataFrame) -> DataFrame:
    return select_forecast_points(parse_forecast_lines(files))


def _filter_latest_files(df: DataFrame) -> DataFrame:
    latest_file = F.max(F.struct("issued_on", "file_name"))["file_name"].alias(
        "file_name"
    )
    # Join on the file name, not the product, to avoid skew from products with very many files.
    return semi_join(
        df, materialize(df.groupBy("stock_code").agg(latest_file)[["file_name"]])
    )
