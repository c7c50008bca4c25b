"""Revenue and demand time series, overall and by country, segment and product."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import returns, series
from tillsight.operators.cleaning import clean_sales_and_returns
from tillsight.operators.snapshots import aggregate_revenue_by_label
from tillsight.plans.inputs import load_clean, load_raw
from tillsight.runtime import materialize
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.workspace import Workspace

WEEKLY_TABLE = "weekly_revenue"


def store_weekly_revenue(workspace: Workspace, clean: DataFrame) -> DataFrame:
    """Aggregate the clean table into weekly revenue and write the result."""
    return workspace.write(WEEKLY_TABLE, series.aggregate_weekly_revenue(clean))


def weekly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum revenue by week (starting Monday), omitting weeks without sales.

    Reads the clean table and overwrites ``weekly_revenue``.
    """
    weekly_totals = store_weekly_revenue(
        Workspace(spark, out_dir), load_clean(spark, data_dir)
    )
    return weekly_totals.orderBy("week_start")


def net_weekly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum weekly revenue net of returns, attributing each return to the original sale's week.

    Unmatched returns are reported in their own week and never subtracted. Overwrites
    ``net_weekly_revenue`` and ``return_matches``, which holds every matched return-sale pair.
    """
    workspace = Workspace(spark, out_dir)
    lines = materialize(
        clean_sales_and_returns(load_raw(spark, data_dir), ["stock_code"])
    )
    matches = workspace.write("return_matches", returns.match_returns(lines))
    weekly_totals = workspace.write(
        "net_weekly_revenue", returns.compute_weekly_net_revenue(lines, matches)
    )
    return weekly_totals.orderBy("week_start")


def country_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly revenue series per country, up to the dataset's latest sale."""
    return series.build_dense_weekly_revenue(
        load_clean(spark, data_dir, "country"), "country"
    )


def segment_weekly_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum weekly revenue by each customer's segment label at the start of the sale's month."""
    return aggregate_revenue_by_label(
        load_clean(spark, data_dir), settings.churn_days, settings.thresholds
    )


def product_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and revenue per product and week, with the product's most frequent description."""
    return series.aggregate_weekly_product_sales_with_description(
        load_clean(spark, data_dir, "stock_code", "description")
    )


def demand_calendar_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's sales uplift on weekends and on the first day of the month."""
    return series.compute_calendar_uplift(load_clean(spark, data_dir, "stock_code"))


def forecast_date_spine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extend each product's weekly revenue history with daily rows for the forecast horizon."""
    weekly_sales = series.aggregate_weekly_product_sales(
        load_clean(spark, data_dir, "stock_code")
    )
    history = weekly_sales.withColumnsRenamed({"week_start": "ds", "revenue": "y"})
    return series.with_future_days(history, ["stock_code"], settings.forecast_days)
