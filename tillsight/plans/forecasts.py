"""Forecast revenue and demand, run backtests and serve published forecasts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import forecasting
from tillsight.operators.forecasting import (
    TOTAL_REVENUE_SPEC,
    WEEKLY_REVENUE_SPEC,
    fit_models,
)
from tillsight.operators.ordering import MAX_PERIOD_DAYS, plan_orders, with_stock
from tillsight.operators.published_forecasts import (
    compute_errors_per_file,
    get_latest_forecasts,
)
from tillsight.operators.series import (
    aggregate_daily_revenue,
    aggregate_daily_units,
    build_dense_weekly_revenue,
    aggregate_weekly_revenue,
)
from tillsight.plans.inputs import load_clean
from tillsight.plans.sales import WEEKLY_TABLE
from tillsight.runtime import materialize, run_concurrently
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import forecast_csv
from tillsight.sources.forecast_csv import FORECAST_VALUES
from tillsight.sources.run_store import MetricPoint, RunStore
from tillsight.sources.tables import read_table, read_table_or_empty, table_path
from tillsight.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Two years of history are needed to separate yearly seasonality from the trend.
SEASONAL_WEEKS = 104
ERROR_METRICS = ("mae", "rmse", "mape", "coverage")
COUNTRY_KEYS = ["country"]


def store_revenue_forecast(workspace: Workspace, settings: Settings) -> DataFrame:
    """Fit and save a model of the stored weekly series, log the run and write the forecast CSV."""
    params = {"model_type": "AdditiveTrendSeason", "periods": settings.forecast_days}
    with RunStore(workspace).tracking("Revenue_Forecast", **params) as run:
        weekly_series = _as_series(workspace.read(WEEKLY_TABLE))
        # Materialize so the optimizer cannot fold the constant join key and produce a cross join.
        total_series = materialize(weekly_series.withColumn("series", F.lit("total")))
        model = _save_models(
            workspace,
            "revenue",
            fit_models(total_series, ["series"], TOTAL_REVENUE_SPEC),
        )
        run.artifacts["model"] = table_path(
            workspace.models.root, "revenue_forecast_models"
        )
        predictions = forecasting.forecast_with_history(
            total_series, model, ["series"], settings.forecast_days, step_days=1
        )
        forecast = workspace.write("revenue_forecast", predictions.drop("series"))
        fit_errors, _ = run_concurrently(
            workspace.spark,
            forecasting.compute_forecast_errors(forecast, []).first,
            lambda: forecast_csv.write_forecast_csv(workspace, forecast),
        )
        log.info("The revenue forecast fits its history with %s.", fit_errors.asDict())
        run.points += [
            MetricPoint(f"fit/{name}", fit_errors[name]) for name in ERROR_METRICS
        ]
    return forecast


def forecast_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast total weekly revenue at daily steps, with an 80% prediction interval.

    Day-of-week seasonality is omitted because it cannot be estimated from weekly data. The
    forecast is also written as CSV to ``revenue_forecast_csv``.
    """
    workspace = Workspace(spark, out_dir)
    workspace.write(WEEKLY_TABLE, aggregate_weekly_revenue(load_clean(spark, data_dir)))
    return store_revenue_forecast(workspace, settings).orderBy("ds")


def forecast_country_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast weekly revenue with one model per country and write ``country_forecasts``."""
    workspace = Workspace(spark, out_dir)
    series = _load_country_series(spark, data_dir)
    models = _save_models(
        workspace, "country", fit_models(series, COUNTRY_KEYS, WEEKLY_REVENUE_SPEC)
    )
    forecasts = forecasting.forecast_with_history(
        series, models, COUNTRY_KEYS, settings.forecast_weeks, step_days=7
    )
    return workspace.write("country_forecasts", forecasts)


def forecast_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast daily revenue per country, with the day-of-week seasonality lost in weekly totals.

    Writes ``daily_revenue_forecasts``.
    """
    workspace = Workspace(spark, out_dir)
    daily_revenue = aggregate_daily_revenue(
        load_clean(spark, data_dir, "country"), "country"
    )
    models = _save_models(
        workspace, "daily", forecasting.fit_daily_models(daily_revenue, "country")
    )
    forecasts = forecasting.forecast_daily(models, "country", settings.forecast_days)
    return workspace.write("daily_revenue_forecasts", forecasts)


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest each country's forecast on its held-out final weeks, alongside a mean baseline.

    Errors and interval coverage per country are written to ``backtest_errors``.
    """
    workspace = Workspace(spark, out_dir)
    eligible_series = _load_country_series(
        spark, data_dir, SEASONAL_WEEKS + settings.forecast_weeks
    )
    series = forecasting.with_holdout(
        eligible_series, COUNTRY_KEYS, settings.forecast_weeks
    )
    is_holdout = F.col("horizon") > 0
    models = fit_models(series.filter(~is_holdout), COUNTRY_KEYS, WEEKLY_REVENUE_SPEC)
    predictions = forecasting.predict(
        forecasting.join_history_to_models(
            series.filter(is_holdout), models, COUNTRY_KEYS
        )
    )
    backtest_df = workspace.write(
        "backtest",
        predictions.select(
            "country", "ds", "horizon", "y", "baseline", *FORECAST_VALUES
        ),
    )
    workspace.write(
        "backtest_errors",
        forecasting.compute_forecast_errors(backtest_df, COUNTRY_KEYS),
    )
    return backtest_df


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's weekly revenue into trend, yearly seasonality and remainder."""
    series = _load_country_series(spark, data_dir, SEASONAL_WEEKS)
    models = fit_models(series, COUNTRY_KEYS, WEEKLY_REVENUE_SPEC)
    return forecasting.predict(
        forecasting.join_history_to_models(series, models, COUNTRY_KEYS)
    ).selectExpr(
        "country", "ds", "y", "trend", "yearly", "y - trend - yearly AS remainder"
    )


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which a country's revenue deviates sharply from its trend and seasonality.

    These outliers can indicate missing data loads or one-off orders.
    """
    return forecasting.detect_outliers(
        _load_country_series(spark, data_dir), COUNTRY_KEYS, WEEKLY_REVENUE_SPEC
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each product's daily units with calendar effects and write ``product_forecasts``."""
    workspace = Workspace(spark, out_dir)
    models = _fit_product_models(workspace, data_dir)
    forecasts = forecasting.forecast_daily(models, "stock_code", settings.forecast_days)
    return workspace.write("product_forecasts", forecasts)


def plan_product_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Plan how many boxes of each product to order before every weekend and first of the month.

    Box sizes and opening stock come from the optional ``product_stock`` input table, and safety
    stock is based on the configured service level. Writes ``order_plan``.
    """
    workspace = Workspace(spark, out_dir)
    models = _fit_product_models(workspace, data_dir)
    # The last order period may start on the horizon's final day, so forecast through its end.
    horizon_days = settings.forecast_days + MAX_PERIOD_DAYS - 1
    forecasts = forecasting.forecast_daily(models, "stock_code", horizon_days)
    stock = read_table_or_empty(spark, data_dir, "product_stock")
    products = with_stock(
        models.select("stock_code", "noise"), stock, settings.units_per_box
    )
    return workspace.write(
        "order_plan", plan_orders(forecasts, products, settings.service_level)
    )


def read_forecast_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all published forecasts into one table; quarantine bad lines in ``forecast_rejects``."""
    parsed_lines = materialize(_parse_published_forecasts(spark, data_dir))
    rejected_lines = forecast_csv.select_rejected_forecast_lines(parsed_lines)
    Workspace(spark, out_dir).quarantine("forecast_rejects", rejected_lines)
    return forecast_csv.select_forecast_points(parsed_lines)


def latest_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each product's latest parseable forecast to ``latest_forecasts``."""
    forecasts = get_latest_forecasts(read_table(spark, data_dir, "forecast_files"))
    return Workspace(spark, out_dir).write("latest_forecasts", forecasts)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published forecast with the product's actual revenue."""
    points = forecast_csv.select_forecast_points(
        _parse_published_forecasts(spark, data_dir)
    )
    return compute_errors_per_file(points, load_clean(spark, data_dir, "stock_code"))


def _parse_published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_csv.parse_forecast_lines(
        read_table(spark, data_dir, "forecast_files")
    )


def _as_series(weekly_revenue: DataFrame) -> DataFrame:
    return weekly_revenue.withColumnsRenamed({"week_start": "ds", "revenue": "y"})


def _load_country_series(
    spark: SparkSession, data_dir: str, fewest_weeks: int = 1
) -> DataFrame:
    weekly_revenue = build_dense_weekly_revenue(
        load_clean(spark, data_dir, "country"), "country"
    )
    series = _as_series(weekly_revenue).select("country", "ds", "y")
    return materialize(
        forecasting.filter_by_min_length(series, COUNTRY_KEYS, fewest_weeks)
    )


def _fit_product_models(workspace: Workspace, data_dir: str) -> DataFrame:
    daily_units = aggregate_daily_units(
        load_clean(workspace.spark, data_dir, "stock_code"), "stock_code"
    )
    return _save_models(
        workspace, "product", forecasting.fit_daily_models(daily_units, "stock_code")
    )


def _save_models(
    workspace: Workspace, table_prefix: str, models: DataFrame
) -> DataFrame:
    """Save one model per series and quarantine series that are too short to fit."""
    saved_models = workspace.models.write(f"{table_prefix}_forecast_models", models)
    workspace.quarantine(
        f"{table_prefix}_series_too_short", forecasting.get_skipped_series(saved_models)
    )
    return saved_models
