"""Test forecasts for least-squares fit, recovery of synthetic effects, and holdout accuracy."""

import math
import shutil
from datetime import date, timedelta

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
from tillsight.operators import forecasting
from tillsight.operators.forecasting import DAILY_DEMAND_SPEC, WEEKLY_REVENUE_SPEC
from tillsight.operators.ordering import peak_start, plan_orders, with_stock
from tillsight.plans import forecasts, tracking
from tillsight.runtime import create_literal_df
from tillsight.sources.forecast_csv import read_forecast_csv
from tillsight.sources.schemas import TABLE_SCHEMAS
from tillsight.sources.workspace import Workspace

SERIES_SCHEMA = "stock_code string, ds date, y double"
KEYS = ["stock_code"]
MONDAY = date(2021, 1, 4)


def to_day_ordinals(pdf):
    return np.array([day.toordinal() for day in pdf.ds], dtype=float)


def build_fourier_terms(pdf):
    angles = np.outer(to_day_ordinals(pdf), np.arange(1, 11)) * math.tau / 365.25
    return np.hstack([np.sin(angles), np.cos(angles)])


def compute_least_squares_error(design, values):
    return np.square(
        values - design @ np.linalg.lstsq(design, values, rcond=None)[0]
    ).sum()


def compute_trend_seasonal_error(pdf):
    days = to_day_ordinals(pdf)
    design = np.column_stack(
        [np.ones(len(days)), days - days.mean(), build_fourier_terms(pdf)]
    )
    return compute_least_squares_error(design, pdf.y.to_numpy())


def coverage(pdf):
    return pdf.y.between(pdf.yhat_lower, pdf.yhat_upper).mean()


def assert_forecast_within_bounds(pdf):
    assert np.isfinite(pdf[["yhat_lower", "yhat", "yhat_upper"]]).all(axis=None)
    assert pdf.yhat.between(pdf.yhat_lower, pdf.yhat_upper).all()


def test_revenue_forecast_fits_and_is_published(spark, medium_dir, out_dir):
    result_df = forecasts.forecast_revenue(spark, medium_dir, out_dir)
    pdf = result_df.toPandas()
    history = pdf[pdf.y.notna()]
    future = pdf[pdf.y.isna()]
    expected_history = run_reference_sql(medium_dir, "weekly_revenue").rename_columns(
        ["ds", "y"]
    )
    assert_same_rows(result_df.select("ds", "y").dropna(), expected_history)
    assert list(future.ds) == [
        history.ds.max() + timedelta(day) for day in range(1, 91)
    ]
    assert_forecast_within_bounds(pdf)
    assert np.square(
        history.y - history.yhat
    ).sum() <= 1.001 * compute_trend_seasonal_error(history)
    assert 0.75 <= coverage(history) <= 0.85
    assert history.y.min() < future.yhat.mean() < history.y.max()
    interval_widths = (pdf.yhat_upper - pdf.yhat_lower).round(6)
    for idx in future.index:
        later_at_or_above = future[
            (future.index > idx) & (future.yhat >= future.yhat[idx])
        ]
        assert (interval_widths[later_at_or_above.index] >= interval_widths[idx]).all()
        assert interval_widths[idx] >= interval_widths[history.index].max()

    assert_same_rows(read_forecast_csv(Workspace(spark, out_dir)), result_df.drop("y"))
    assert tracking.build_run_table(spark, f"{out_dir}/run_store").first().model_type
    saved_models_df = stored(spark, f"{out_dir}/models", "revenue_forecast_models")
    reproduced_df = forecasting.predict(
        forecasting.expand_future_dates(saved_models_df, 90)
    )
    assert_same_rows(
        reproduced_df["ds", "yhat"], result_df.filter("y IS NULL")["ds", "yhat"]
    )


@pytest.mark.parametrize(("weeks", "rows"), [(1, 0), (2, 92), (5, 95)])
def test_short_history_yields_bounded_or_empty_forecast(spark, tmp_path, weeks, rows):
    sales = [
        make_sale(
            when=f"{MONDAY + timedelta(weeks=week)} 10:00:00",
            unit_price=100.0 + week % 2,
        )
        for week in range(weeks)
    ]
    null_price_sale = make_sale(when="2022-01-03 10:00:00", unit_price=None)
    data_dir = write_tables(tmp_path, transactions_raw=[*sales, null_price_sale])
    forecast = forecasts.forecast_revenue(spark, data_dir).toPandas()
    assert len(forecast) == rows
    assert forecast.yhat.between(85, 115).all()


def test_thirty_week_history_fits_bounded_yearly_seasonality(spark, tmp_path, out_dir):
    prices = 1000 + np.random.default_rng(2).normal(0, 150, 30)
    sales = [
        make_sale(when=f"{MONDAY + timedelta(weeks=week)} 10:00:00", unit_price=price)
        for week, price in enumerate(prices)
    ]
    data_dir = write_tables(tmp_path, transactions_raw=sales)
    forecast = forecasts.forecast_revenue(spark, data_dir, out_dir).toPandas()
    terms = (
        stored(spark, f"{out_dir}/models", "revenue_forecast_models")
        .first()
        .yearly_terms
    )
    assert len(terms) == 20 and all(terms)
    assert forecast.yhat.between(prices.min(), prices.max()).all()


def test_country_models_are_saved_and_short_series_reported(spark, tmp_path, out_dir):
    days = {"Arland": ["01-01", "01-08", "01-15"], "Newland": ["01-15"]}
    sales = [
        make_sale(when=f"2024-{day} 10:00:00", country=name)
        for name in days
        for day in days[name]
    ]
    data_dir = write_tables(tmp_path, transactions_raw=sales)
    future_df = forecasts.forecast_country_revenue(spark, data_dir, out_dir).filter(
        "y IS NULL"
    )
    saved_models_df = stored(spark, f"{out_dir}/models", "country_forecast_models")
    reproduced_df = forecasting.predict(
        forecasting.expand_future_dates(saved_models_df, 13, 7)
    )
    assert_same_rows(
        reproduced_df.select(future_df.drop("y").columns), future_df.drop("y")
    )
    short_series_df = stored(spark, out_dir, "country_series_too_short")
    assert_same_rows(short_series_df, [("Newland", 1, "fewer than two dates")])


def make_noisy_seasonal_series(num_series):
    """Generate three-year weekly series with a 3x autumn peak and multiplicative noise."""
    weeks = np.arange(156)
    rng = np.random.default_rng(3)
    level = 1000 + 3 * weeks + 2500 * np.exp(-np.square((weeks % 52 - 44) / 6))
    values = level * rng.lognormal(0, 0.25, (num_series, 156))
    return [
        (str(series_id), MONDAY + timedelta(weeks=week), value)
        for (series_id, week), value in np.ndenumerate(values)
    ]


def test_prediction_intervals_maintain_coverage_in_peak_season(spark):
    series_df = create_literal_df(spark, make_noisy_seasonal_series(30), SERIES_SCHEMA)
    is_train = F.col("ds") < MONDAY + timedelta(weeks=143)
    models_df = forecasting.fit_models(
        series_df.filter(is_train), KEYS, WEEKLY_REVENUE_SPEC
    )
    holdout_df = forecasting.predict(
        forecasting.join_history_to_models(series_df.filter(~is_train), models_df, KEYS)
    )
    assert 0.7 < coverage(holdout_df.toPandas()) < 0.9


def test_detects_full_and_partial_revenue_drops_in_noisy_series(spark):
    drop_factors = {MONDAY + timedelta(weeks=51): 0, MONDAY + timedelta(weeks=96): 0.1}
    points = [
        (key, day, y * drop_factors.get(day, 1))
        for key, day, y in make_noisy_seasonal_series(10)
    ]
    outliers = forecasting.detect_outliers(
        create_literal_df(spark, points, SERIES_SCHEMA), KEYS, WEEKLY_REVENUE_SPEC
    ).collect()
    assert sum(row.ds in drop_factors and row.surprise < 0 for row in outliers) == 20
    assert len(outliers) <= 25


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_every_country_is_forecast_thirteen_weeks_ahead(spark, request, data):
    data_dir = request.getfixturevalue(data)
    series = run_reference_sql(data_dir, "country_weekly_revenue").to_pandas()
    pdf = forecasts.forecast_country_revenue(spark, data_dir).toPandas()
    assert_forecast_within_bounds(pdf)
    assert dict(pdf.country.value_counts()) == dict(series.country.value_counts() + 13)
    assert pdf.ds.max() == series.week_start.max() + timedelta(weeks=13)
    for _, history in pdf.dropna().groupby("country"):
        if len(history) >= 104:
            error = np.square(history.y - history.yhat).sum()
            assert error <= 1.001 * compute_trend_seasonal_error(history)
            assert 0.75 <= coverage(history) <= 0.9


def test_components_are_piecewise_linear_trend_and_yearly_seasonality(
    spark, medium_dir
):
    pdf = forecasts.forecast_components(spark, medium_dir).toPandas().sort_values("ds")
    assert pdf.country.nunique() > 10
    assert np.allclose(pdf.y, pdf.trend + pdf.yearly + pdf.remainder)
    for _, series in pdf.groupby("country"):
        scale = series.y.abs().max()
        changepoints = 1 + np.flatnonzero(
            np.abs(np.diff(series.trend, 2)) > 1e-10 * scale
        )
        assert len(series) >= 104 and len(changepoints) <= 25
        assert (changepoints <= 0.8 * (len(series) - 1)).all()
        assert (
            compute_least_squares_error(
                build_fourier_terms(series), series.yearly / scale
            )
            < 1e-15
        )
        assert np.square(
            series.remainder
        ).sum() <= 1.001 * compute_trend_seasonal_error(series)


def test_backtest_does_not_leak_holdout_data(spark, medium_dir, tmp_path, out_dir):
    result_df = forecasts.forecast_backtest(spark, medium_dir, out_dir)
    pdf = result_df.toPandas()
    series = run_reference_sql(medium_dir, "country_weekly_revenue").to_pandas()
    train_revenue = series[series.week_start < pdf.ds.min()].groupby("country").revenue
    assert_forecast_within_bounds(pdf)
    assert len(pdf) == 13 * (train_revenue.size() >= 104).sum()
    assert np.allclose(pdf.baseline, pdf.country.map(train_revenue.mean()))
    assert (
        pdf.horizon == (to_day_ordinals(pdf) - to_day_ordinals(pdf).min()) / 7 + 1
    ).all()
    assert (pdf.y - pdf.yhat).abs().sum() < (pdf.y - pdf.baseline).abs().sum()
    errors = stored(spark, out_dir, "backtest_errors").toPandas()
    assert errors.coverage.mean() == pytest.approx(coverage(pdf))
    assert 0.7 < coverage(pdf) < 0.9

    perturbed_price = F.expr(f"unit_price * if(invoice_date >= '{pdf.ds.min()}', 3, 1)")
    perturbed_df = stored(spark, medium_dir, "transactions_raw").withColumn(
        "unit_price", perturbed_price
    )
    perturbed_df.write.parquet(f"{tmp_path}/transactions_raw.parquet")
    assert_same_rows(
        forecasts.forecast_backtest(spark, str(tmp_path)).drop("y"), result_df.drop("y")
    )


def test_missing_week_and_revenue_spike_are_the_only_outliers(spark, tmp_path):
    prices = (
        1000 + 2 * np.arange(156) + np.random.default_rng(1).uniform(-100, 100, 156)
    )
    prices[100] += 1500
    sales = [
        make_sale(
            when=f"{MONDAY + timedelta(weeks=week)} 10:00:00",
            unit_price=price,
            country=country,
        )
        for week in range(156)
        for country, price in [("Arland", prices[week]), ("Steady", 5.0)]
        if (country, week) != ("Arland", 40)
    ]
    outliers_df = forecasts.revenue_outliers(
        spark, write_tables(tmp_path, transactions_raw=sales)
    )
    assert_same_rows(
        outliers_df.select("country", "ds", F.col("surprise") > 0),
        [("Arland", MONDAY + timedelta(weeks=week), week == 100) for week in (40, 100)],
    )


def test_extrapolates_synthetic_trend_change_and_seasonality(spark):
    def true_signal(week):
        seasonality = 200 * math.sin(math.tau * week * 7 / 365.25)
        return 1000 + 10 * week - 14 * max(week - 80, 0) + seasonality

    noise = np.random.default_rng(1).normal(0, 10, 156)
    points = [
        ("a", MONDAY + timedelta(weeks=n), true_signal(n) + noise[n])
        for n in range(156)
    ]
    models_df = forecasting.fit_models(
        create_literal_df(spark, points, SERIES_SCHEMA), KEYS, WEEKLY_REVENUE_SPEC
    )
    future_df = forecasting.predict(
        forecasting.expand_future_dates(models_df, 13, 7)
    ).orderBy("ds")
    expected = [true_signal(week) for week in range(156, 169)]
    assert [row.yhat for row in future_df.collect()] == pytest.approx(
        expected, rel=0.02
    )


def test_recovers_synthetic_weekend_and_month_start_effects(spark):
    def true_demand(day):
        return (
            20.0 * (day.weekday() >= 5)
            + 15 * (day.day == 1)
            + 10 * (day.weekday() != 2)
        )

    days = [MONDAY + timedelta(offset) for offset in range(800)]
    points = [("a", day, true_demand(day)) for day in days if true_demand(day)]
    models_df = forecasting.fit_models(
        create_literal_df(spark, points, SERIES_SCHEMA), KEYS, DAILY_DEMAND_SPEC
    )
    for row in forecasting.forecast_daily(models_df, "stock_code", 90).collect():
        assert (row.history_days, row.yhat) == (
            800,
            pytest.approx(true_demand(row.ds), abs=0.1),
        )


def test_daily_revenue_forecast_beats_mean_baseline_on_holdout(
    spark, medium_dir, tmp_path
):
    daily_sql = "SELECT day AS ds, sum(amount)::DOUBLE AS y FROM result GROUP BY ALL ORDER BY ds"
    actual = (
        run_reference_sql(medium_dir, "sales", daily_sql).to_pandas().set_index("ds").y
    )
    cutoff = actual.index.max() - timedelta(90)
    train_df = stored(spark, medium_dir, "transactions_raw").filter(
        f"invoice_date < '{cutoff}'"
    )
    train_df.write.parquet(f"{tmp_path}/transactions_raw.parquet")
    pdf = forecasts.forecast_daily_revenue(spark, str(tmp_path)).toPandas()
    assert_forecast_within_bounds(pdf)
    assert set(pdf.country.value_counts()) == {90} and pdf.ds.nunique() == 90
    predicted = pdf.groupby("ds").yhat.sum()
    holdout = actual.reindex(predicted.index, fill_value=0)
    train = actual[actual.index < cutoff]
    assert (
        np.square(holdout - predicted).sum() < np.square(holdout - train.mean()).sum()
    )


def test_product_forecasts_track_recent_sales(spark, medium_dir):
    recent_sql = "FROM result WHERE day > (SELECT max(day) - 365 FROM result)"
    units_sold = (
        run_reference_sql(medium_dir, "sales", recent_sql)
        .to_pandas()
        .groupby("stock_code")
        .quantity.sum()
    )
    pdf = forecasts.forecast_product_demand(spark, medium_dir).toPandas()
    predicted = pdf.groupby("stock_code").yhat.sum()
    assert_forecast_within_bounds(pdf)
    assert (pdf.yhat_lower >= 0).all() and len(pdf) == 90 * len(predicted)
    assert 0.5 < (predicted.sum() / 90) / (units_sold.sum() / 365) < 2
    assert (
        predicted.rank().corr(units_sold.reindex(predicted.index, fill_value=0).rank())
        > 0.7
    )


def test_product_series_extend_to_last_date_and_short_series_are_reported(
    spark, tmp_path, out_dir
):
    start_dates = {"OLD": "2024-01-01", "TWO_DAYS": "2024-01-30", "NEW": "2024-01-31"}
    sales = [
        make_sale(when=f"{day} 10:00:00", stock_code=code)
        for code, day in start_dates.items()
    ]
    data_dir = write_tables(tmp_path, transactions_raw=sales)
    result_df = forecasts.forecast_product_demand(spark, data_dir, out_dir)
    assert_forecast_within_bounds(result_df.toPandas())
    assert_same_rows(
        result_df.groupBy("stock_code", "history_days").agg(F.min("ds"), F.count("*")),
        [("OLD", 31, date(2024, 2, 1), 90), ("TWO_DAYS", 2, date(2024, 2, 1), 90)],
    )
    saved_models_df = stored(spark, f"{out_dir}/models", "product_forecast_models")
    assert_same_rows(
        forecasting.forecast_daily(saved_models_df, "stock_code", 90), result_df
    )
    short_series_df = stored(spark, out_dir, "product_series_too_short")
    assert_same_rows(short_series_df, [("NEW", 1, "fewer than two dates")])


def test_peak_start_matches_python_reference(spark):
    def is_peak(day):
        return day.weekday() >= 5 or day.day == 1

    def find_peak_start(day):
        while not is_peak(day) or is_peak(day - timedelta(1)):
            day -= timedelta(1)
        return day

    days = [MONDAY + timedelta(offset) for offset in range(800)]
    starts_df = create_literal_df(spark, zip(days), "ds date").select(
        "ds", peak_start(F.col("ds"))
    )
    assert_same_rows(starts_df, [(day, find_peak_start(day)) for day in days])


def plan_steady_demand_orders(spark, stock):
    """Plan orders for one constant-demand and one zero-demand product.

    The forecast starts on a Thursday and the default box size is 10.
    """
    days = [date(2024, 7, 18) + timedelta(offset) for offset in range(23)]
    daily_demand = [
        (code, day, units)
        for code, units in [("a", 3.0), ("idle", 0.0)]
        for day in days
    ]
    products_df = create_literal_df(
        spark, [("a", 0.0), ("idle", 0.0)], "stock_code string, noise double"
    )
    return plan_orders(
        create_literal_df(
            spark, daily_demand, "stock_code string, ds date, yhat double"
        ),
        with_stock(
            products_df,
            create_literal_df(spark, stock, TABLE_SCHEMAS["product_stock"]),
            usual_box=10,
        ),
        service_level=0.9,
    )


def test_stock_on_hand_is_sold_before_reordering(spark):
    orders_df = plan_steady_demand_orders(
        spark, [("a", 20, 30), ("a", 0, 14), ("idle", None, None)]
    )
    assert_same_rows(
        orders_df.filter("boxes > 0").select(
            "deliver_on", "units_per_box", "boxes", "expected_left"
        ),
        [(date(2024, 7, 31), 20, 1, 16.0), (date(2024, 8, 2), 20, 1, 15.0)],
    )


def test_surplus_stock_carries_over_to_next_order(spark):
    orders_df = plan_steady_demand_orders(spark, stock=[])
    assert_same_rows(
        orders_df.filter("boxes > 0").select(
            "deliver_on", "peak", "boxes", "expected_left"
        ),
        [
            (date(2024, 7, 19), "weekend", 3, 9.0),
            (date(2024, 7, 26), "weekend", 1, 4.0),
            (date(2024, 7, 31), "month_start", 1, 8.0),
            (date(2024, 8, 2), "weekend", 2, 7.0),
        ],
    )


def test_with_stock_handles_inconsistent_codes_and_invalid_quantities(spark):
    products_df = create_literal_df(
        spark, zip(["MUG", "CUP", "cup", "JUG"]), "stock_code string"
    )
    stock = [("mug ", 6, 40), ("cup", 4, 9), ("JUG", -1, -5), ("UNSOLD", 2, 2)]
    assert_same_rows(
        with_stock(
            products_df,
            create_literal_df(spark, stock, TABLE_SCHEMAS["product_stock"]),
            usual_box=10,
        ),
        [("MUG", 6, 40), ("CUP", 10, 0), ("cup", 4, 9), ("JUG", 10, 0)],
    )


def test_every_order_covers_period_until_next_peak(spark, small_dir):
    orders_df = forecasts.plan_product_orders(spark, small_dir)
    last_sale_date = run_reference_sql(
        small_dir, "sales", "SELECT max(day) FROM result"
    )[0][0].as_py()
    end_dates = [
        row.covers_to for row in orders_df.select("covers_to").distinct().collect()
    ]
    assert all(end.weekday() == 4 or (end + timedelta(1)).day == 1 for end in end_dates)
    assert max(end_dates) >= last_sale_date + timedelta(90)


def test_planned_stock_covers_demand_and_safety_stock(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/transactions_raw.parquet", tmp_path)
    plan = (
        forecasts.plan_product_orders(spark, str(tmp_path))
        .toPandas()
        .sort_values("deliver_on")
    )
    surplus = plan.boxes * plan.units_per_box - plan.expected_units
    remaining_stock = surplus.groupby(plan.stock_code).cumsum()
    assert plan.boxes.min() == 0 < plan.boxes.max()
    assert (remaining_stock >= plan.safety_units - 0.5 - 1e-9).all()
    assert (remaining_stock < plan.safety_units + plan.units_per_box)[
        plan.boxes > 0
    ].all()


def test_malformed_forecast_lines_are_reported(spark, awkward_dir, out_dir):
    forecasts.read_forecast_files(spark, awkward_dir, out_dir)
    reason_counts_df = (
        stored(spark, out_dir, "forecast_rejects").groupBy("reason").count()
    )
    assert_same_rows(
        reason_counts_df, [("bad_shape", 2), ("bad_date", 3), ("bad_value", 3)]
    )
