"""Fit and forecast any number of time series of ``ds`` (date) and ``y`` (value).

Series are distributed across Spark tasks, and each fit yields one row of coefficients. Forecasts
are plain column expressions over those rows, so prediction only needs the saved model table.
"""

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillsight.functions.parsing import evaluate_once
from tillsight.operators.additive_model import (
    CALENDAR_EFFECTS,
    FOURIER_ORDER,
    INTERVAL_WIDTH,
    FULL_YEAR_DAYS,
    DAYS_PER_YEAR,
    ModelSpec,
    fit_series,
)
from tillsight.runtime import (
    materialize,
    register_module_by_value,
    repartition_without_coalescing,
)
from tillsight.sources.forecast_csv import FORECAST_VALUES

WEEKLY_REVENUE_SPEC = ModelSpec(
    daily=False,
    yearly_from_days=FULL_YEAR_DAYS,
    growth_prior=12.0,
    bend_prior=0.12,
    calendar_prior=25.0,
)
TOTAL_REVENUE_SPEC = WEEKLY_REVENUE_SPEC._replace(yearly_from_days=0)
# Most products have sparse sales, so trends and calendar effects are regularized far more strongly.
DAILY_DEMAND_SPEC = ModelSpec(
    daily=True,
    yearly_from_days=365,
    growth_prior=0.5,
    bend_prior=0.25,
    calendar_prior=0.1,
)

MODEL_SCHEMA = (
    "first_ds date, last_ds date, points int, skip_reason string, mean_size double, "
    "level double, slope double, bend_days array<double>, bend_slopes array<double>, "
    "last_level double, last_slope double, "
    "yearly_terms array<double>, weekday_effects array<double>, month_start_effect array<double>, "
    "margin_below double, margin_above double, noise double, relative_noise double, "
    "slope_variance_per_day double"
)
# Outliers are detected by ratio, but values below this fraction of the series mean count as similar.
NEGLIGIBLE_SHARE = 0.05


def fit_models(series_df: DataFrame, keys: Sequence[str], spec: ModelSpec) -> DataFrame:
    """Fit each series and return one row of coefficients, or a ``skip_reason`` if it is too short.

    Dates must be unique within a series. This bounds its length, so it can be sent to Python as a
    single row, which is much cheaper than one Arrow table per series.
    """
    key_fields = [StructField(key, series_df.schema[key].dataType) for key in keys]
    schema = StructType(key_fields + StructType.fromDDL(MODEL_SCHEMA).fields)
    arrow_schema = to_arrow_schema(schema)
    register_module_by_value(fit_series.__module__)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.select(keys).to_pylist(), batch["days"], batch["values"])
            models = [
                series_key
                | fit_series(days.values.to_numpy(), values.values.to_numpy(), spec)
                for series_key, days, values in rows
            ]
            yield pa.RecordBatch.from_pylist(models, arrow_schema)

    return (
        repartition_without_coalescing(series_df.filter(F.isnotnull("y")), *keys)
        .groupBy(*keys)
        .agg(
            F.collect_list(F.unix_date("ds")).alias("days"),
            F.collect_list(F.col("y").cast("double")).alias("values"),
        )
        .mapInArrow(fit_batches, schema)
    )


def filter_fitted_models(models_df: DataFrame) -> DataFrame:
    """Keep only the successfully fitted models."""
    return models_df.filter(F.isnull("skip_reason"))


def get_skipped_series(models_df: DataFrame) -> DataFrame:
    """Return the series that were not fitted, with their ``skip_reason``."""
    unused_cols = set(StructType.fromDDL(MODEL_SCHEMA).names) - {
        "points",
        "skip_reason",
    }
    return models_df.filter(F.isnotnull("skip_reason")).drop(*unused_cols)


def predict(model_dates_df: DataFrame) -> DataFrame:
    """Add ``trend``, ``yearly``, ``yhat`` and its interval to rows that hold a model and a ``ds``.

    In sample, the prediction interval is the middle 80% of the residuals, which is robust to
    outliers and skewed errors. Out of sample, it also accounts for coefficient uncertainty, scales
    proportionally where the forecast exceeds the series' mean magnitude, and widens assuming that
    trend changepoints continue at their historical frequency and magnitude.
    """
    # One term per changepoint would make a generated method too large for the JVM to compile.
    changepoints = (
        "aggregate(zip_with(bend_slopes, bend_days, (change, day) -> "
        "change * greatest(elapsed - day, 0)), 0d, (total, term) -> total + term)"
    )
    trend = f"if(ahead > 0, last_level + last_slope * ahead, level + slope * elapsed + {changepoints})"
    yearly = " + ".join(
        f"yearly_terms[{i}] * sin({i + 1} * angle)"
        f" + yearly_terms[{i + FOURIER_ORDER}] * cos({i + 1} * angle)"
        for i in range(FOURIER_ORDER)
    )
    day_effects = (
        "zeroifnull(weekday_effects[weekday(ds)])"
        " + zeroifnull(if(dayofmonth(ds) = 1, month_start_effect[0], 0))"
    )
    noise = "relative_noise * greatest(abs(yhat), mean_size)"
    std_error = F.expr(
        f"sqrt(pow({noise}, 2) + slope_variance_per_day * pow(ahead, 3) / 3)"
    )
    future_margin = F.when(
        F.col("ahead") > 0, std_error * NormalDist().inv_cdf((1 + INTERVAL_WIDTH) / 2)
    )
    return (
        model_dates_df.withColumns(
            {
                "elapsed": F.datediff("ds", "first_ds"),
                "ahead": F.greatest(F.datediff("ds", "last_ds"), F.lit(0)),
                "angle": F.unix_date("ds") % DAYS_PER_YEAR * (math.tau / DAYS_PER_YEAR),
            }
        )
        .withColumns({"trend": F.expr(trend), "yearly": F.zeroifnull(F.expr(yearly))})
        .withColumn("yhat", F.expr(f"trend + yearly + {day_effects}"))
        .withColumns(
            {
                "yhat_lower": F.col("yhat") - F.greatest("margin_below", future_margin),
                "yhat_upper": F.col("yhat") + F.greatest("margin_above", future_margin),
            }
        )
    )


def join_history_to_models(
    series_df: DataFrame, models_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each observation to its series' fitted model, as input for ``predict``."""
    return series_df.join(filter_fitted_models(models_df), list(keys))


def expand_future_dates(
    models_df: DataFrame, steps: int, step_days: int = 1
) -> DataFrame:
    """Expand each fitted model into one row per future date, as input for ``predict``."""
    day_offsets = F.sequence(
        F.lit(step_days), F.lit(steps * step_days), F.lit(step_days)
    )
    return (
        filter_fitted_models(models_df)
        .withColumn("ahead", F.explode(day_offsets))
        .withColumn("ds", F.date_add("last_ds", "ahead"))
        .drop("ahead")
    )


def forecast_with_history(
    series_df: DataFrame,
    models_df: DataFrame,
    keys: Sequence[str],
    steps: int,
    step_days: int,
) -> DataFrame:
    """Return fitted values for historical dates and forecasts, with null ``y``, for future dates."""
    model_dates_df = join_history_to_models(
        series_df.filter(F.isnotnull("y")), models_df, keys
    ).unionByName(
        expand_future_dates(models_df, steps, step_days), allowMissingColumns=True
    )
    return predict(model_dates_df).select(*keys, "ds", "y", *FORECAST_VALUES)


def fit_daily_models(daily_sales_df: DataFrame, key: str) -> DataFrame:
    """Fit one model per non-null key (e.g. product), from its first sale to the table's last date.

    The total across all series is fitted first. Its calendar effects serve as the prior for each
    series, so that slow-moving products also get seasonal peaks. Days without sales are zero-filled
    during fitting and never shuffled.
    """
    daily_df = materialize(daily_sales_df)
    total_df = (
        daily_df.groupBy("ds")
        .agg(F.sum("y").alias("y"))
        .withColumn("series", F.lit("total"))
    )
    total_model = fit_models(total_df, ["series"], DAILY_DEMAND_SPEC).first()
    prior_effects = {
        name: [value / total_model.mean_size for value in total_model[name]]
        for name in CALENDAR_EFFECTS
        if total_model and total_model[name]
    }

    keyed_sales_df = daily_df.filter(F.isnotnull(key))
    end_padding_df = (
        keyed_sales_df.groupBy(key)
        .agg(F.max("ds").alias("last_sale"))
        .withColumn(
            "ds", F.lit(total_model.last_ds if total_model else None).cast("date")
        )
        .filter(F.col("last_sale") < F.col("ds"))
    )
    series_df = keyed_sales_df.unionByName(
        end_padding_df.select(key, "ds", F.lit(0).alias("y"))
    )
    return fit_models(
        series_df, [key], DAILY_DEMAND_SPEC._replace(typical=prior_effects)
    )


def forecast_daily(models_df: DataFrame, key: str, horizon_days: int) -> DataFrame:
    """Return daily forecasts per key, with negative values clipped to zero."""
    return predict(expand_future_dates(models_df, horizon_days)).select(
        key,
        "ds",
        F.col("points").alias("history_days"),
        *(F.greatest(name, F.lit(0.0)).alias(name) for name in FORECAST_VALUES),
    )


def filter_by_min_length(
    series_df: DataFrame, keys: Sequence[str], min_length: int
) -> DataFrame:
    """Keep the series with at least ``min_length`` observations."""
    length = F.count("*").over(Window.partitionBy(*keys))
    return (
        series_df.withColumn("length", length)
        .filter(F.col("length") >= min_length)
        .drop("length")
    )


def with_holdout(
    series_df: DataFrame, keys: Sequence[str], holdout_size: int
) -> DataFrame:
    """Number each series' last ``holdout_size`` rows as ``horizon`` 1, 2 and so on.

    Training rows get a horizon of 0 or less. ``baseline`` is their mean: the naive forecast that a
    model has to beat.
    """
    series_window = Window.partitionBy(*keys)
    horizon = (
        holdout_size + 1 - F.row_number().over(series_window.orderBy(F.desc("ds")))
    )
    return series_df.withColumn("horizon", horizon).withColumn(
        "baseline", F.avg(F.when(F.col("horizon") <= 0, F.col("y"))).over(series_window)
    )


def detect_outliers(
    series_df: DataFrame, keys: Sequence[str], spec: ModelSpec
) -> DataFrame:
    """Return observations that fall outside their prediction interval by more than its width.

    ``surprise`` is the signed residual. Series are fitted on a log-like (asinh) scale, so a tenfold
    drop and a tenfold spike deviate equally, and variance is stable across seasons. Outliers bias
    the fit, so a first pass only flags candidates, which are then scored against a refit that
    excludes them.
    """
    scale = F.avg(F.abs("y")).over(Window.partitionBy(*keys)) * NEGLIGIBLE_SHARE
    log_scaled_df = materialize(
        series_df.select(
            *keys, "ds", F.col("y").alias("actual"), scale.alias("unit")
        ).withColumn("y", F.asinh(F.try_divide("actual", "unit")))
    )
    lower = F.col("yhat_lower")
    upper = F.col("yhat_upper")
    # A perfect fit has a near-zero interval width; the epsilon avoids flagging rounding errors.
    outlier_score = F.greatest(lower - F.col("y"), F.col("y") - upper) / (
        upper - lower + 1e-5
    )

    def fit_and_score(df: DataFrame, train_df: DataFrame) -> DataFrame:
        predictions_df = predict(
            join_history_to_models(df, fit_models(train_df, keys, spec), keys)
        )
        return predictions_df.select(
            *df.columns, "yhat", evaluate_once(outlier_score).alias("widths_off")
        )

    scored_df = materialize(fit_and_score(log_scaled_df, log_scaled_df))
    is_candidate = F.col("widths_off") > 0.5
    rescored_df = fit_and_score(
        scored_df.filter(is_candidate).select(log_scaled_df.columns),
        scored_df.filter(~is_candidate),
    )
    return rescored_df.filter(F.col("widths_off") > 1).selectExpr(
        *keys,
        "ds",
        "actual AS y",
        "sinh(yhat) * unit AS yhat",
        "actual - sinh(yhat) * unit AS surprise",
    )


def compute_forecast_errors(
    predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute MAE, RMSE, MAPE and prediction interval coverage per series."""
    actual = F.col("y")
    abs_error = F.abs(F.col("yhat") - actual)
    has_interval = F.isnotnull("yhat_lower") & F.isnotnull("yhat_upper")
    is_covered = F.when(
        has_interval, actual.between(F.col("yhat_lower"), F.col("yhat_upper"))
    )
    return predictions_df.groupBy(*keys).agg(
        F.count(actual).alias("week_count"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        F.avg(F.try_divide(abs_error, F.abs(actual))).alias("mape"),
        F.avg(is_covered.cast("int")).alias("coverage"),
    )
