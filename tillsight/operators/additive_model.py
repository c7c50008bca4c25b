"""Fit an additive model of trend and calendar effects to one time series. Runs inside Spark tasks.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): a piecewise linear trend with
fixed changepoints, a sparse Laplace prior on the slope changes, and Fourier terms for yearly
seasonality. The MAP estimate is computed by iteratively reweighted ridge regression.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

DAYS_PER_YEAR = 365.25
FOURIER_ORDER = 10
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
INTERVAL_WIDTH = 0.8
MAX_IRLS_ITERATIONS = 30
TOLERANCE = 1e-3
# Daily effects are fitted only when the history covers at least two occurrences.
MIN_WEEKDAY_HISTORY_DAYS = 13
MIN_MONTH_START_HISTORY_DAYS = 61
# Days between the first and last week of a year. The less of this span the history covers, the more
# the yearly terms are shrunk toward zero, down to a prior scale of PARTIAL_YEAR_PRIOR.
FULL_YEAR_DAYS = 51 * 7
PARTIAL_YEAR_PRIOR = 0.01

CALENDAR_EFFECTS = ("yearly_terms", "weekday_effects", "month_start_effect")

# Lookup table of yearly harmonics (sines, then cosines). The daily values repeat every four years.
FOURIER_TABLE_DAYS = int(4 * DAYS_PER_YEAR)
FOURIER_ANGLES = (
    np.outer(np.arange(1, FOURIER_ORDER + 1), np.arange(FOURIER_TABLE_DAYS))
    * 2
    * np.pi
    / DAYS_PER_YEAR
)
YEARLY_FOURIER_TERMS = np.vstack([np.sin(FOURIER_ANGLES), np.cos(FOURIER_ANGLES)])


class ModelSpec(NamedTuple):
    """Model components and priors. Magnitudes are relative to the series' mean absolute value.

    Attributes:
        daily: Whether to fill missing days with 0 and fit weekday and month-start effects.
        yearly_from_days: Minimum days between the first and last date to fit yearly seasonality.
        growth_prior: Prior scale of the trend's change over one year.
        bend_prior: Prior scale of a changepoint's effect over the length of the history.
        calendar_prior: Prior scale of a calendar effect around its prior mean.
        typical: Prior means of the ``CALENDAR_EFFECTS``, defaulting to 0.
    """

    daily: bool
    yearly_from_days: int
    growth_prior: float
    bend_prior: float
    calendar_prior: float
    typical: Mapping[str, Sequence[float]] = {}


def fit_series(days: np.ndarray, values: np.ndarray, shape: ModelSpec) -> dict:
    """Fit a series indexed by epoch day. Coefficients use the input's units, with slopes per day."""
    order = days.argsort()
    days, values = days[order], values[order]
    if shape.daily:
        values = np.bincount(days - days[0], weights=values)
        days = days[0] + np.arange(len(values))
    metadata = {"first_ds": int(days[0]), "last_ds": int(days[-1]), "points": len(days)}
    span = float(days[-1] - days[0])
    if span == 0:
        return metadata | {"skip_reason": "fewer than two dates"}

    changepoints = _select_changepoints(days - days[0])
    terms = _build_design_terms(days, changepoints, shape)
    design = np.vstack(list(terms.values()))
    term_names = np.repeat(list(terms), [len(rows) for rows in terms.values()])
    y_scale = np.abs(values).mean() or 1.0
    weights, effective_dof = _fit_map_estimate(
        design,
        values / y_scale,
        *_build_priors(term_names, span, shape),
        term_names == "bends",
    )

    coefficients = {name: weights[term_names == name] * y_scale for name in terms}
    level = coefficients["level"][0]
    slope = coefficients["slope"][0] / span
    slope_deltas = coefficients["bends"] / span
    residuals = values - weights @ design * y_scale
    lower, upper = np.quantile(
        residuals,
        [(1 - INTERVAL_WIDTH) / 2, (1 + INTERVAL_WIDTH) / 2],
        method="weibull",
    )
    # Residuals underestimate out-of-sample error, increasingly so with more degrees of freedom.
    variance_correction = (len(days) + effective_dof) / max(
        len(days) - effective_dof, 1.0
    )
    noise_std = np.sqrt(residuals.var() * variance_correction)
    fitted_magnitudes = np.maximum(np.abs(values - residuals), y_scale)
    return metadata | {
        "mean_size": y_scale,
        "level": level,
        "slope": slope,
        "bend_days": changepoints,
        "bend_slopes": slope_deltas,
        "last_level": level + slope * span + slope_deltas @ (span - changepoints),
        "last_slope": slope + slope_deltas.sum(),
        **{name: coefficients.get(name) for name in CALENDAR_EFFECTS},
        "margin_below": max(-lower, 0.0),
        "margin_above": max(upper, 0.0),
        "noise": noise_std,
        "relative_noise": noise_std / np.sqrt(np.square(fitted_magnitudes).mean()),
        "slope_variance_per_day": np.square(slope_deltas).sum() / span,
    }


def _select_changepoints(elapsed: np.ndarray) -> np.ndarray:
    candidates = elapsed[: int(len(elapsed) * CHANGEPOINT_RANGE)]
    candidates = candidates[candidates <= elapsed[-1] * CHANGEPOINT_RANGE]
    indices = np.linspace(
        0, len(candidates) - 1, min(MAX_CHANGEPOINTS + 1, len(candidates))
    )
    return candidates[np.rint(indices[1:]).astype(int)].astype(float)


def _build_design_terms(
    days: np.ndarray, changepoints: np.ndarray, shape: ModelSpec
) -> dict[str, np.ndarray]:
    """Build each term's design matrix block, with one row per coefficient and one column per day."""
    elapsed = (days - days[0]).astype(float)[None, :]
    span = elapsed.max()
    terms = {
        "level": np.ones_like(elapsed),
        "slope": elapsed / span,
        "bends": np.maximum(elapsed / span - changepoints[:, None] / span, 0),
    }
    if span >= shape.yearly_from_days:
        terms["yearly_terms"] = YEARLY_FOURIER_TERMS.take(
            days % FOURIER_TABLE_DAYS, axis=1
        )
    if shape.daily and span >= MIN_WEEKDAY_HISTORY_DAYS:
        # Monday is weekday 0; epoch day 0 was a Thursday.
        terms["weekday_effects"] = (days + 3) % 7 == np.arange(7)[:, None]
    if shape.daily and span >= MIN_MONTH_START_HISTORY_DAYS:
        dates = days.astype("datetime64[D]")[None, :]
        terms["month_start_effect"] = dates == dates.astype("datetime64[M]")
    return terms


def _build_priors(
    term_names: np.ndarray, span: float, shape: ModelSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prior mean and prior scale of each coefficient."""
    years = span / DAYS_PER_YEAR
    prior_means = np.zeros(len(term_names))
    for name in shape.typical.keys() & set(term_names):
        prior_means[term_names == name] = shape.typical[name]
    prior_scales = np.full(len(term_names), shape.calendar_prior)
    prior_scales[term_names == "level"] = np.inf
    prior_scales[term_names == "slope"] = shape.growth_prior * years
    prior_scales[term_names == "bends"] = shape.bend_prior * min(years, 1.0)
    if (unobserved_fraction := 1 - span / FULL_YEAR_DAYS) > 0:
        prior_scales[term_names == "yearly_terms"] = min(
            PARTIAL_YEAR_PRIOR / unobserved_fraction, shape.calendar_prior
        )
    return prior_means, prior_scales


def _fit_map_estimate(
    design: np.ndarray,
    values: np.ndarray,
    prior_means: np.ndarray,
    prior_scales: np.ndarray,
    is_changepoint: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the MAP coefficients and the effective degrees of freedom."""
    gram, moments = design @ design.T, design @ values
    weights = prior_means
    prior_variances = np.square(prior_scales)
    # Treat the raw variance as an extra squared residual to avoid overfitting short series.
    noise_variance = raw_variance = max(values.var(), 1e-9)
    for _ in range(MAX_IRLS_ITERATIONS):
        ridge_penalty = noise_variance / prior_variances
        regularized_gram = gram + np.diag(ridge_penalty)
        prev_weights = weights
        weights = np.linalg.solve(
            regularized_gram, moments + ridge_penalty * prior_means
        )
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
        noise_variance = (np.square(values - weights @ design).sum() + raw_variance) / (
            len(values) + 1
        )
        prior_variances[is_changepoint] = prior_scales[is_changepoint] * (
            np.abs(weights[is_changepoint]) + 1e-9
        )
    return weights, np.trace(np.linalg.solve(regularized_gram, gram))
