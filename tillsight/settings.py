"""Business and model settings shared across jobs, with overrides loaded from JSON."""

import json
from dataclasses import dataclass, field, fields
from importlib import resources

from pyspark.sql import SparkSession

from tillsight.functions.labels import Thresholds
from tillsight.sources.folders import read_text
from tillsight.sources.grid_json import Grids, parse_grids


def default_grids() -> Grids:
    """Load the bundled hyperparameter grids, keyed by model name and then by parameter."""
    return parse_grids(
        resources.files("tillsight").joinpath("default_grids.json").read_text()
    )


@dataclass(frozen=True)
class Settings:
    """Job settings that can be configured without code changes.

    Attributes:
        churn_days: A customer has churned after more than this many days without a purchase.
        thresholds: The thresholds used to assign marketing labels.
        k_values: The candidate cluster counts.
        clusters_per_country: The cluster count for per-country models.
        seed: The random seed for every model fit.
        grids: The hyperparameter grid for each segment classifier.
        week_open_days: A line is late if it arrives at least this many days after the Monday of
            its week.
        forecast_days: The daily forecast horizon.
        forecast_weeks: The weekly forecast horizon, also used as the backtest holdout length.
        units_per_box: The default order multiple for products without a known box size.
        service_level: The target probability of no stockout before the next order.
        model_dir: The saved model directory, if models are not stored next to the input tables.
    """

    churn_days: int = 60
    thresholds: Thresholds = Thresholds()
    k_values: tuple[int, ...] = tuple(range(2, 11))
    clusters_per_country: int = 4
    seed: int = 42
    grids: Grids = field(default_factory=default_grids)
    week_open_days: int = 14
    forecast_days: int = 90
    forecast_weeks: int = 13
    units_per_box: int = 12
    service_level: float = 0.9
    model_dir: str | None = None

    def __post_init__(self) -> None:
        count_fields = {
            setting.name for setting in fields(self) if setting.type is int
        } - {"seed"}
        for name in sorted(count_fields):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1.")
        if not 0.5 <= self.service_level < 1:
            raise ValueError("service_level must be at least 0.5 and below 1.")
        if min(self.k_values, default=0) < 2:
            raise ValueError("k_values must hold one or more numbers, each at least 2.")


DEFAULTS = Settings()


def parse_settings(text: str) -> Settings:
    """Parse settings from a JSON object keyed by field name, or from hyperparameter grids alone."""
    overrides = json.loads(text)
    field_names = {setting.name for setting in fields(Settings)}
    if not isinstance(overrides, dict):
        raise ValueError("Settings must be a JSON object.")
    if overrides and overrides.keys() <= DEFAULTS.grids.keys():
        overrides = {"grids": overrides}
    if unknown_keys := overrides.keys() - field_names:
        raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}.")
    if "grids" in overrides:
        overrides["grids"] = parse_grids(json.dumps(overrides["grids"]))
    if "thresholds" in overrides:
        overrides["thresholds"] = Thresholds(**overrides["thresholds"])
    if "k_values" in overrides:
        overrides["k_values"] = tuple(overrides["k_values"])
    return Settings(**overrides)


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Read settings from a JSON file on any file system that Spark supports."""
    return parse_settings(read_text(spark, path))
