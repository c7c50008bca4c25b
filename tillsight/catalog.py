"""Registry of available jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.plans import (
    assessment,
    batch,
    churn,
    clustering,
    customers,
    dashboard,
    forecasts,
    incremental,
    ingestion,
    retention,
    sales,
    segment_models,
    segments,
    tracking,
)
from tillsight.streaming import customers as customer_streams
from tillsight.streaming import exports as export_streams
from tillsight.streaming import lines as line_streams
from tillsight.streaming import metrics as metric_streams

JOB_MODULES = (
    batch,
    ingestion,
    customers,
    sales,
    clustering,
    segments,
    segment_models,
    churn,
    retention,
    forecasts,
    tracking,
    dashboard,
    incremental,
    assessment,
    export_streams,
    line_streams,
    customer_streams,
    metric_streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions in ``JOB_MODULES`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
