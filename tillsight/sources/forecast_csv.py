"""Read and write forecast CSV files: a date, a point forecast and its interval bounds."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import evaluate_once, parse_date, parse_decimal
from tillsight.runtime import create_empty_df
from tillsight.sources.folders import has_data, split_lines
from tillsight.sources.workspace import Workspace

log = logging.getLogger(__name__)

FOLDER = "revenue_forecast_csv"
FORECAST_SCHEMA = "ds date, yhat double, yhat_lower double, yhat_upper double"
FORECAST_VALUES = ("yhat", "yhat_lower", "yhat_upper")
FORECAST_COLUMNS = ("ds", *FORECAST_VALUES)


def write_forecast_csv(workspace: Workspace, forecast: DataFrame) -> None:
    """Overwrite the workspace's revenue forecast with one series, sorted by date, with a header."""
    sorted_forecast = forecast.select(*FORECAST_COLUMNS).orderBy("ds")
    sorted_forecast.write.csv(workspace.path(FOLDER), mode="overwrite", header=True)


def read_forecast_csv(workspace: Workspace) -> DataFrame:
    """Read the ``write_forecast_csv`` output, or warn and return an empty DataFrame if missing."""
    if not has_data(workspace.spark, workspace.path(FOLDER)):
        log.warning(
            "There is no %s in %s; going on without it.", FOLDER, workspace.root
        )
        return create_empty_df(workspace.spark, FORECAST_SCHEMA)
    reader = workspace.spark.read.schema(FORECAST_SCHEMA)
    return reader.csv(workspace.path(FOLDER), header=True, mode="FAILFAST")


def parse_forecast_lines(files: DataFrame) -> DataFrame:
    """Parse published forecast files into typed columns, skipping headers and empty lines.

    A malformed line gets a ``reason`` and keeps its ``line_text``. Unparseable bounds become null
    and do not cause the line to be rejected.
    """
    text = F.col("line_text")
    fields = F.col("fields")
    typed_fields = F.struct(
        parse_date(F.get(fields, 0)).alias("ds"),
        *(
            parse_decimal(F.get(fields, index)).alias(name)
            for index, name in enumerate(FORECAST_VALUES, start=1)
        ),
    )
    reason = (
        F.when(F.size(fields) != len(FORECAST_COLUMNS), "bad_shape")
        .when(F.col("ds").isNull(), "bad_date")
        .when(F.col("yhat").isNull(), "bad_value")
    )
    return (
        split_lines(files, "file_name")
        .filter(~text.isin("", ",".join(FORECAST_COLUMNS)))
        .withColumn("fields", F.split(text, ","))
        .withColumn("typed", evaluate_once(typed_fields))
        .select("*", "typed.*")
        .withColumn("reason", reason)
        .withColumn("line_text", F.when(F.col("reason").isNotNull(), text))
        .drop("fields", "typed")
    )


def select_forecast_points(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by file and date, keeping the one with the highest line number."""
    key_columns = ("file_name", "stock_code", "issued_on", "ds")
    return (
        parsed_lines.filter(F.col("reason").isNull())
        .groupBy(*key_columns)
        .agg(*(F.max_by(name, "line_no").alias(name) for name in FORECAST_VALUES))
    )


def select_rejected_forecast_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their file name, line number and rejection reason."""
    return parsed_lines.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line_text", "reason"
    )
