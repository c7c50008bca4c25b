"""Streaming job that tracks the latest metric values for each run."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.runs import get_latest_metrics
from tillsight.streaming.base import AggregationJob


class LatestMetricsJob(AggregationJob):
    """Keeps the record with the highest step per run and metric, regardless of arrival order."""

    name = "latest_metrics_stream"
    table = "run_metrics"
    arrival_time = "logged_at"
    schema = (
        "run_id string, metric string, step bigint, logged_at timestamp, value double"
    )
    keys = ("run_id", "metric")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_metrics(stream_df)


def stream_latest_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill each run's latest metric values from the stream of logged metrics."""
    return LatestMetricsJob(spark, out_dir).backfill(data_dir)
