"""Input loaders shared across jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.labels import segment_label
from tillsight.operators.centroids import Clustering, assign
from tillsight.operators.cleaning import clean_sales
from tillsight.operators.features import rfm_features
from tillsight.operators.forests import Forest
from tillsight.runtime import read_in_small_splits
from tillsight.settings import Settings
from tillsight.sources.saved_models import load_clusterings, load_forests
from tillsight.sources.schemas import DETAIL_COLUMNS
from tillsight.sources.tables import has_table, read_table

RAW_TABLE = "transactions_raw"
CLEAN_TABLE = "clean_transactions"
# Session config key that points all reports at a cleaning job's output directory.
CLEAN_DIR_SETTING = "spark.tillsight.cleanDir"


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw invoice lines in splits small enough to fit in task memory during deduplication."""
    return read_in_small_splits(
        spark, lambda session: read_table(session, data_dir, RAW_TABLE)
    )


def has_lines(spark: SparkSession, data_dir: str) -> bool:
    """Return whether raw or clean invoice lines are available to ``load_clean``."""
    return bool(_resolve_clean_dir(spark, data_dir)) or has_table(
        spark, data_dir, RAW_TABLE
    )


def load_clean(spark: SparkSession, data_dir: str, *detail_columns: str) -> DataFrame:
    """Load clean lines, with ``stock_code``, ``description`` and ``country`` only if requested.

    Reads the stored table from ``spark.tillsight.cleanDir`` if set, otherwise from ``data_dir``,
    so that reports can reuse the output of a single cleaning job. If neither provides a table, the
    raw lines are cleaned on the fly.
    """
    if clean_dir := _resolve_clean_dir(spark, data_dir):
        return read_table(spark, clean_dir, CLEAN_TABLE).drop(
            *set(DETAIL_COLUMNS) - set(detail_columns)
        )
    return clean_sales(load_raw(spark, data_dir), detail_columns)


def count_rows_to_clean(spark: SparkSession, data_dir: str) -> int:
    """Count the raw rows ``load_clean`` would clean, or return 0 if it uses a stored table."""
    return (
        0
        if _resolve_clean_dir(spark, data_dir)
        else read_table(spark, data_dir, RAW_TABLE).count()
    )


def load_customers(
    spark: SparkSession, data_dir: str, settings: Settings, as_of: date | None = None
) -> DataFrame:
    """Return customer features and ``segment_label`` at ``as_of`` (default: the report date)."""
    features = rfm_features(load_clean(spark, data_dir), settings.churn_days, as_of)
    return features.withColumn("segment_label", segment_label(settings.thresholds))


def load_saved_clusterings(
    spark: SparkSession, data_dir: str, settings: Settings, newest_only: bool = False
) -> list[Clustering]:
    """Load saved clustering models from ``settings.model_dir``, or ``data_dir`` if unset."""
    return load_clusterings(spark, settings.model_dir or data_dir, newest_only)


def load_saved_forests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    task: str,
    newest_only: bool = False,
) -> list[Forest]:
    """Load a task's saved tree models from ``settings.model_dir``, or ``data_dir`` if unset."""
    return load_forests(spark, settings.model_dir or data_dir, task, newest_only)


def load_clustered_customers(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Extend ``load_customers`` with a nullable ``cluster`` from the latest clustering model."""
    latest_clusterings = load_saved_clusterings(
        spark, data_dir, settings, newest_only=True
    )
    return assign(load_customers(spark, data_dir, settings), latest_clusterings)


def _resolve_clean_dir(spark: SparkSession, data_dir: str) -> str | None:
    configured_dir = spark.conf.get(CLEAN_DIR_SETTING, None)
    return configured_dir or (
        data_dir if has_table(spark, data_dir, CLEAN_TABLE) else None
    )
