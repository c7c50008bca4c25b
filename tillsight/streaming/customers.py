"""Update customer segments and churn alerts incrementally as invoice lines arrive.

A batch upserts only the customers with new purchases, unless it advances the report date, which
changes every customer's recency.
"""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.labels import segment_label
from tillsight.operators import increments
from tillsight.operators.centroids import Clustering, assign
from tillsight.operators.cleaning import fingerprint_details, filter_valid_rows
from tillsight.operators.features import RFM
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.batch_tables import KeyedTable
from tillsight.sources.line_ledger import LineLedger
from tillsight.sources.saved_models import load_clusterings
from tillsight.sources.schemas import DETAIL_COLUMNS, NARROW_LINE_SCHEMA
from tillsight.streaming.base import StreamJob


class CustomerSegmentsJob(StreamJob):
    """Maintains each customer's features, segment label and cluster.

    Clusters come from the latest clustering model in ``settings.model_dir``, and are null if there
    is none. A newer model is loaded on restart and applied to customers as they are upserted.
    """

    name = "customer_segments_stream"

    @cached_property
    def counted(self) -> LineLedger:
        return LineLedger(self.workspace, "counted_lines", NARROW_LINE_SCHEMA)

    @cached_property
    def customers(self) -> KeyedTable:
        schema = f"{increments.CUSTOMER_STATE_SCHEMA}, model_id bigint, cluster int, segment_label string"
        return KeyedTable(self.workspace, "customers", schema, ["customer_id"])

    @cached_property
    def clusterings(self) -> list[Clustering]:
        model_dir = self.settings.model_dir
        return (
            load_clusterings(self.spark, model_dir, newest_only=True)
            if model_dir
            else []
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = self.counted.add(
            batch_id, fingerprint_details(filter_valid_rows(batch_df))
        )
        updates_df = increments.compute_customer_updates(
            self.customers, batch_id, new_lines_df, self.settings.churn_days
        )
        labeled_df = updates_df.withColumn(
            "segment_label", segment_label(self.settings.thresholds)
        )
        self.customers.upsert(batch_id, assign(labeled_df, self.clusterings))

    def result(self) -> DataFrame:
        return self.customers.read().select(
            "customer_id", "as_of", *RFM, "is_churned", "cluster", "segment_label"
        )


class ChurnAlertsJob(StreamJob):
    """Opens, closes and retracts churn alerts. Only dates matter, so no deduplication is needed."""

    name = "churn_alerts_stream"
    ignored_columns = ("invoice_no", "unit_price", *DETAIL_COLUMNS)

    @cached_property
    def spells(self) -> KeyedTable:
        return KeyedTable(
            self.workspace, "spells", increments.SESSION_STATE_SCHEMA, ["customer_id"]
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = increments.compute_session_updates(
            self.spells, batch_id, filter_valid_rows(batch_df), self.settings.churn_days
        )
        self.spells.upsert(batch_id, updates_df)

    def result(self) -> DataFrame:
        return increments.extract_churn_alerts(self.spells.read())


def stream_customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each customer's features, segment label and cluster from the invoice line stream."""
    settings = replace(settings, model_dir=settings.model_dir or data_dir)
    return CustomerSegmentsJob(spark, out_dir, settings).backfill(data_dir)


def stream_churn_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Open an alert when a customer is inactive past the churn threshold; close it when they buy.

    A late-arriving line within an inactivity period shifts, splits or retracts its alert.
    """
    return ChurnAlertsJob(spark, out_dir, settings).backfill(data_dir)
