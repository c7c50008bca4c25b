"""A table that stores each invoice line exactly once, despite late or duplicate deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.functions.dates import month_start, utc_date
from tillsight.operators.cleaning import find_new_lines
from tillsight.operators.joins import BROADCAST_THRESHOLD_BYTES, MIN_ROW_BYTES
from tillsight.runtime import (
    literal_rows,
    materialize,
    session_settings,
    shuffle_conf_for_rows,
    num_partitions_for_rows,
)
from tillsight.sources.batch_tables import BatchTable
from tillsight.sources.workspace import Workspace

MAX_BROADCAST_TIMESTAMPS = BROADCAST_THRESHOLD_BYTES // MIN_ROW_BYTES


class LineLedger:
    """All ingested invoice lines, deduplicated across batches.

    Duplicates share a sale timestamp, so the ledger is partitioned by sale month: a new batch scans
    only the months it covers, and shuffles only the lines with matching timestamps. The task that
    deduplicates a line usually also writes it, so a single shuffle is enough.

    The ledger also performs tiered compaction. Every ``fan_in``-th batch merges in the batches
    since the previous compaction, every ``fan_in``-th compaction merges those results, and so on.
    The number of active directories grows logarithmically with the number of batches; the rest can
    be expired.

    Args:
        key_schema: The DDL schema of the deduplication key columns.
        metadata_ddl: The DDL of each additional column, such as a line's original source.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        key_schema: str,
        *metadata_ddl: str,
        fan_in: int = 8,
    ):
        schema = ", ".join(
            [key_schema, *metadata_ddl, "added_in bigint", "sale_month date"]
        )
        self._table = BatchTable(
            workspace, name, schema, partition_by="sale_month", small_splits=True
        )
        self._identity = StructType.fromDDL(key_schema).names
        self._fan_in = fan_in

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._table.batches())

    def add(self, batch_id: int, df: DataFrame, *metadata_aggs: Column) -> DataFrame:
        """Deduplicate valid rows, then store and return the lines not seen in an earlier batch.

        ``metadata_aggs`` aggregate over a line's duplicates. A retry overwrites the same batch.
        """
        active_ids = self._batches_in_use(batch_id)
        timestamp_counts = materialize(df.groupBy("invoice_date").count())
        existing = self.possible_originals(timestamp_counts, batch_id).select(
            *self._identity
        )
        month_stats = (
            timestamp_counts.unionByName(existing.groupBy("invoice_date").count())
            .groupBy(F.unix_date(_sale_month()).alias("first_day"))
            .agg(F.sum("count").alias("rows"), F.max("count").alias("most_at_once"))
            .collect()
        )
        layout = _plan_monthly_partitions(month_stats)
        batch_df = find_new_lines(
            df, existing, *metadata_aggs, layout=layout
        ).withColumns(
            {"added_in": F.lit(batch_id).cast("bigint"), "sale_month": _sale_month()}
        )
        ids_to_compact = [b for b in active_ids if b >= self._first_held_by(batch_id)]
        if ids_to_compact or not layout:
            batch_df = batch_df.unionByName(
                self._table.read_batches(ids_to_compact).drop("batch")
            )
            # Rebalance to write as few files per month as the data size allows.
            batch_df = batch_df.hint("rebalance", "sale_month")
        spark = df.sparkSession
        with session_settings(
            spark,
            shuffle_conf_for_rows(spark, sum(month.rows for month in month_stats)),
        ):
            self._table.write(
                batch_id, batch_df.sortWithinPartitions("sale_month", "invoice_date")
            )
        return _drop_ledger_columns(
            self._table.read_batches([batch_id]).filter(F.col("added_in") == batch_id)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all lines, or only those added before a given batch."""
        return _drop_ledger_columns(
            self._table.read_batches(self._batches_in_use(before))
        )

    def possible_originals(
        self,
        df: DataFrame,
        before: int,
        max_broadcast_timestamps: int = MAX_BROADCAST_TIMESTAMPS,
    ) -> DataFrame:
        """Return the stored lines that share a sale timestamp with ``df``.

        If there are too many timestamps to broadcast, return all lines in the matching months.
        ``df`` is evaluated more than once, so it should be cheap to compute.
        """
        if not (batch_ids := self._batches_in_use(before)):
            return self.read(before)
        timestamps = df.select("invoice_date").distinct()
        num_timestamps, months = timestamps.agg(
            F.count("*"), F.collect_set(_sale_month())
        ).first()
        candidates = _drop_ledger_columns(
            self._table.read_partitions(batch_ids, months)
        )
        if num_timestamps > max_broadcast_timestamps:
            return candidates
        return candidates.join(F.broadcast(timestamps), "invoice_date", "left_semi")

    def _batches_in_use(self, before: int | None) -> list[int]:
        active_ids = []
        for batch_id in reversed(self._table.batches(before)):
            if not active_ids or batch_id < self._first_held_by(active_ids[-1]):
                active_ids.append(batch_id)
        return active_ids

    def _first_held_by(self, batch_id: int) -> int:
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return batch_id + 1 - span


def _plan_monthly_partitions(month_stats: Sequence[Row]) -> tuple[int, Column] | None:
    """Allocate partitions to each month by row count and hash its sale timestamps across them.

    Returns the partition count and a partition ID expression, or None if there are no months or a
    single timestamp has too many rows for one task.
    """
    if not month_stats or any(
        num_partitions_for_rows(month.most_at_once) > 1 for month in month_stats
    ):
        return None
    ranges, num_partitions = [], 0
    for month in month_stats:
        ranges.append(
            (
                month.first_day,
                {"first": num_partitions, "size": num_partitions_for_rows(month.rows)},
            )
        )
        num_partitions += num_partitions_for_rows(month.rows)
    ranges_by_month = literal_rows(
        ranges, "first_day int, tasks struct<first int, size int>"
    )
    id_range = F.map_from_entries(ranges_by_month)[F.unix_date(_sale_month())]
    return num_partitions, id_range["first"] + F.pmod(
        F.hash("invoice_date"), id_range["size"]
    )


def _drop_ledger_columns(df: DataFrame) -> DataFrame:
    return df.drop("added_in", "sale_month", "batch")


def _sale_month() -> Column:
    return month_start(utc_date("invoice_date"))
