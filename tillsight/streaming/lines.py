"""Clean, monitor and aggregate invoice lines as they arrive.

Duplicates may arrive years apart and late data is never dropped, so no watermark could bound the
deduplication state. Previously seen lines are therefore stored in a Parquet ledger, which is much
cheaper than one entry per line in Spark's state store.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import utc_date
from tillsight.functions.money import micros_to_amount, line_micros
from tillsight.operators.cleaning import (
    fingerprint_details,
    unreadable_dates,
    filter_valid_rows,
)
from tillsight.operators.data_quality import count_daily_loads
from tillsight.operators.increments import merge_sums
from tillsight.operators.series import line_week
from tillsight.runtime import run_concurrently
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.batch_tables import BatchTable, KeyedTable
from tillsight.sources.line_ledger import LineLedger
from tillsight.sources.schemas import (
    CLEAN_LINE_SCHEMA,
    DETAIL_COLUMNS,
    NARROW_LINE_SCHEMA,
    TABLE_SCHEMAS,
)
from tillsight.streaming.base import AggregationJob, StreamJob


class CleanLinesJob(StreamJob):
    """Appends valid, deduplicated lines and quarantines rows with unparseable dates."""

    name = "clean_lines_stream"

    @cached_property
    def lines(self) -> LineLedger:
        return LineLedger(
            self.workspace, "lines", CLEAN_LINE_SCHEMA, "first_loaded_at timestamp"
        )

    @cached_property
    def set_aside(self) -> BatchTable:
        return BatchTable(self.workspace, "unreadable_dates", TABLE_SCHEMAS[self.table])

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        first_loaded_at = F.min("loaded_at").alias("first_loaded_at")
        run_concurrently(
            self.spark,
            lambda: self.lines.add(
                batch_id, filter_valid_rows(batch_df), first_loaded_at
            ),
            lambda: self.set_aside.write(batch_id, unreadable_dates(batch_df)),
        )

    def result(self) -> DataFrame:
        return self.lines.read()


class LoadMonitorJob(AggregationJob):
    """Maintains counts of valid, invalid and late rows per load date."""

    name = "load_monitor_stream"
    ignored_columns = ("invoice_no", "unit_price", *DETAIL_COLUMNS)
    schema = (
        "load_date date, row_count bigint, bad_quantity bigint, no_customer bigint, "
        "bad_date bigint, valid_rows bigint, late_rows bigint"
    )
    keys = ("load_date",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_daily_loads(stream_df)


class WeeklyRevenueJob(StreamJob):
    """Maintains weekly revenue, with separate totals for lines that arrive after a week closes."""

    name = "weekly_revenue_stream"

    @cached_property
    def counted(self) -> LineLedger:
        return LineLedger(
            self.workspace, "counted_lines", NARROW_LINE_SCHEMA, "arrived_on date"
        )

    @cached_property
    def weeks(self) -> KeyedTable:
        totals_schema = (
            "line_count bigint, micros double, late_lines bigint, late_micros double"
        )
        return KeyedTable(
            self.workspace, "weeks", f"week_start date, {totals_schema}", ["week_start"]
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        first_load_date = utc_date(F.min("loaded_at")).alias("arrived_on")
        new_lines_df = self.counted.add(
            batch_id, fingerprint_details(filter_valid_rows(batch_df)), first_load_date
        )
        is_late = F.datediff("arrived_on", "week_start") >= self.settings.week_open_days

        def sum_micros_if(condition: Column) -> Column:
            return F.zeroifnull(F.sum(F.when(condition, line_micros())))

        totals_df = (
            new_lines_df.select("*", line_week())
            .groupBy("week_start")
            .agg(
                F.count_if(~is_late).alias("line_count"),
                sum_micros_if(~is_late).alias("micros"),
                F.count_if(is_late).alias("late_lines"),
                sum_micros_if(is_late).alias("late_micros"),
            )
        )
        self.weeks.upsert(
            batch_id,
            merge_sums(self.weeks.read(before=batch_id), totals_df, ["week_start"]),
        )

    def result(self) -> DataFrame:
        return self.weeks.read().select(
            "week_start",
            "line_count",
            micros_to_amount(F.col("micros")).alias("revenue"),
            "late_lines",
            micros_to_amount(F.col("late_micros")).alias("late_revenue"),
        )


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate streaming invoice lines, writing each valid line exactly once."""
    return CleanLinesJob(spark, out_dir).backfill(data_dir)


def stream_load_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track daily counts of incoming rows that are invalid or more than a day late."""
    return LoadMonitorJob(spark, out_dir).backfill(data_dir)


def stream_weekly_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update weekly revenue. A closed week's total is final; late lines are reported separately."""
    return WeeklyRevenueJob(spark, out_dir, settings).backfill(data_dir)
