"""Incrementally update stored tables instead of rebuilding them.

Each job initializes its table on the first run and then merges new data. Rerun it with the same
``out_dir`` as data arrives; repeated or interrupted runs never lose or duplicate rows.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import utc_date, utc_midnight
from tillsight.functions.money import micros_to_amount
from tillsight.operators import increments
from tillsight.operators.cleaning import (
    fingerprint_details,
    unreadable_dates,
    filter_valid_rows,
)
from tillsight.operators.features import FEATURE_COLUMNS
from tillsight.operators.joins import join_lookup, semi_join
from tillsight.operators.series import aggregate_weekly_totals
from tillsight.plans.inputs import load_raw
from tillsight.runtime import materialize, run_concurrently, create_literal_df
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import exports
from tillsight.sources.batch_tables import BatchTable, KeyedTable
from tillsight.sources.line_ledger import LineLedger
from tillsight.sources.schemas import (
    CLEAN_LINE_SCHEMA,
    NARROW_LINE_SCHEMA,
    TABLE_SCHEMAS,
)
from tillsight.sources.tables import read_table
from tillsight.sources.tracking_folder import parse_runs, read_tracking_files
from tillsight.sources.workspace import Workspace

# The initial load excludes this many most recent days of loads, which are merged in afterwards.
RECENT_DAYS = 90
WEEK_STATE_SCHEMA = "week_start date, line_count bigint, micros double"


class MergedLines:
    """Clean table initialized from the raw lines (batch 0) and then extended with exports."""

    def __init__(self, parent: Workspace):
        self.workspace = parent.child("merged_exports")
        self.lines = LineLedger(
            self.workspace, "lines", CLEAN_LINE_SCHEMA, "source_file string"
        )
        file_list_schema = "file_name string, landed_at timestamp"
        self.merged_files = BatchTable(self.workspace, "merged_files", file_list_schema)

    def last_batch(self) -> int:
        """Return the ID of the last committed merge batch, or 0 if there is none."""
        return max(self.merged_files.batches(), default=0)

    def merge(self, data_dir: str) -> None:
        """Initialize the table if needed and merge any pending files as a single batch."""
        spark = self.workspace.spark

        def initialize_table() -> None:
            if not self.lines.is_started():
                null_source_file = F.lit(None).cast("string").alias("source_file")
                self.lines.add(
                    0, filter_valid_rows(load_raw(spark, data_dir)), null_source_file
                )

        def find_pending_files() -> DataFrame:
            export_files = exports.list_export_files(spark, data_dir)
            return materialize(
                export_files.join(self.merged_files.read(), "file_name", "left_anti")
            )

        pending_files, _ = run_concurrently(spark, find_pending_files, initialize_table)
        if pending_files.isEmpty():
            return
        batch_id = self.last_batch() + 1
        raw_lines = join_lookup(
            exports.read_export_lines(spark, data_dir), pending_files, ["file_name"]
        )
        landed = materialize(
            exports.parse_export_lines(raw_lines).filter(F.isnull("reason"))
        )
        earliest_file = F.min(F.struct("landed_at", "file_name"))["file_name"].alias(
            "source_file"
        )
        reject_table = BatchTable(
            self.workspace, "export_rejects", exports.REJECTED_LINE_SCHEMA
        )
        bad_date_table = BatchTable(
            self.workspace, "unreadable_dates", exports.LANDED_LINE_SCHEMA
        )

        def store_rejects() -> None:
            rejected = exports.read_rejected_lines(spark, data_dir)
            reject_table.write(
                batch_id, semi_join(rejected, pending_files.select("file_name"))
            )

        run_concurrently(
            spark,
            lambda: self.lines.add(batch_id, filter_valid_rows(landed), earliest_file),
            lambda: bad_date_table.write(batch_id, unreadable_dates(landed)),
            store_rejects,
        )
        # Write the file list last to commit the batch. An uncommitted batch is rewritten on retry.
        self.merged_files.write(batch_id, pending_files)


def merge_new_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge lines from new export files into the clean table, skipping duplicates.

    ``source_file`` is the earliest delivered file containing the line, or null for lines from the
    initial load.
    """
    merged = MergedLines(Workspace(spark, out_dir))
    merged.merge(data_dir)
    return merged.lines.read()


def upsert_customer_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert customer features from newly loaded lines and report each customer's change type.

    Customers without new lines are marked ``carried``; their time-based features still advance
    with the report date.
    """
    workspace = Workspace(spark, out_dir).child("customer_upserts")
    table = KeyedTable(
        workspace, "customers", increments.CUSTOMER_STATE_SCHEMA, ["customer_id"]
    )

    def compute_updates(batch_id: int, new_lines: DataFrame) -> DataFrame:
        return increments.compute_customer_updates(
            table, batch_id, new_lines, settings.churn_days
        )

    batch_id = _merge_new_loads(
        workspace, load_raw(spark, data_dir), table, compute_updates
    )
    comparison = increments.with_new_line_counts(
        table.read(),
        table.read(before=batch_id),
        "customer_id",
        grown="updated",
        same="carried",
    )
    return comparison.select(*FEATURE_COLUMNS, "new_lines", "change")


def restate_weekly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate the weeks affected by newly loaded lines and return revenue before and after."""
    workspace = Workspace(spark, out_dir).child("weekly_restatements")
    table = KeyedTable(workspace, "weeks", WEEK_STATE_SCHEMA, ["week_start"])

    def compute_updates(batch_id: int, new_lines: DataFrame) -> DataFrame:
        previous_totals = table.read(before=batch_id)
        return increments.merge_sums(
            previous_totals, aggregate_weekly_totals(new_lines), ["week_start"]
        )

    batch_id = _merge_new_loads(
        workspace, load_raw(spark, data_dir), table, compute_updates
    )
    comparison = increments.with_new_line_counts(
        table.read(),
        table.read(before=batch_id),
        "week_start",
        grown="restated",
        same="unchanged",
    )
    return comparison.select(
        "week_start",
        micros_to_amount(F.col("previous.micros")).alias("revenue_before"),
        micros_to_amount(F.col("micros")).alias("revenue"),
        "new_lines",
        "change",
    )


def upsert_tracked_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert runs from the file-based store into the run table, overwriting matching runs."""
    table = KeyedTable(
        Workspace(spark, out_dir),
        "run_upserts",
        TABLE_SCHEMAS["tracked_runs"],
        ["run_id"],
    )
    if table.next_batch() == 0:
        table.upsert(0, read_table(spark, data_dir, "tracked_runs"))
    previous_runs = table.read()
    source_runs = parse_runs(read_tracking_files(spark, data_dir))
    changed_runs = increments.with_change_type(
        source_runs, previous_runs, "run_id"
    ).filter("change != 'unchanged'")
    table.upsert(table.next_batch(), changed_runs)
    return increments.with_change_type(table.read(), previous_runs, "run_id")


def _merge_new_loads(
    workspace: Workspace,
    raw: DataFrame,
    table: KeyedTable,
    compute_updates: Callable[[int, DataFrame], DataFrame],
) -> int:
    """Upsert ``compute_updates(batch_id, new_lines)`` and return the batch ID.

    Processed lines are retained so duplicates are detected however late they arrive. The upsert is
    written last and commits the batch; an uncommitted batch is rewritten on retry.
    """
    spark = workspace.spark
    processed_lines = LineLedger(workspace, "counted_lines", NARROW_LINE_SCHEMA)
    progress = BatchTable(workspace, "progress", "resume_from date")
    max_load_date_expr = utc_date(F.max("loaded_at"))
    max_load_date, cutoff = raw.agg(
        max_load_date_expr, F.date_sub(max_load_date_expr, RECENT_DAYS)
    ).first()

    def commit_batch(
        batch_id: int, batch_df: DataFrame, resume_from: date | None
    ) -> None:
        new_lines, _ = run_concurrently(
            spark,
            lambda: processed_lines.add(
                batch_id, fingerprint_details(filter_valid_rows(batch_df))
            ),
            lambda: progress.write(
                batch_id, create_literal_df(spark, [(resume_from,)], progress.schema)
            ),
        )
        table.upsert(batch_id, compute_updates(batch_id, new_lines))

    def is_loaded_before(day: date | None) -> Column:
        return F.col("loaded_at") < utc_midnight(F.lit(day)) if day else F.lit(False)

    if table.next_batch() == 0:
        commit_batch(0, raw.filter(is_loaded_before(cutoff)), resume_from=cutoff)
    batch_id = table.next_batch()
    watermark = progress.read_batches([batch_id - 1]).first().resume_from
    commit_batch(
        batch_id, raw.filter(~is_loaded_before(watermark)), resume_from=max_load_date
    )
    return batch_id
