"""Ingest export files, clean invoice lines and report on rejected rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import (
    clean_lines,
    find_duplicate_lines,
    unreadable_dates,
)
from tillsight.operators.data_quality import (
    summarize_cleaning_outcomes,
    profile_columns,
    build_file_manifest,
)
from tillsight.plans.inputs import (
    CLEAN_TABLE,
    RAW_TABLE,
    load_clean,
    load_raw,
    count_rows_to_clean,
)
from tillsight.runtime import (
    materialize,
    run_concurrently,
    session_settings,
    shuffle_conf_for_rows,
)
from tillsight.sources import exports
from tillsight.sources.clean_csv import read_clean_csv, write_clean_csv
from tillsight.sources.orders import to_raw_transactions, build_order_lines
from tillsight.sources.schemas import DETAIL_COLUMNS, LINE_COLUMNS
from tillsight.sources.tables import read_tables
from tillsight.sources.workspace import Workspace

log = logging.getLogger(__name__)

LANDED_TABLE = "landed_lines"
REJECT_TABLE = "export_rejects"
BAD_DATE_TABLE = "unreadable_dates"
PREVIEW_ROWS = 5


def store_landed_lines(workspace: Workspace, data_dir: str) -> DataFrame:
    """Write well-formed export lines as parsed and quarantine malformed lines."""
    spark = workspace.spark
    parsed = exports.parse_export_lines(exports.read_export_lines(spark, data_dir))
    landed, _ = run_concurrently(
        spark,
        lambda: workspace.write(LANDED_TABLE, exports.select_landed_lines(parsed)),
        lambda: workspace.quarantine(
            REJECT_TABLE, exports.read_rejected_lines(spark, data_dir)
        ),
    )
    if landed.isEmpty():
        log.warning("There are no export lines to land in %s.", data_dir)
    return landed


def store_clean_lines(workspace: Workspace, raw: DataFrame) -> DataFrame:
    """Write the clean table, quarantine unparseable dates, and log row counts and a preview."""
    spark, raw_count = workspace.spark, raw.count()
    with session_settings(spark, shuffle_conf_for_rows(spark, raw_count)):
        clean, _ = run_concurrently(
            spark,
            lambda: workspace.write(CLEAN_TABLE, clean_lines(raw)),
            lambda: workspace.quarantine(BAD_DATE_TABLE, unreadable_dates(raw)),
        )
    clean_count = clean.count()
    log.info(
        "Read %d rows, dropped %d and kept %d.",
        raw_count,
        raw_count - clean_count,
        clean_count,
    )
    log.info(
        "The first clean lines:\n%s", "\n".join(map(str, clean.take(PREVIEW_ROWS)))
    )
    return clean


def land_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all delivered CSV exports as typed rows tagged with their source file.

    No cleaning is applied: duplicates, returns and invalid dates are retained. Writes
    ``landed_lines`` and quarantines malformed lines in ``export_rejects``.
    """
    return store_landed_lines(Workspace(spark, out_dir), data_dir)


def export_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write malformed export lines with their location and reject reason for the sender to fix."""
    rejected = exports.read_rejected_lines(spark, data_dir)
    return Workspace(spark, out_dir).write(REJECT_TABLE, rejected)


def export_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of all delivered files, linking each duplicate to the earlier file."""
    parsed = exports.parse_export_lines(exports.read_export_lines(spark, data_dir))
    return build_file_manifest(exports.describe_export_files(spark, data_dir), parsed)


def clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw lines and drop returns and rows with no customer ID or an unparseable date.

    Writes ``clean_transactions`` and quarantines otherwise valid rows with an unparseable date in
    ``unreadable_dates``.
    """
    return store_clean_lines(Workspace(spark, out_dir), load_raw(spark, data_dir))


def export_clean_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export clean lines to the ``clean_csv`` directory for other tools and read them back."""
    workspace = Workspace(spark, out_dir)
    with session_settings(
        spark, shuffle_conf_for_rows(spark, count_rows_to_clean(spark, data_dir))
    ):
        write_clean_csv(workspace, load_clean(spark, data_dir, *DETAIL_COLUMNS))
    return read_clean_csv(workspace)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and amount dropped by each cleaning rule, and the totals retained."""
    return summarize_cleaning_outcomes(load_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, distinct, empty and non-positive values in each raw column."""
    return profile_columns(load_raw(spark, data_dir), LINE_COLUMNS)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lines with their first and last load times."""
    raw = load_raw(spark, data_dir)
    with session_settings(spark, shuffle_conf_for_rows(spark, raw.count())):
        return materialize(find_duplicate_lines(raw))


def transactions_from_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Denormalize an order database into invoice lines and write them to ``order_lines``."""
    return Workspace(spark, out_dir).write(
        "order_lines", _load_order_lines(spark, data_dir)
    )


def import_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import an order database as raw lines for downstream jobs.

    Point their ``data_dir`` at the ``imported_orders`` directory under ``out_dir``.
    """
    raw = to_raw_transactions(_load_order_lines(spark, data_dir))
    return Workspace(spark, out_dir).child("imported_orders").write(RAW_TABLE, raw)


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("lineitem", "orders", "customer", "nation", "part")
    return build_order_lines(*read_tables(spark, data_dir, *table_names))
