"""Compute incremental updates from new invoice lines without rereading historical lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import utc_date
from tillsight.operators.features import (
    with_rfm_features,
    rollup_total_aggs,
    month_after_last_purchase,
    aggregate_purchases,
)
from tillsight.operators.joins import semi_join
from tillsight.runtime import materialize
from tillsight.sources.batch_tables import KeyedTable

CUSTOMER_STATE_SCHEMA = (
    "customer_id string, last_purchase date, frequency bigint, spend_micros double, "
    "line_count bigint, as_of date, recency int, monetary double, is_churned int"
)
SESSION_STATE_SCHEMA = (
    "customer_id string, as_of date, spells array<struct<"
    "first_purchase date, last_purchase date, alert_date date, returned_on date>>"
)


def merge_sums(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row per key in ``updates``, adding its non-key columns to the stored totals."""
    updates = materialize(updates.select(*stored.columns))
    sums = (F.sum(name).alias(name) for name in stored.columns if name not in keys)
    return (
        stored.join(updates, list(keys), "left_semi")
        .unionByName(updates)
        .groupBy(*keys)
        .agg(*sums)
    )


def _find_affected_customers(
    table: KeyedTable, batch_id: int, updates: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the stored customers that a batch must rewrite, and the new report date.

    These are the customers with new purchases, or all customers if the report date advances.
    """
    stored = table.read(before=batch_id)
    old_as_of = table.highest("as_of", before=batch_id)
    as_of = updates.agg(
        F.greatest(F.lit(old_as_of), month_after_last_purchase())
    ).first()[0]
    affected = (
        semi_join(stored, updates.select("customer_id"))
        if as_of == old_as_of
        else stored
    )
    return affected, F.lit(as_of).cast("date")


def compute_customer_updates(
    table: KeyedTable, batch_id: int, new_lines: DataFrame, churn_days: int
) -> DataFrame:
    """Return the ``CUSTOMER_STATE_SCHEMA`` rows to upsert for a batch of lines not yet counted."""
    new_totals = materialize(aggregate_purchases(new_lines))
    affected, as_of = _find_affected_customers(table, batch_id, new_totals)
    combined = affected.select(*new_totals.columns).unionByName(new_totals)
    return with_rfm_features(
        combined.groupBy("customer_id").agg(*rollup_total_aggs()), as_of, churn_days
    )


def compute_session_updates(
    table: KeyedTable, batch_id: int, valid_df: DataFrame, churn_days: int
) -> DataFrame:
    """Return the ``SESSION_STATE_SCHEMA`` rows to upsert for a batch of valid rows.

    The batch may include rows that were already processed. A session is a sequence of purchases
    with no gap above ``churn_days``. A new date can only extend, merge or start sessions, so only
    their boundaries need to be stored. A session gets an alert once the inactivity after it
    exceeds ``churn_days``.
    """
    purchase_dates = valid_df.select(
        "customer_id", utc_date("invoice_date").alias("first_purchase")
    ).distinct()
    new_sessions = materialize(purchase_dates).withColumn(
        "last_purchase", F.col("first_purchase")
    )
    affected, as_of = _find_affected_customers(table, batch_id, new_sessions)

    window = Window.partitionBy("customer_id").orderBy(
        "first_purchase", "last_purchase"
    )
    previous_end = F.max("last_purchase").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    inactive_days = F.datediff(F.coalesce("returned_on", as_of), "last_purchase")
    alert_date = F.when(
        inactive_days > churn_days, F.date_add("last_purchase", churn_days + 1)
    )
    session = F.struct("first_purchase", "last_purchase", "alert_date", "returned_on")
    return (
        affected.select("customer_id", F.inline("spells"))
        .select(*new_sessions.columns)
        .unionByName(new_sessions)
        .withColumn(
            "after_gap", F.datediff("first_purchase", previous_end) > churn_days
        )
        .withColumn("spell_no", F.count_if("after_gap").over(window))
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
        .withColumn("returned_on", F.lead("first_purchase").over(window))
        .withColumn("alert_date", alert_date)
        .groupBy("customer_id")
        .agg(
            as_of.alias("as_of"), F.sort_array(F.collect_list(session)).alias("spells")
        )
    )


def extract_churn_alerts(state: DataFrame) -> DataFrame:
    """Return the open and closed churn alerts in a ``SESSION_STATE_SCHEMA`` table."""
    sessions = state.select("customer_id", F.inline("spells")).drop("first_purchase")
    return sessions.filter(F.isnotnull("alert_date"))


def with_change_type(current: DataFrame, previous: DataFrame, key: str) -> DataFrame:
    """Mark each current row ``inserted``, ``updated`` or ``unchanged`` by null-safe comparison."""
    row = F.struct(*current.columns)
    change = (
        F.when(F.isnull("_previous"), "inserted")
        .when(F.equal_null(row, "_previous"), "unchanged")
        .otherwise("updated")
    )
    joined = current.join(previous.select(key, row.alias("_previous")), key, "left")
    return joined.select(*current.columns, change.alias("change"))


def with_new_line_counts(
    current: DataFrame, previous: DataFrame, key: str, grown: str, same: str
) -> DataFrame:
    """Compare two snapshots of a table with a ``line_count``.

    Adds the earlier row as the struct ``previous``, the count difference as ``new_lines``, and a
    ``change`` label: "inserted" for new keys, ``grown`` if the count increased, else ``same``.
    """
    new_lines = F.col("line_count") - F.zeroifnull("previous.line_count")
    change = (
        F.when(F.isnull("previous"), "inserted")
        .when(new_lines > 0, grown)
        .otherwise(same)
    )
    joined = current.join(
        previous.select(key, F.struct("*").alias("previous")), key, "left"
    )
    return joined.withColumns({"new_lines": new_lines, "change": change})


def find_added_rows(incoming: DataFrame, existing: DataFrame, day: Column) -> DataFrame:
    """Return the incoming rows missing from ``existing``, counting duplicates as EXCEPT ALL does.

    The inputs are first compared by row count and checksum per day, so that only rows from the
    days that differ are shuffled.
    """

    def compute_daily_checksums(df: DataFrame) -> DataFrame:
        checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))
        return df.groupBy(day.alias("_day")).agg(F.count("*"), checksum)

    changed_days = materialize(
        compute_daily_checksums(incoming)
        .subtract(compute_daily_checksums(existing))
        .select("_day")
    )
    incoming_subset, existing_subset = (
        semi_join(df.withColumn("_day", day), changed_days)
        for df in (incoming, existing)
    )
    return incoming_subset.drop("_day").exceptAll(existing_subset.drop("_day"))
