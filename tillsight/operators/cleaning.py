"""Validate and deduplicate raw rows to produce clean invoice lines.

A row is valid if it has a positive quantity, a customer ID and a parseable date. Valid rows that
match on all eight columns are duplicates. Text is never trimmed or case-folded, and rows are not
filtered by price: a free or discounted line is still a purchase.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import (
    finite_or_null,
    normalize_id,
    evaluate_once,
    parse_utc_time,
)
from tillsight.sources.schemas import DETAIL_COLUMNS, LINE_COLUMNS

VALIDATION_RULES = ("bad_quantity", "no_customer", "bad_date")


def _has_positive_quantity() -> Column:
    return F.col("quantity") > 0


def _has_customer() -> Column:
    return ~F.col("customer_id").isin("", ".0")


def _cast_columns(df: DataFrame) -> DataFrame:
    return (
        df.withColumn(
            "invoice_date", evaluate_once(parse_utc_time(F.col("invoice_date")))
        ).withColumn("customer_id", normalize_id(F.col("customer_id")))
        # Adding zero normalizes -0.0 to 0.0; the streaming state store would treat them as distinct.
        .withColumn("unit_price", finite_or_null(F.col("unit_price")) + 0.0)
    )


def _filter_valid_customer_and_date(raw_df: DataFrame) -> DataFrame:
    return _cast_columns(raw_df.filter(_has_customer())).filter(
        F.isnotnull("invoice_date")
    )


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return typed rows that pass all validation rules, keeping duplicates and extra columns."""
    return _filter_valid_customer_and_date(raw_df.filter(_has_positive_quantity()))


def with_failed_rule(raw_df: DataFrame) -> DataFrame:
    """Cast all rows and add ``failed_rule``, the first of ``VALIDATION_RULES`` that each fails."""
    non_date_failure = F.when(
        _has_positive_quantity() & _has_customer(), None
    ).otherwise(
        F.when(_has_positive_quantity(), "no_customer").otherwise("bad_quantity")
    )
    return _cast_columns(raw_df.withColumn("failed_rule", non_date_failure)).withColumn(
        "failed_rule",
        F.coalesce("failed_rule", F.when(F.isnull("invoice_date"), "bad_date")),
    )


def unreadable_dates(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that are rejected only because their date cannot be parsed."""
    return raw_df.filter(
        _has_positive_quantity()
        & _has_customer()
        & parse_utc_time(F.col("invoice_date")).isNull()
    )


def clean_lines(raw_df: DataFrame) -> DataFrame:
    """Return the distinct valid lines. Duplicates are combined map-side, before the shuffle."""
    return filter_valid_rows(raw_df).select(*LINE_COLUMNS).distinct()


def fingerprint_details(df: DataFrame, detail_cols: Sequence[str] = ()) -> DataFrame:
    """Replace all ``DETAIL_COLUMNS`` except ``detail_cols`` with a single ``fingerprint`` hash.

    This roughly halves the deduplication shuffle. The fingerprint only distinguishes lines with the
    same invoice, customer, timestamp (to the second), quantity and price, with a collision
    probability of 1 in 2^64 per pair.
    """
    hashed_cols = [name for name in DETAIL_COLUMNS if name not in detail_cols]
    # xxhash64 skips nulls, so null flags are needed to distinguish a value in different columns.
    fingerprint = F.xxhash64(*map(F.isnull, hashed_cols), *hashed_cols)
    return df.withColumn("fingerprint", fingerprint).drop(*hashed_cols)


def clean_sales(raw_df: DataFrame, detail_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per clean line, dropping any ``DETAIL_COLUMNS`` not in ``detail_cols``."""
    if set(detail_cols) >= set(DETAIL_COLUMNS):
        return clean_lines(raw_df)
    return _deduplicate_lines(filter_valid_rows(raw_df), detail_cols)


def clean_sales_and_returns(
    raw_df: DataFrame, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``clean_sales``, but also include returns (lines with a negative quantity)."""
    return _deduplicate_lines(
        _filter_valid_customer_and_date(raw_df.filter(F.col("quantity") != 0)),
        detail_cols,
    )


def _deduplicate_lines(df: DataFrame, detail_cols: Sequence[str] = ()) -> DataFrame:
    return (
        fingerprint_details(df.select(*LINE_COLUMNS), detail_cols)
        .distinct()
        .drop("fingerprint")
    )


def find_duplicate_lines(raw_df: DataFrame) -> DataFrame:
    """Return clean lines loaded more than once, with their count and first and last load times."""
    return (
        filter_valid_rows(raw_df)
        .groupBy(*LINE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("copies") > 1)
    )


def find_new_lines(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    *agg_exprs: Column,
    layout: tuple[int, Column] | None = None,
) -> DataFrame:
    """Return the distinct incoming lines absent from ``existing_df``, keyed on all its columns.

    ``agg_exprs`` are computed over each line's incoming rows. A single aggregation both
    deduplicates the input and excludes existing lines; an anti-join would need a second shuffle.

    ``layout`` is a partition count and a partition ID expression, which must give duplicates the
    same ID. The output keeps that partitioning, but duplicates are no longer combined map-side.
    """
    combined_df = incoming_df.unionByName(
        existing_df.withColumn("_stored", F.lit(1)), allowMissingColumns=True
    )
    keys = existing_df.columns
    if layout:
        num_partitions, partition_id = layout
        combined_df = combined_df.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )
        keys = ["_task", *keys]
    return (
        combined_df.groupBy(*keys)
        .agg(F.count("_stored").alias("_stored"), *agg_exprs)
        .filter(F.col("_stored") == 0)
        .drop("_stored", "_task")
    )
