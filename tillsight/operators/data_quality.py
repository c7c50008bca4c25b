"""Data quality metrics for ingested data and the rows removed by cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import SECONDS_PER_DAY, seconds_between, utc_date
from tillsight.functions.money import micros_to_amount, line_micros
from tillsight.operators.cleaning import (
    VALIDATION_RULES,
    with_failed_rule,
    fingerprint_details,
)
from tillsight.operators.joins import join_lookup
from tillsight.runtime import materialize, create_literal_df
from tillsight.sources.schemas import LINE_COLUMNS


def summarize_cleaning_outcomes(raw_df: DataFrame) -> DataFrame:
    """Return row counts and amounts per outcome: each failed rule, ``duplicate`` and ``kept``."""
    failed_rule = F.col("failed_rule")
    copies = F.col("copies")
    micros = F.col("micros")
    is_valid = failed_rule.isNull()
    checked_df = fingerprint_details(with_failed_rule(raw_df.select(*LINE_COLUMNS)))
    # Null out the keys of rejected rows so that each task shuffles only one row per rule.
    keys = {
        name: F.when(is_valid, F.col(name))
        for name in checked_df.drop("failed_rule").columns
    }
    grouped_df = (
        checked_df.withColumns({"micros": line_micros(), **keys})
        .groupBy(failed_rule, *keys)
        .agg(F.count("*").alias("copies"), F.sum(micros).alias("micros"))
    )
    outcome_specs = {
        name: (failed_rule == name, copies, micros) for name in VALIDATION_RULES
    } | {
        "duplicate": (is_valid, copies - 1, micros - micros / copies),
        "kept": (is_valid, F.lit(1), micros / copies),
    }
    outcome_aggs = [
        F.struct(
            F.lit(name).alias("outcome"),
            F.zeroifnull(F.sum(F.when(condition, row_count))).alias("row_count"),
            F.zeroifnull(
                micros_to_amount(F.sum(F.when(condition, amount_micros)))
            ).alias("amount"),
        )
        for name, (condition, row_count, amount_micros) in outcome_specs.items()
    ]
    return (
        grouped_df.agg(
            F.array(*outcome_aggs).alias("outcomes"), F.sum(copies).alias("all_rows")
        )
        .select(F.inline("outcomes"), "all_rows")
        .select(
            "outcome",
            "row_count",
            F.zeroifnull(F.try_divide("row_count", "all_rows")).alias("share"),
            "amount",
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact null, distinct, empty and non-positive counts, one row per column.

    The table is scanned once, and only each column's distinct values are shuffled.
    """
    dtypes = dict(df.dtypes)
    text_cols = [name for name in columns if dtypes[name] == "string"]

    def to_value_struct(name: str) -> Column:
        text, number = (
            (F.col(name), F.lit(None))
            if name in text_cols
            else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    unpivoted_df = df.select(F.inline(F.array(*map(to_value_struct, columns))))
    # Add a zero count per column so that every column is reported even for an empty table.
    zero_counts_df = create_literal_df(
        df.sparkSession,
        [(name, None, None, 0) for name in columns],
        "column_name string, text string, number double, count bigint",
    )
    is_text = F.col("column_name").isin(text_cols)
    is_null = F.isnull("text") & F.isnull("number")
    return (
        unpivoted_df.groupBy("column_name", "text", "number")
        .count()
        .unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.when(is_text, count_where(F.col("text") == "")).alias("empty_count"),
            F.max(F.length("text")).alias("max_length"),
            F.when(~is_text, count_where(F.col("number") <= 0)).alias(
                "non_positive_count"
            ),
        )
    )


def count_daily_loads(
    raw_df: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count total rows, failures per rule, valid rows and late valid rows for each load date."""
    failed_rule = F.col("failed_rule")
    is_late = seconds_between("invoice_date", "loaded_at") > late_after_seconds
    return (
        with_failed_rule(raw_df)
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(failed_rule == name).alias(name) for name in VALIDATION_RULES),
            F.count_if(failed_rule.isNull()).alias("valid_rows"),
            F.count_if(failed_rule.isNull() & is_late).alias("late_rows"),
        )
    )


def deduplicate_files(files_df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the earliest landed file per ``digest``, breaking ties by smallest file name."""
    earliest = F.min(F.struct("landed_at", "file_name", *tie_breakers))
    return (
        files_df.groupBy("digest")
        .agg(earliest.alias("first"))
        .select("digest", "first.*")
    )


def build_file_manifest(files_df: DataFrame, parsed_lines_df: DataFrame) -> DataFrame:
    """List each file's size, landed and rejected line counts, and the file it duplicates, if any."""
    metadata_df = materialize(files_df)
    originals_df = deduplicate_files(metadata_df).select(
        "digest", F.col("file_name").alias("original")
    )
    line_counts_df = parsed_lines_df.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count("reason").alias("rejected")
    )
    return (
        join_lookup(metadata_df, originals_df, ["digest"])
        .join(line_counts_df, "file_name", "left")
        .select(
            "file_name",
            "size_bytes",
            F.zeroifnull(F.col("lines") - F.col("rejected")).alias("landed_lines"),
            F.zeroifnull("rejected").alias("rejected_lines"),
            F.nullif("original", "file_name").alias("copy_of"),
        )
    )
