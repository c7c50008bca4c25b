"""Match returned units to the sales that they cancel, and deduct them from weekly revenue.

Matching is LIFO: a returned unit cancels the latest unmatched unit with the same customer, product
and price that was sold at or before the time of the return.
"""

from collections import Counter
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.functions.money import line_micros, micros_to_rounded_amount
from tillsight.operators import brackets
from tillsight.operators.joins import semi_join
from tillsight.operators.series import line_week
from tillsight.runtime import (
    materialize,
    register_module_by_value,
    create_literal_df,
    union_all,
)

register_module_by_value(brackets.__name__)

MATCH_KEYS = ["customer_id", "stock_code", "unit_price"]
MATCH_INPUT_COLUMNS = [*MATCH_KEYS, "invoice_no", "invoice_date", "quantity"]
MATCH_SCHEMA = (
    "customer_id string, stock_code string, unit_price double, sale_invoice string, "
    "sold_at timestamp, return_invoice string, returned_at timestamp, units bigint"
)


def match_returns(lines: DataFrame) -> DataFrame:
    """Match returns to sales, producing one row per pair with the number of cancelled ``units``.

    Lines whose match key has returns are range-partitioned and matched within each partition, so
    a hot key spans many tasks. Unmatched units are then matched across partitions, with each
    pair of partitions handled separately.
    """
    return_keys = materialize(
        lines.filter(F.col("quantity") < 0).select(MATCH_KEYS).distinct()
    )
    partitioned = (
        semi_join(lines, return_keys)
        .select(MATCH_INPUT_COLUMNS)
        .repartitionByRange(*_reverse_chronological_order())
    )
    local_results = materialize(
        _match_within_partitions(partitioned.withColumn("part", F.spark_partition_id()))
    )
    is_match = F.col("side") == brackets.MATCHED
    cross_partition_results = _match_within_partitions(
        _route_unmatched_lines(local_results.filter(~is_match)).repartition("part")
    )
    return (
        local_results.union(cross_partition_results)
        .filter(is_match)
        .drop("part", "side", "before")
    )


def compute_weekly_net_revenue(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute weekly revenue net of cancelled sales, reporting unmatched returns separately."""

    def to_ledger_entries(
        df: DataFrame, kind: Column, time_col: str, units: Column
    ) -> DataFrame:
        columns = ("kind", "invoice_date", "quantity", "unit_price")
        return df.select(kind, time_col, units, "unit_price").toDF(*columns)

    def sum_for_kind(kind: str, value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("kind") == kind, value)))

    units = F.col("quantity").cast("bigint")
    line_kind = F.when(units > 0, "sold").otherwise("open")
    ledger = union_all(
        [
            to_ledger_entries(lines, line_kind, "invoice_date", F.abs(units)),
            to_ledger_entries(matches, F.lit("cancelled"), "sold_at", F.col("units")),
            to_ledger_entries(matches, F.lit("open"), "returned_at", -F.col("units")),
        ]
    )
    gross = sum_for_kind("sold", line_micros())
    cancelled = sum_for_kind("cancelled", line_micros())
    return ledger.groupBy(line_week()).agg(
        micros_to_rounded_amount(gross).alias("gross_revenue"),
        sum_for_kind("cancelled", units).alias("returned_units"),
        micros_to_rounded_amount(cancelled).alias("returned_revenue"),
        micros_to_rounded_amount(gross - cancelled).alias("net_revenue"),
        sum_for_kind("open", units).alias("unmatched_units"),
        micros_to_rounded_amount(sum_for_kind("open", line_micros())).alias(
            "unmatched_value"
        ),
    )


def _reverse_chronological_order() -> list[Column | str]:
    """Build the sort order. Returns precede sales with the same timestamp so they can match them."""
    return [
        *MATCH_KEYS,
        F.desc("invoice_date"),
        F.col("quantity") > 0,
        "invoice_no",
        "quantity",
    ]


def _match_within_partitions(lines: DataFrame) -> DataFrame:
    """Return the matches per ``part`` and match key, plus unmatched units at its boundaries."""
    schema = StructType.fromDDL(f"part int, {MATCH_SCHEMA}, side int, before bigint")
    return (
        lines.select("part", *MATCH_INPUT_COLUMNS)
        .sortWithinPartitions("part", *_reverse_chronological_order())
        .mapInArrow(partial(brackets.pair_lines, to_arrow_schema(schema)), schema)
    )


def _route_unmatched_lines(unmatched: DataFrame) -> DataFrame:
    """Convert units that match across partitions to lines, giving both sides the same ``part``."""
    start = F.greatest("before", "first")
    end = F.least(F.col("before") + F.col("units"), "end")
    return (
        unmatched.join(
            F.broadcast(_plan_partition_transfers(unmatched)), ["part", "side"]
        )
        .filter(start < end)
        .select(
            F.col("transfer").alias("part"),
            *MATCH_KEYS,
            F.coalesce("sale_invoice", "return_invoice").alias("invoice_no"),
            F.coalesce("sold_at", "returned_at").alias("invoice_date"),
            (F.col("side") * (end - start)).alias("quantity"),
        )
    )


def _plan_partition_transfers(unmatched: DataFrame) -> DataFrame:
    """For each pair of partitions with matching units, return the unit range each contributes.

    The plan is small: a partition has at most two totals, and there are fewer transfers than totals.
    """
    totals = unmatched.groupBy(
        "part", "side", F.struct(*MATCH_KEYS).alias("article")
    ).agg(F.sum(F.col("side") * F.col("units")).alias("units"))
    sorted_totals = sorted(totals.collect(), key=lambda row: (row.part, -row.side))
    matched_pairs = (
        pair
        for _, key_totals in groupby(sorted_totals, lambda row: row.article)
        for pair in brackets.match_units(
            ((row.part, row.side), row.units) for row in key_totals
        )
        if None not in pair
    )
    ranges, offsets = [], Counter()
    for transfer_id, (*sides, units) in enumerate(matched_pairs):
        for side in sides:
            ranges.append((transfer_id, *side, offsets[side], offsets[side] + units))
            offsets[side] += units
    return create_literal_df(
        unmatched.sparkSession,
        ranges,
        "transfer int, part int, side int, first bigint, end bigint",
    )
