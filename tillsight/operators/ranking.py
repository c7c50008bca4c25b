"""Ranks and running totals over groups too large for one task.

A window puts each group into a single task. Here the rows are range-partitioned instead, and each
partition's running totals are offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import join_null_safe
from tillsight.runtime import materialize


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression.

    ``order_by`` must be unique within a group. The input is read twice, once to sample the range
    boundaries, so materialize it first if it is expensive to compute.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_by, "_slice"]

    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first group can start in an earlier one, so each has at most one offset row.
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
            F.row_number().over(group_window).alias("_piece_no"),
        )
        .filter(F.col("_piece_no") > 1)
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_null_safe(
        partitioned, F.broadcast(offsets), partition_keys, "left"
    ).select(
        *df.columns,
        *(
            (F.zeroifnull(f"_before_{name}") + F.sum(value).over(running_window)).alias(
                name
            )
            for name, value in totals.items()
        ),
    )


def with_rank(
    df: DataFrame, output_col: str, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based rank within its group."""
    return with_running_totals(df, group_by, order_by, {output_col: F.lit(1)})
