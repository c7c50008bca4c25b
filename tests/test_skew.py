"""Test that skew-aware operators spread hot keys across tasks and match naive implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_largest_task_share, get_physical_plan
from tillsight.operators.joins import fits_broadcast, join_lookup
from tillsight.operators.ranking import with_rank, with_running_totals
from tillsight.operators.returns import match_returns
from tillsight.runtime import session_settings
from tillsight.sources.folders import split_lines


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of the rows share one key and some keys are null."""
    key = F.when(F.col("id") % 3 > 0, "hot").when(
        F.col("id") % 2 > 0, F.hex(F.col("id") % 50)
    )
    return spark.range(6000).select(
        "id", key.alias("key"), (F.hash("id") % 40).alias("value")
    )


@pytest.fixture
def unmerged_tasks(spark):
    """Disable partition coalescing and auto-broadcast to simulate cluster-scale shuffles."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, spark_conf):
        yield


def test_distributed_rank_matches_window_and_is_balanced(skewed, unmerged_tasks):
    order_by = [F.desc("value"), F.asc("id")]
    ranked_df = with_rank(skewed, "rank", ["key"], order_by)
    expected_rank = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    assert_same_rows(ranked_df, skewed.withColumn("rank", expected_rank))
    assert get_largest_task_share(ranked_df) < 0.2


def test_distributed_running_totals_match_window(skewed, unmerged_tasks):
    totals_df = with_running_totals(
        skewed, ["key"], [F.asc("id")], {"total": F.col("value")}
    )
    expected_total = F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(totals_df, skewed.withColumn("total", expected_total))


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_lookup_join_is_complete_and_balanced(skewed, unmerged_tasks, broadcast_bytes):
    counts_df = skewed.groupBy("key").count()
    joined_df = join_lookup(
        skewed.repartition(32), counts_df, ["key"], broadcast_bytes, rows_per_part=100
    )
    expected_count = F.count("*").over(Window.partitionBy("key"))
    assert_same_rows(joined_df, skewed.withColumn("count", expected_count))
    assert get_largest_task_share(joined_df) < 0.25
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)


@pytest.mark.parametrize("run_length", [1, 400], ids=["mixed", "long runs"])
def test_return_matching_distributes_hot_key_across_tasks(
    spark, unmerged_tasks, run_length
):
    rng = random.Random(3)
    signs = [
        sign
        for sign in rng.choices([1, -1], k=4000 // run_length)
        for _ in range(run_length)
    ]
    rows = [
        (
            rng.choice(["hot"] * 8 + ["a", "z"]),
            f"{n:04}",
            n // 3,
            sign * rng.randint(1, 9),
        )
        for n, sign in enumerate(signs)
    ]
    expected_units = Counter()
    sale_stacks = defaultdict(list)
    chronological_rows = sorted(reversed(rows), key=lambda row: (row[2], row[3] < 0))
    for customer, invoice, _, quantity in chronological_rows:
        sale_stacks[customer] += [invoice] * quantity
        for _ in range(min(-quantity, len(sale_stacks[customer]))):
            expected_units[sale_stacks[customer].pop(), invoice] += 1

    schema = "customer_id string, invoice_no string, second long, quantity int"
    extra_cols = {
        "stock_code": F.lit("mug"),
        "unit_price": F.lit(2.5),
        "invoice_date": F.timestamp_seconds("second"),
    }
    matches_df = match_returns(
        spark.createDataFrame(rows, schema).withColumns(extra_cols)
    )
    assert_same_rows(
        matches_df.select("sale_invoice", "return_invoice", "units"),
        [(*pair, units) for pair, units in expected_units.items()],
    )
    assert get_largest_task_share(matches_df) < 0.35


def test_broadcast_check_accounts_for_row_width(spark):
    wide_df = spark.range(2).withColumn("text", F.repeat(F.lit("x"), 1000))
    assert fits_broadcast(wide_df.drop("text"), 1000)
    assert not fits_broadcast(wide_df, 1000)


def test_large_file_is_split_across_tasks(spark, unmerged_tasks):
    large_file_df = spark.range(1).select(
        "id", F.repeat(F.lit("line\n"), 100_000).alias("content")
    )
    assert get_largest_task_share(split_lines(large_file_df, "id")) < 0.2
