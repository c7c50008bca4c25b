"""Test column expressions against plain Python reference implementations."""

import hashlib
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_data import INVALID_DATES
from tests.helpers import assert_same_rows, parse_timestamp
from tillsight.functions import dates, money, parsing, splits
from tillsight.functions.labels import Thresholds, churn_flag, segment_label
from tillsight.runtime import session_settings, create_literal_df


def test_segment_labels_change_exactly_at_thresholds(spark):
    cases = [
        (29, 5, 8000.0, "Champion"),
        (30, 5, 8000.0, "Loyal/High Value"),
        (29, 4, 8000.0, "Standard"),
        (29, 5, 7999.99, "Standard"),
        (29, 29, 999.99, "New Customer"),
        (29, 30, 999.99, "Standard"),
        (29, 29, 1000.0, "Standard"),
        (30, 1, 1.0, "Standard"),
        (89, 1, 1.0, "Standard"),
        (90, 1, -1.0, "At-Risk/Churned"),
        (None, 5, 8000.0, "Standard"),
        (1, None, 1.0, "Standard"),
        (1, 1, None, "Standard"),
    ]
    df = create_literal_df(
        spark, cases, "recency int, frequency bigint, monetary double, label string"
    )
    assert_same_rows(df.withColumn("label", segment_label(Thresholds())), cases)


def test_churn_flag_is_set_only_above_threshold(spark):
    flags_df = spark.range(59, 62).select("id", churn_flag(F.col("id"), 60))
    assert_same_rows(flags_df, [(59, 0), (60, 0), (61, 1)])


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Europe/London"])
def any_zone(spark, request):
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_invalid_or_misformatted_timestamps_parse_to_null(spark, any_zone):
    invalid_df = create_literal_df(spark, zip(INVALID_DATES), "text string")
    assert invalid_df.filter(
        parsing.parse_utc_time(F.col("text")).isNotNull()
    ).isEmpty()


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, any_zone):
    texts = ["2024-03-10 02:30:00", "1969-12-31 23:59:59", "0001-01-01 00:00:00"]
    timestamp_col = parsing.parse_utc_time(F.col("text"))
    date_col = dates.utc_date(timestamp_col)
    parsed_df = create_literal_df(spark, zip(texts), "text string").select(
        dates.format_utc_timestamp(timestamp_col),
        timestamp_col,
        date_col,
        dates.utc_midnight(date_col),
    )
    assert_same_rows(
        parsed_df,
        [
            (
                text,
                parse_timestamp(text),
                parse_timestamp(text).date(),
                parse_timestamp(text[:10]),
            )
            for text in texts
        ],
    )


def test_next_month_start_handles_year_rollover(spark):
    assert spark.range(1).select(
        dates.next_month_start(F.lit(date(2011, 12, 9)))
    ).first() == (
        date(2012, 1, 1),
    )


def test_day_type_counts_match_python_reference(spark):
    def get_day_type(day):
        return (
            "month_start"
            if day.day == 1
            else "weekend" if day.weekday() >= 5 else "weekday"
        )

    count_cols = dates.day_type_counts(F.col("first"), F.col("last"))
    expected = []
    for offset in range(40):
        for length in (*range(16), 31, 400):
            days = [
                date(2024, 5, 25) + timedelta(offset + step)
                for step in range(length + 1)
            ]
            counts = Counter(map(get_day_type, days))
            expected.append((days[0], days[-1], *(counts[name] for name in count_cols)))
    ranges_df = create_literal_df(
        spark, [row[:2] for row in expected], "first date, last date"
    )
    assert_same_rows(ranges_df.withColumns(count_cols), expected)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 500), st.decimals(-50, 5000, places=4)), min_size=1
    )
)
def test_money_sum_and_rounding_match_decimal_arithmetic(spark, line_items):
    rows = [(quantity, float(price)) for quantity, price in line_items]
    shuffled_df = create_literal_df(
        spark, rows, "quantity int, unit_price double"
    ).repartition(3)
    exact_total = sum(quantity * price for quantity, price in line_items)
    total = shuffled_df.agg(
        money.micros_to_rounded_amount(F.sum(money.line_micros()))
    ).first()[0]
    assert total == float(exact_total.quantize(Decimal("0.001"), ROUND_HALF_UP))


def test_extreme_prices_do_not_overflow_or_underflow(spark):
    df = create_literal_df(
        spark, [(2, 1e200), (10**9, 1.25e-9)], "quantity int, unit_price double"
    )
    assert_same_rows(
        df.select(money.micros_to_rounded_amount(money.line_micros())),
        [(2e200,), (1.25,)],
    )


def test_split_is_determined_by_key_hash(spark):
    def assign_split(key):
        key_hash = int(hashlib.md5(key.encode()).hexdigest()[:4], 16)
        return (key, True, None) if key_hash % 5 == 4 else (key, False, key_hash % 3)

    keys = [f"é{number}" for number in range(200)]
    df = create_literal_df(spark, zip(keys), "key string")
    assert_same_rows(
        df.select("key", splits.is_test("key"), splits.fold("key")),
        list(map(assign_split, keys)),
    )
