"""Date and timestamp expressions. Dates are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    since_epoch = F.unix_seconds(timestamp).cast("interval second")
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def next_month_start(day: Column | str) -> Column:
    """Return the first day of the following month."""
    return F.add_months(month_start(day), 1)


def weekly_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` to ``end`` at seven-day intervals."""
    return F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))


def monthly_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` to ``end`` at one-month intervals."""
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def day_type(day: Column | str) -> Column:
    """Return ``month_start`` for the first of a month, otherwise ``weekend`` or ``weekday``."""
    return (
        F.when(F.dayofmonth(day) == 1, "month_start")
        .when(is_weekend(day), "weekend")
        .otherwise("weekday")
    )


def day_type_counts(start: Column, end: Column) -> dict[str, Column]:
    """Count the days of each ``day_type`` from ``start`` to ``end``, inclusive."""

    def count_weekend_days(days_from_monday: Column) -> Column:
        return F.floor(days_from_monday / 7) * 2 + F.greatest(
            days_from_monday % 7 - 5, F.lit(0)
        )

    total_days = F.datediff(end, start) + 1
    weekday_offset = F.weekday(start)
    month_starts = F.filter(
        monthly_sequence(month_start(start), end), lambda day: day >= start
    )
    weekend_count = (
        count_weekend_days(weekday_offset + total_days)
        - count_weekend_days(weekday_offset)
        - F.size(F.filter(month_starts, is_weekend))
    )
    month_start_count = F.size(month_starts).cast("bigint")
    return {
        "month_start": month_start_count,
        "weekend": weekend_count,
        "weekday": total_days - weekend_count - month_start_count,
    }
