"""Strict string parsers that return null for invalid input, with or without ANSI mode.

Spark's casts alone are too lenient: they trim whitespace and accept ``1.5d`` or ``2024-1-5``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
DATE_TIME_PATTERN = DATE + r" \d\d:\d\d:\d\d"

# Years 1 to 9999, in milliseconds since the Unix epoch.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    The optimizer inlines a plain projection into every filter that references it, but does not
    inline generators.
    """
    return F.explode(F.array(expr))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer, returning null if it overflows ``data_type``."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    return F.when(
        is_full_match(text, DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(is_full_match(text, DATE), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC, regardless of the session time zone."""
    # Parsing a zone suffix is much slower than parsing the timestamp, so skip it in UTC sessions.
    is_utc_session = F.current_timezone().isin("UTC", "Etc/UTC")
    utc_text = F.when(is_utc_session, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(
        is_full_match(text, DATE_TIME_PATTERN), utc_text.try_cast("timestamp")
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse integer milliseconds since the Unix epoch as a timestamp."""
    millis = parse_integer(text, "bigint")
    return F.timestamp_millis(F.when(millis.between(*EPOCH_MILLIS_RANGE), millis))


def normalize_id(text: Column) -> Column:
    """Strip a single trailing ``.0``, which spreadsheet tools append to integer IDs."""
    return F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)
