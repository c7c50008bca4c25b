"""Monetary expressions whose sums are independent of row order.

Floating-point addition is order-dependent, so a customer near a segment threshold could change
label between runs. Amounts are therefore represented in micros (millionths of a currency unit).
Prices with up to six decimal places become integers, which doubles sum exactly up to nine billion
currency units. More precise prices and larger totals fall back to ordinary double precision;
unlike decimals, they do not overflow or get truncated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000.0
MONEY_DECIMALS = 3


def line_micros() -> Column:
    """Return ``quantity`` times ``unit_price`` in micros, or null if either is null."""
    price = F.col("unit_price")
    micros = price * MICROS_PER_UNIT
    rounded = F.rint(micros)
    return F.col("quantity") * F.when(
        rounded / MICROS_PER_UNIT == price, rounded
    ).otherwise(micros)


def micros_to_amount(micros: Column) -> Column:
    """Convert micros to currency units."""
    return micros / MICROS_PER_UNIT


def micros_to_rounded_amount(micros: Column) -> Column:
    """Convert micros to currency units, rounded half up to three decimal places."""
    return F.round(micros_to_amount(micros), MONEY_DECIMALS)
