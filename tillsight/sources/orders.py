"""Build invoice lines from a normalised order database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import format_utc_timestamp
from tillsight.functions.parsing import finite_or_null


def build_order_lines(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    part: DataFrame,
) -> DataFrame:
    """Build one uncleaned invoice line for each line item with a matching order.

    An unmatched part, customer or nation yields nulls. Orders are enriched with their country
    before the join to the much larger line item table. Every table except ``nation`` grows, so the
    choice between broadcast joins and skew handling is left to adaptive query execution.
    """
    countries = customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
    invoices = orders.join(countries, F.col("o_custkey") == F.col("c_custkey"), "left")
    quantity = finite_or_null(F.col("l_quantity"))
    return (
        lineitem.join(invoices, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(part, F.col("l_partkey") == F.col("p_partkey"), "left")
        .select(
            F.col("l_orderkey").cast("string").alias("invoice_no"),
            F.col("l_partkey").cast("string").alias("stock_code"),
            F.col("p_name").alias("description"),
            quantity.try_cast("int").alias("quantity"),
            F.col("o_orderdate").alias("invoice_date"),
            F.try_divide(finite_or_null(F.col("l_extendedprice")), quantity).alias(
                "unit_price"
            ),
            F.col("o_custkey").cast("string").alias("customer_id"),
            F.col("n_name").alias("country"),
        )
    )


def to_raw_transactions(lines: DataFrame) -> DataFrame:
    """Convert typed lines to the ``transactions_raw`` schema, setting ``loaded_at`` to now."""
    return lines.withColumns(
        {
            "invoice_date": format_utc_timestamp("invoice_date"),
            "loaded_at": F.current_timestamp(),
        }
    )
