"""Turn daily demand forecasts into orders of whole boxes ahead of each peak."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import is_weekend

# A shortfall below half a unit rounds to zero, so dormant products are not restocked.
NEGLIGIBLE_UNITS = 0.5
MAX_PERIOD_DAYS = 7


def peak_start(day: Column) -> Column:
    """Return the start date of the latest peak that began on or before ``day``.

    A peak is a weekend or the first of a month. Adjacent or overlapping peaks are merged.
    """
    saturday = F.date_sub(F.next_day(day, "Saturday"), 7)
    month_start = F.trunc(day, "month")
    is_same_peak = F.datediff(month_start, saturday).between(-1, 2)
    return F.when(is_same_peak, F.least(saturday, month_start)).otherwise(
        F.greatest(saturday, month_start)
    )


def with_stock(products: DataFrame, stock: DataFrame, usual_box: int) -> DataFrame:
    """Add each product's ``units_per_box`` and its total units ``on_hand`` across stock rows.

    Stock codes with no exact match are trimmed and uppercased before joining. Products without a
    valid box size default to ``usual_box``, and negative stock counts are treated as zero.
    """
    product_codes = products.select("stock_code", F.col("stock_code").alias("exact"))
    resolved_code = F.coalesce("exact", F.upper(F.trim("stock_code"))).alias(
        "stock_code"
    )
    box_size = F.col("units_per_box")
    stock_by_product = (
        stock.join(product_codes, "stock_code", "left")
        .groupBy(resolved_code)
        .agg(
            F.min(F.when(box_size > 0, box_size)).alias("units_per_box"),
            F.sum(F.greatest("on_hand", F.lit(0))).alias("on_hand"),
        )
    )
    defaults = {"units_per_box": usual_box, "on_hand": 0}
    return products.join(stock_by_product, "stock_code", "left").fillna(defaults)


def plan_orders(
    forecasts: DataFrame, products: DataFrame, service_level: float
) -> DataFrame:
    """Plan one order per product and peak, due the day before and lasting until the next peak.

    ``forecasts`` holds ``yhat`` per ``stock_code`` and ``ds``. ``products`` holds each product's
    ``units_per_box``, ``on_hand`` and ``noise``, the standard deviation of daily forecast errors.

    Stock is replenished to the expected demand plus enough safety stock to avoid a stockout with
    probability ``service_level``. Expected surplus carries over to the next order, so a slow
    seller does not get a new box every week. Periods ending past the forecast horizon are skipped.
    """
    peak_type = F.concat_ws(
        "_and_",
        F.when(F.bool_or(is_weekend("ds")), "weekend"),
        F.when(F.bool_or(F.dayofmonth("ds") == 1), "month_start"),
    )
    periods = (
        forecasts.groupBy("stock_code", peak_start(F.col("ds")).alias("covers_from"))
        .agg(
            F.min("ds").alias("first_forecast"),
            F.max("ds").alias("covers_to"),
            F.count("*").alias("days"),
            peak_type.alias("peak"),
            F.sum("yhat").alias("expected_units"),
        )
        .filter(peak_start(F.date_add("covers_to", 1)) > F.col("covers_to"))
    )

    # It is too late to order for a period in progress, so its sales are capped at stock on hand.
    is_upcoming = F.col("first_forecast") == F.col("covers_from")
    demand = F.col("expected_units")
    on_hand = F.col("on_hand")
    sales = F.when(is_upcoming, demand).otherwise(F.least(demand, on_hand))
    window = Window.partitionBy("stock_code").orderBy("covers_from")
    box_size = F.col("units_per_box")
    cumulative_boxes = F.col("boxes_so_far")
    shortfall = F.col("short_so_far")
    safety_stock = F.col("noise") * F.sqrt("days") * NormalDist().inv_cdf(service_level)
    boxes_needed = F.greatest(
        F.ceil((shortfall + safety_stock - NEGLIGIBLE_UNITS) / box_size), F.lit(0)
    )
    return (
        periods.join(products, "stock_code")
        .withColumn("short_so_far", F.sum(sales).over(window) - on_hand)
        .filter(is_upcoming)
        .withColumn("boxes_so_far", F.max(boxes_needed).over(window))
        .select(
            "stock_code",
            F.date_sub("covers_from", 1).alias("deliver_on"),
            "peak",
            "covers_from",
            "covers_to",
            "expected_units",
            safety_stock.alias("safety_units"),
            "units_per_box",
            (cumulative_boxes - F.lag(cumulative_boxes, 1, 0).over(window)).alias(
                "boxes"
            ),
            F.greatest(cumulative_boxes * box_size - shortfall, F.lit(0.0)).alias(
                "expected_left"
            ),
        )
    )
