"""Recency, frequency and monetary (RFM) features per customer.

Features are built in two steps. First, lines are aggregated into totals (last purchase, frequency,
spend). Totals are mergeable, so they serve full runs, monthly snapshots, incremental loads and
streaming. Recency and the churn flag are then derived relative to a report date. Totals are
partially aggregated before each shuffle, so large customers do not cause skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import next_month_start, utc_date, utc_midnight
from tillsight.functions.labels import churn_flag
from tillsight.functions.money import line_micros, micros_to_rounded_amount
from tillsight.functions.parsing import finite_or_null
from tillsight.runtime import materialize

RFM = ("recency", "frequency", "monetary")
FEATURE_COLUMNS = ("customer_id", "as_of", "last_purchase", *RFM, "is_churned")


def line_total_aggs() -> list[Column]:
    """Return aggregates that total clean lines. Frequency counts lines with an invoice number."""
    return [
        utc_date(F.max("invoice_date")).alias("last_purchase"),
        F.count("invoice_no").alias("frequency"),
        F.sum(line_micros()).alias("spend_micros"),
        F.count("*").alias("line_count"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Return aggregates that roll totals up to a coarser grain."""
    sums = (
        F.sum(name).alias(name) for name in ("frequency", "spend_micros", "line_count")
    )
    return [F.max("last_purchase").alias("last_purchase"), *sums]


def aggregate_purchases(lines_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate lines into totals per customer and any extra grouping keys."""
    return lines_df.groupBy("customer_id", *extra_keys).agg(*line_total_aggs())


def month_after_last_purchase() -> Column:
    """Aggregate totals to the report date: the first day of the month after the latest purchase.

    The date comes from the data rather than the system clock, so reruns give the same features.
    """
    return next_month_start(F.max("last_purchase"))


def report_date(totals_df: DataFrame) -> Column:
    """Return the report date for the given totals as a scalar subquery."""
    return totals_df.select(month_after_last_purchase()).scalar()


def with_rfm_features(
    totals_df: DataFrame, as_of: Column, churn_days: int
) -> DataFrame:
    """Add ``as_of``, ``recency``, ``monetary`` and ``is_churned`` to totals."""
    recency = F.datediff("as_of", "last_purchase")
    return (
        totals_df.withColumn(
            "monetary", micros_to_rounded_amount(F.col("spend_micros"))
        )
        .withColumn("as_of", as_of)
        .withColumns(
            {"recency": recency, "is_churned": churn_flag(recency, churn_days)}
        )
    )


def _with_features_at_report_date(totals_df: DataFrame, churn_days: int) -> DataFrame:
    totals_df = materialize(totals_df.drop("line_count"))
    return with_rfm_features(totals_df, report_date(totals_df), churn_days)


def build_features_from_totals(totals_df: DataFrame, churn_days: int) -> DataFrame:
    """Build RFM features from customer totals as of the report date."""
    return _with_features_at_report_date(totals_df, churn_days).select(*FEATURE_COLUMNS)


def rfm_features(
    lines_df: DataFrame, churn_days: int, as_of: date | None = None
) -> DataFrame:
    """Build RFM features from clean lines, using only lines before ``as_of`` if it is given."""
    if as_of is None:
        return build_features_from_totals(aggregate_purchases(lines_df), churn_days)
    history_df = lines_df.filter(F.col("invoice_date") < utc_midnight(F.lit(as_of)))
    features_df = with_rfm_features(
        aggregate_purchases(history_df), F.lit(as_of), churn_days
    )
    return materialize(features_df.select(*FEATURE_COLUMNS))


def build_rfm_features_with_country(lines_df: DataFrame, churn_days: int) -> DataFrame:
    """Build RFM features plus each customer's latest non-null ``country``."""
    by_country_df = lines_df.groupBy("customer_id", "country").agg(
        *line_total_aggs(), F.max("invoice_date").alias("last_time")
    )
    latest_first = F.struct(-F.unix_micros("last_time"), "country")
    country = F.min(F.when(F.isnotnull("country"), latest_first))["country"]
    totals_df = by_country_df.groupBy("customer_id").agg(
        *rollup_total_aggs(), country.alias("country")
    )
    return _with_features_at_report_date(totals_df, churn_days).select(
        *FEATURE_COLUMNS, "country"
    )


def build_rfm_features_with_returns(lines_df: DataFrame, churn_days: int) -> DataFrame:
    """Build RFM features plus ``returned_lines`` and ``net_monetary`` from sales and returns."""

    def when_sale(value: Column) -> Column:
        return F.when(F.col("quantity") > 0, value)

    totals_df = lines_df.groupBy("customer_id").agg(
        utc_date(F.max(when_sale(F.col("invoice_date")))).alias("last_purchase"),
        F.count(when_sale(F.col("invoice_no"))).alias("frequency"),
        F.sum(when_sale(line_micros())).alias("spend_micros"),
        F.count_if(F.col("quantity") < 0).alias("returned_lines"),
        micros_to_rounded_amount(F.sum(line_micros())).alias("net_monetary"),
    )
    buyers_df = _with_features_at_report_date(
        totals_df.filter(F.isnotnull("last_purchase")), churn_days
    )
    return buyers_df.select(*FEATURE_COLUMNS, "returned_lines", "net_monetary")


def filter_complete_features(customers_df: DataFrame) -> DataFrame:
    """Keep customers with at least one priced line, since models need a non-null ``monetary``."""
    return customers_df.filter(F.isnotnull("monetary"))


def build_cutoff_features(lines_df: DataFrame, churn_days: int) -> DataFrame:
    """Build customer features as of a ``cutoff``, with current totals in the ``now`` struct.

    The cutoff leaves a label window of exactly ``churn_days`` calendar days. Features are null for
    customers who first purchased in that window. The lines are scanned once and aggregated per
    customer and day.
    """
    daily_df = materialize(
        aggregate_purchases(lines_df, utc_date("invoice_date").alias("day")).drop("day")
    )
    cutoff = daily_df.select(
        F.date_sub(F.max("last_purchase"), churn_days - 1)
    ).scalar()

    def when_before_cutoff(col_name: str) -> Column:
        return F.when(F.col("last_purchase") < F.col("cutoff"), F.col(col_name))

    return (
        daily_df.withColumn("cutoff", cutoff)
        .groupBy("customer_id", "cutoff")
        .agg(
            F.datediff("cutoff", F.max(when_before_cutoff("last_purchase"))).alias(
                "recency"
            ),
            F.sum(when_before_cutoff("frequency")).alias("frequency"),
            micros_to_rounded_amount(F.sum(when_before_cutoff("spend_micros"))).alias(
                "monetary"
            ),
            F.struct(*rollup_total_aggs()).alias("now"),
        )
    )


def build_churn_examples(customers_df: DataFrame) -> DataFrame:
    """Label ``build_cutoff_features`` rows as churned if they have no purchase since the cutoff.

    Features and labels come from disjoint date ranges, which prevents label leakage.
    """
    is_churned = (
        (F.col("now.last_purchase") < F.col("cutoff")).cast("int").alias("is_churned")
    )
    existing_customers_df = customers_df.filter(F.isnotnull("recency"))
    return existing_customers_df.select("customer_id", "cutoff", *RFM, is_churned)


def build_invoice_features(lines_df: DataFrame) -> DataFrame:
    """Compute each customer's invoice count, mean invoice value and mean days between invoices."""
    has_invoice_no = F.isnotnull("invoice_no")
    invoices_df = lines_df.groupBy("customer_id", "invoice_no").agg(
        F.when(has_invoice_no, utc_date(F.min("invoice_date"))).alias("day"),
        F.when(has_invoice_no, micros_to_rounded_amount(F.sum(line_micros()))).alias(
            "value"
        ),
    )
    count = F.count("invoice_no")
    return invoices_df.groupBy("customer_id").agg(
        count.alias("invoice_count"),
        F.avg("value").alias("avg_invoice_value"),
        F.try_divide(F.datediff(F.max("day"), F.min("day")), count - 1).alias(
            "avg_gap_days"
        ),
    )


def build_event_features(events_df: DataFrame, churn_days: int) -> DataFrame:
    """Build RFM features per user from the deduplicated purchase events in an event log."""
    purchases_df = events_df.filter(F.col("event_type") == "purchase").dropna(
        subset=["user_id", "ts"]
    )
    totals_df = materialize(
        purchases_df.distinct()
        .groupBy("user_id")
        .agg(
            utc_date(F.max("ts")).alias("last_purchase"),
            F.count("*").alias("frequency"),
            F.sum(finite_or_null(F.col("value"))).alias("monetary"),
        )
    )
    recency = F.datediff("as_of", "last_purchase")
    return (
        totals_df.withColumn("as_of", report_date(totals_df))
        .withColumns(
            {"recency": recency, "is_churned": churn_flag(recency, churn_days)}
        )
        .select("user_id", "as_of", *RFM, "is_churned")
    )
