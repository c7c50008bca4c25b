"""Rule-based segment labels and churn flags from recency, frequency and monetary (RFM) features."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CHAMPION = "Champion"
LOYAL = "Loyal/High Value"
NEW_CUSTOMER = "New Customer"
AT_RISK = "At-Risk/Churned"
STANDARD = "Standard"
# Placeholder label for customers with no purchases yet.
NO_LABEL = "None"


@dataclass(frozen=True)
class Thresholds:
    """Segmentation thresholds for recency (days), frequency (invoice lines) and spend (currency)."""

    recent_below: float = 30
    lapsed_from: float = 90
    frequent_from: float = 5
    occasional_below: float = 30
    high_spend_from: float = 8000
    low_spend_below: float = 1000


def segment_label(
    thresholds: Thresholds,
    recency: str = "recency",
    frequency: str = "frequency",
    monetary: str = "monetary",
) -> Column:
    """Assign a segment label based on the given RFM columns.

    Customers who match no rule or have a null feature are labeled ``Standard``.
    """
    recency_days = F.col(recency)
    line_count = F.col(frequency)
    spend = F.col(monetary)
    is_recent = recency_days < thresholds.recent_below
    is_high_value = (line_count >= thresholds.frequent_from) & (
        spend >= thresholds.high_spend_from
    )
    is_low_value = (line_count < thresholds.occasional_below) & (
        spend < thresholds.low_spend_below
    )
    return (
        F.when(is_high_value & is_recent, CHAMPION)
        .when(is_high_value & ~is_recent, LOYAL)
        .when(is_low_value & is_recent, NEW_CUSTOMER)
        .when(is_low_value & (recency_days >= thresholds.lapsed_from), AT_RISK)
        .otherwise(STANDARD)
    )


def churn_flag(recency: Column, churn_days: int) -> Column:
    """Return 1 if the last purchase was more than ``churn_days`` days ago, otherwise 0."""
    return (recency > churn_days).cast("int")
