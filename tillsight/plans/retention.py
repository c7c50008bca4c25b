"""Customer retention, churn risk and win-back reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.labels import segment_label
from tillsight.operators import features, retention
from tillsight.operators.forests import predict_churn
from tillsight.operators.ranking import with_rank
from tillsight.plans.inputs import (
    load_clean,
    load_clustered_customers,
    load_saved_forests,
)
from tillsight.settings import DEFAULTS, Settings

ALTERNATIVE_CHURN_DAYS = (30, 45, 60, 90, 120, 180, 365)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active customers and revenue by month for each monthly acquisition cohort."""
    return retention.compute_cohort_activity(load_clean(spark, data_dir))


def churn_limit_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute reactivation rates for the configured and alternative churn thresholds.

    A threshold after which most customers return anyway wastes win-back offers.
    """
    churn_thresholds = {settings.churn_days, *ALTERNATIVE_CHURN_DAYS}
    return retention.compute_inactivity_outcomes(
        load_clean(spark, data_dir), churn_thresholds
    )


def spend_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weight spend by churn risk per cluster and label to prioritize retention efforts."""
    customers = features.filter_complete_features(
        load_clustered_customers(spark, data_dir, settings)
    )
    forests = load_saved_forests(spark, data_dir, settings, "churn", newest_only=True)
    return retention.compute_expected_losses(
        predict_churn(customers.drop("model_id"), forests)
    )


def win_back_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all churned customers by total spend within each country."""
    lines = load_clean(spark, data_dir, "country")
    customers = features.build_rfm_features_with_country(lines, settings.churn_days)
    churned = customers.filter(F.col("is_churned") == 1).select(
        "customer_id",
        "country",
        "last_purchase",
        "monetary",
        segment_label(settings.thresholds).alias("segment_label"),
    )
    order_by = [F.desc_nulls_last("monetary"), F.asc("customer_id")]
    return with_rank(churned, "country_rank", ["country"], order_by)
