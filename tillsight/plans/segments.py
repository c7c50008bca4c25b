"""Marketing reports on current customers, based on the latest saved clustering model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.labels import segment_label
from tillsight.operators import segments
from tillsight.operators.features import RFM
from tillsight.plans.inputs import load_clean, load_clustered_customers
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.workspace import Workspace

LABEL_TABLE = "labeled_customers"
SUMMARY_TABLE = "segment_summary"
PRODUCTS_PER_CLUSTER = 10


def store_labels(
    workspace: Workspace, clustered: DataFrame, settings: Settings
) -> DataFrame:
    """Write each customer's features, cluster and label."""
    label = segment_label(settings.thresholds).alias("segment_label")
    return workspace.write(
        LABEL_TABLE, clustered.select("customer_id", *RFM, "cluster", label)
    )


def store_summary(
    workspace: Workspace, clustered: DataFrame, settings: Settings
) -> DataFrame:
    """Write each cluster's size, feature means and label."""
    summary = segments.summarize_clusters(clustered, settings.thresholds)
    return workspace.write(SUMMARY_TABLE, summary)


def assign_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign customers to the saved clusters without refitting; writes ``cluster_assignments``."""
    clustered = load_clustered_customers(spark, data_dir, settings).filter(
        F.isnotnull("cluster")
    )
    assignments = clustered.select(
        "customer_id", "model_id", "cluster", "squared_distance"
    )
    return Workspace(spark, out_dir).write("cluster_assignments", assignments)


def label_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each customer a rule-based label and a cluster; writes ``labeled_customers``."""
    clustered = load_clustered_customers(spark, data_dir, settings)
    return store_labels(Workspace(spark, out_dir), clustered, settings)


def segment_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize and label each cluster by its feature means; writes ``segment_summary``."""
    clustered = load_clustered_customers(spark, data_dir, settings)
    return store_summary(Workspace(spark, out_dir), clustered, settings).orderBy(
        "cluster"
    )


def compute_cluster_label_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure agreement between customers' segment labels and their cluster's label."""
    clustered = load_clustered_customers(spark, data_dir, settings)
    return segments.compute_label_agreement(clustered, settings.thresholds)


def assign_champion_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign reward tiers to champion-segment customers by their cluster's spend level."""
    return segments.assign_reward_tiers(
        load_clustered_customers(spark, data_dir, settings)
    )


def propose_cluster_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Describe each cluster relative to the average customer and recommend an action."""
    return segments.recommend_cluster_actions(
        load_clustered_customers(spark, data_dir, settings)
    )


def rank_cluster_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cluster's ten most distinctive products for use in targeted offers."""
    clustered = load_clustered_customers(spark, data_dir, settings)
    lines = load_clean(spark, data_dir, "stock_code")
    return segments.find_distinctive_products(clustered, lines, PRODUCTS_PER_CLUSTER)
