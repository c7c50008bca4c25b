"""Profile clusters for marketing. All operators take customers with a ``cluster`` and a label."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.labels import CHAMPION, Thresholds, segment_label
from tillsight.operators.features import RFM
from tillsight.operators.joins import join_lookup
from tillsight.runtime import materialize

MEAN_COLUMNS = tuple(f"avg_{name}" for name in RFM)

# A cluster's feature mean counts as high or low if it differs from the overall mean by this factor.
HIGH_INDEX_THRESHOLD = 1.5
VERY_HIGH_INDEX_THRESHOLD = 5.0


class RecommendationRule(NamedTuple):
    """A marketing action and the SQL predicate on a cluster's profile that triggers it."""

    applies: str
    persona: str
    action: str


# The first matching rule is used. An index is the cluster mean divided by the overall mean.
RECOMMENDATION_RULES = (
    RecommendationRule(
        f"churned_share >= 0.5 AND monetary_index >= {HIGH_INDEX_THRESHOLD}",
        "Lapsed big spenders",
        "Have an account manager call, ask what went wrong and make a personal offer.",
    ),
    RecommendationRule(
        f"monetary_index >= {VERY_HIGH_INDEX_THRESHOLD}",
        "Key accounts",
        "Assign a named contact, agree volume terms and reserve stock before peak weeks.",
    ),
    RecommendationRule(
        f"monetary_index >= {HIGH_INDEX_THRESHOLD} AND frequency_index < 1",
        "Occasional bulk buyers",
        "Offer standing orders and send a reminder when the next one is due.",
    ),
    RecommendationRule(
        f"monetary_index >= {HIGH_INDEX_THRESHOLD}",
        "Valuable regulars",
        "Enrol them in a reward tier, preview new ranges and invite referrals.",
    ),
    RecommendationRule(
        f"churned_share >= 0.9 AND recency_index >= {HIGH_INDEX_THRESHOLD}",
        "Long gone",
        "Send one cheap win-back mailing, then stop paying to reach those who stay silent.",
    ),
    RecommendationRule(
        "churned_share >= 0.5",
        "Drifting away",
        "Send a discount with a deadline on products they have bought before.",
    ),
    RecommendationRule(
        f"frequency_index >= {HIGH_INDEX_THRESHOLD}",
        "Frequent small buyers",
        "Raise the basket value with bundles and a free-delivery threshold.",
    ),
    RecommendationRule(
        f"frequency_index <= 1 / {HIGH_INDEX_THRESHOLD}",
        "Newcomers and light buyers",
        "Run a welcome series and give a voucher for the next order.",
    ),
    RecommendationRule(
        "true",
        "Steady core",
        "Keep them in the regular campaigns and test cross-selling.",
    ),
)


def _filter_clustered(customers: DataFrame) -> DataFrame:
    return customers.filter(F.isnotnull("cluster"))


def _feature_means() -> list[Column]:
    return [F.avg(name).alias(mean_name) for name, mean_name in zip(RFM, MEAN_COLUMNS)]


def summarize_clusters(customers: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return each cluster's size, feature means and the segment label derived from those means."""
    return (
        _filter_clustered(customers)
        .groupBy("cluster")
        .agg(*_feature_means(), F.count("*").alias("customer_count"))
        .withColumn("segment_label", segment_label(thresholds, *MEAN_COLUMNS))
    )


def compute_label_agreement(customers: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the customer label distribution per cluster, compared with the cluster's own label."""
    cluster_window = Window.partitionBy("cluster")
    size = F.sum("customer_count").over(cluster_window)
    return (
        _filter_clustered(customers)
        .groupBy("cluster", "segment_label")
        .agg(
            F.count("*").alias("customer_count"),
            *(F.sum(name).alias(name) for name in RFM),
        )
        .withColumns(
            {f"avg_{name}": F.sum(name).over(cluster_window) / size for name in RFM}
        )
        .select(
            "cluster",
            "segment_label",
            segment_label(thresholds, *MEAN_COLUMNS).alias("cluster_label"),
            "customer_count",
            (F.col("customer_count") / size).alias("share"),
        )
        .withColumn("agrees", F.col("segment_label") == F.col("cluster_label"))
    )


def assign_reward_tiers(customers: DataFrame) -> DataFrame:
    """Assign champions to reward tiers by ranking their clusters on mean champion spend."""
    champions = materialize(
        _filter_clustered(customers)
        .filter(F.col("segment_label") == CHAMPION)
        .select("customer_id", "segment_label", "cluster", "monetary")
    )
    tier_window = Window.partitionBy("segment_label").orderBy(
        F.desc("tier_avg_monetary"), "cluster"
    )
    # Small enough to broadcast: one row per cluster of a single model.
    tiers = (
        champions.groupBy("segment_label", "cluster")
        .agg(F.avg("monetary").alias("tier_avg_monetary"))
        .select(
            "cluster",
            F.row_number().over(tier_window).alias("tier"),
            "tier_avg_monetary",
        )
    )
    return champions.join(F.broadcast(tiers), "cluster").select(
        "customer_id", "cluster", "monetary", "tier", "tier_avg_monetary"
    )


def find_distinctive_products(
    customers: DataFrame, lines: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products per cluster, ranked by cluster reach minus overall reach.

    Reach is the share of customers who ever bought a product, so one bulk buyer cannot skew it.
    """
    assignments = _filter_clustered(customers).select("customer_id", "cluster")
    # Small enough to broadcast: one row per cluster of a single model.
    cluster_sizes = materialize(
        assignments.groupBy("cluster").agg(F.count("*").alias("size"))
    )
    customer_products = materialize(
        lines.select("customer_id", "stock_code").dropna().distinct()
    )
    total_buyers = F.sum("buyers").over(Window.partitionBy("stock_code"))
    # Spark applies the limit on this rank before the shuffle, so no task gets a whole cluster.
    rank_window = Window.partitionBy("cluster").orderBy(
        F.expr("overall_reach - reach"), "stock_code"
    )
    return (
        join_lookup(customer_products, assignments, ["customer_id"])
        .groupBy("cluster", "stock_code")
        .agg(F.count("*").alias("buyers"))
        .join(F.broadcast(cluster_sizes), "cluster")
        .withColumn("reach", F.col("buyers") / F.col("size"))
        .withColumn(
            "overall_reach", total_buyers / cluster_sizes.select(F.sum("size")).scalar()
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .drop("size")
    )


def recommend_cluster_actions(customers: DataFrame) -> DataFrame:
    """Describe each cluster relative to all clustered customers and recommend an action."""
    clusters = materialize(
        _filter_clustered(customers)
        .groupBy("cluster")
        .agg(
            F.count("*").alias("customer_count"),
            *_feature_means(),
            F.avg("is_churned").alias("churned_share"),
        )
    )
    size = F.col("customer_count")
    overall_stats = clusters.select(
        F.struct(
            F.sum(size).alias("customers"),
            *(
                (F.sum(size * F.col(f"avg_{name}")) / F.sum(size)).alias(name)
                for name in RFM
            ),
        )
    ).scalar()
    indexes = {
        f"{name}_index": F.try_divide(f"avg_{name}", f"overall.{name}") for name in RFM
    }
    return (
        clusters.withColumn("overall", overall_stats)
        .withColumns(indexes)
        .withColumn("customer_share", size / F.col("overall.customers"))
        .withColumn("revenue_share", F.col("customer_share") * F.col("monetary_index"))
        .withColumn("advice", F.coalesce(*map(_rule_to_column, RECOMMENDATION_RULES)))
        .select(
            "cluster",
            "customer_count",
            "customer_share",
            "revenue_share",
            *MEAN_COLUMNS,
            "churned_share",
            "advice.persona",
            _cluster_description().alias("description"),
            "advice.action",
        )
    )


def _rule_to_column(advice: RecommendationRule) -> Column:
    recommendation = F.struct(
        F.lit(advice.persona).alias("persona"), F.lit(advice.action).alias("action")
    )
    return F.when(F.expr(advice.applies), recommendation)


def _cluster_description() -> Column:
    def describe_index(name: str) -> Column:
        index = F.col(f"{name}_index")
        return (
            F.when(index >= VERY_HIGH_INDEX_THRESHOLD, "far above")
            .when(index >= HIGH_INDEX_THRESHOLD, "above")
            .when(index <= 1 / VERY_HIGH_INDEX_THRESHOLD, "far below")
            .when(index <= 1 / HIGH_INDEX_THRESHOLD, "below")
            .otherwise("near")
        )

    return F.format_string(
        "%.1f%% of customers with %.1f%% of revenue. They last bought %.0f days ago (%s average), "
        "have bought %.0f lines (%s average) and spent %.0f (%s average); %.0f%% have churned.",
        F.col("customer_share") * 100,
        F.zeroifnull("revenue_share") * 100,
        *(arg for name in RFM for arg in (F.col(f"avg_{name}"), describe_index(name))),
        F.col("churned_share") * 100,
    )
