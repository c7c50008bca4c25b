"""Fit customer clustering models and evaluate saved models on current customers."""

import logging
from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import centroids, kmeans
from tillsight.operators.elbow import find_elbow_points
from tillsight.operators.features import (
    RFM,
    build_rfm_features_with_country,
    filter_complete_features,
)
from tillsight.operators.grouped_kmeans import assign_per_group, fit_per_group
from tillsight.operators.runs import (
    COST_METRIC,
    FINAL_SILHOUETTE_METRIC,
    SILHOUETTE_METRIC,
    SWEEP_RUN_NAME,
)
from tillsight.operators.scaling import SCALED_COLUMNS, fit_divisors, scale
from tillsight.operators.training_data import repartition_deterministically
from tillsight.plans.inputs import load_clean, load_customers, load_saved_clusterings
from tillsight.runtime import run_concurrently, create_literal_df
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.run_store import MetricPoint, Run, RunStore
from tillsight.sources.saved_models import add_clustering, save_clustering
from tillsight.sources.tables import read_table_or_empty, table_path
from tillsight.sources.workspace import Workspace

log = logging.getLogger(__name__)

CLUSTER_TABLE = "customer_clusters"
CENTER_SCHEMA = (
    "cluster int, center_recency double, center_frequency double, center_monetary double, "
    "customer_count bigint, wcss double"
)


def store_clusters(
    workspace: Workspace, customers: DataFrame, settings: Settings
) -> DataFrame:
    """Select k by the elbow method, and write the model, runs, elbow curve and assignments.

    Returns all customers with their ``cluster``, the ``chosen_k`` and the sweep's ``costs``.
    """
    spark = workspace.spark
    fits = _run_tracked_sweep(workspace, customers, settings)
    curve = create_literal_df(
        spark,
        [(SWEEP_RUN_NAME, k, fit.wcss, fit.silhouette) for k, fit in fits.items()],
        "sweep string, k int, cost double, silhouette double",
    )

    def select_and_save_model() -> int:
        with RunStore(workspace).tracking(f"{SWEEP_RUN_NAME}_Final") as run:
            k = run.params["optimal_k"] = (
                find_elbow_points(curve, "sweep").first().elbow_k
            )
            log.info("The elbow of the cost curve lies at k = %d.", k)
            run.points.append(MetricPoint(FINAL_SILHOUETTE_METRIC, fits[k].silhouette))
            model_id = save_clustering(workspace.models, fits[k].model)
            run.artifacts["model"] = _model_location(workspace.models.root, model_id)
        return k

    chosen_k, _ = run_concurrently(
        spark,
        lambda: select_and_save_model() if fits else None,
        lambda: workspace.write("elbow_curve", curve.drop("sweep")),
    )
    assignments = centroids.assign(customers, [fits[chosen_k].model] if fits else [])
    clustered = workspace.write(
        CLUSTER_TABLE, assignments[[*customers.columns, *SCALED_COLUMNS, "cluster"]]
    )
    costs = F.lit([fit.wcss for fit in fits.values()]).cast("array<double>")
    return clustered.withColumns(
        {"chosen_k": F.lit(chosen_k).cast("int"), "costs": costs}
    )


def cluster_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster customers by their scaled features, with k chosen by the elbow method.

    Writes ``customer_clusters`` and ``elbow_curve``, saves the chosen model with its scaling
    factors, and logs a sweep run and a final run.
    """
    customers = filter_complete_features(load_customers(spark, data_dir, settings))
    clustered = store_clusters(Workspace(spark, out_dir), customers, settings)
    return clustered.select("customer_id", *RFM, "cluster", "chosen_k", "costs")


def scale_rfm_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Divide each feature by its standard deviation and save the divisors to ``feature_scaling``."""
    all_customers = load_customers(spark, data_dir, settings)
    customers = filter_complete_features(all_customers)
    divisors, excluded_count = run_concurrently(
        spark,
        lambda: fit_divisors(customers),
        all_customers.filter(F.isnull("monetary")).count,
    )
    log.info(
        "%d customers are left out because none of their lines has a price.",
        excluded_count,
    )
    scaling_df = create_literal_df(
        spark, zip(RFM, divisors), "feature string, deviation double"
    )
    Workspace(spark, out_dir).models.write("feature_scaling", scaling_df)
    return scale(customers, divisors).select("customer_id", *SCALED_COLUMNS)


def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit k-means for each k, log its cost and silhouette score, and return all centroids."""
    customers = load_customers(spark, data_dir, settings)
    fits = _run_tracked_sweep(Workspace(spark, out_dir), customers, settings)
    rows = [
        (k, cluster, *center, cluster_stats.customer_count, fit.wcss, fit.silhouette)
        for k, fit in fits.items()
        for cluster, (center, cluster_stats) in enumerate(
            zip(fit.model.centers, fit.stats)
        )
    ]
    return create_literal_df(spark, rows, f"k int, {CENTER_SCHEMA}, silhouette double")


def cluster_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each saved clustering model's per-cluster and total WCSS on current customers."""
    customers = filter_complete_features(load_customers(spark, data_dir, settings))
    stats_by_model = centroids.compute_cluster_stats(
        customers, load_saved_clusterings(spark, data_dir, settings)
    )
    rows = [
        (
            model_id,
            cluster,
            cluster_stats.customer_count,
            cluster_stats.wcss,
            centroids.total_cost(stats),
        )
        for model_id, stats in stats_by_model.items()
        for cluster, cluster_stats in enumerate(stats)
    ]
    schema = "model_id bigint, cluster int, customer_count bigint, wcss double, total_wcss double"
    return create_literal_df(spark, rows, schema)


def cluster_silhouette(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each saved clustering model's silhouette score (-1 to 1) on current customers."""
    customers = filter_complete_features(load_customers(spark, data_dir, settings))
    models = load_saved_clusterings(spark, data_dir, settings)
    stats_by_model = centroids.compute_cluster_stats(customers, models)
    scores = centroids.compute_silhouette_scores(customers, models, stats_by_model)
    rows = [
        (
            model_id,
            len(stats),
            centroids.count_nonempty_clusters(stats),
            scores[model_id],
        )
        for model_id, stats in stats_by_model.items()
    ]
    return create_literal_df(
        spark, rows, "model_id bigint, k int, used_clusters int, silhouette double"
    )


def refine_cluster_centers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit the latest clustering model, warm-starting from its centroids, and save a new version.

    Cluster IDs stay stable, so campaigns that reference them remain valid.
    """
    schema = f"{CENTER_SCHEMA}, rounds int"
    latest_models = load_saved_clusterings(spark, data_dir, settings, newest_only=True)
    if not latest_models:
        return create_literal_df(spark, [], schema)
    customers = filter_complete_features(load_customers(spark, data_dir, settings))
    model, stats, iterations = kmeans.refine_centers(customers, latest_models[0])
    max_model_id = load_saved_clusterings(spark, data_dir, settings)[-1].model_id
    new_model_id = add_clustering(
        Workspace(spark, out_dir).models, model, above=max_model_id
    )
    log.info(
        "Clustering %d was refitted and saved as %d.", model.model_id, new_model_id
    )
    rows = [
        (cluster, *center, cluster_stats.customer_count, cluster_stats.wcss, iterations)
        for cluster, (center, cluster_stats) in enumerate(zip(model.centers, stats))
    ]
    return create_literal_df(spark, rows, schema)


def cluster_by_country(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster each country's customers separately and save the per-country models."""
    lines = load_clean(spark, data_dir, "country")
    customers = filter_complete_features(
        build_rfm_features_with_country(lines, settings.churn_days)
    )
    models = Workspace(spark, out_dir).models.write(
        "country_clusterings",
        fit_per_group(
            customers, "country", settings.clusters_per_country, settings.seed
        ),
    )
    assignments = assign_per_group(customers, models, "country")
    return assignments.select("customer_id", "country", "cluster")


def log_evaluation_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each saved clustering model's current cost to the run store and return all metrics.

    A new store is seeded from ``run_metrics``. Metric points are keyed by model and report date,
    so retries are idempotent while next month's evaluation extends the history.
    """
    store = RunStore(Workspace(spark, out_dir))
    customers, models, _ = run_concurrently(
        spark,
        lambda: load_customers(spark, data_dir, settings),
        lambda: load_saved_clusterings(spark, data_dir, settings),
        lambda: store.seed(
            "run_metrics", read_table_or_empty(spark, data_dir, "run_metrics")
        ),
    )
    as_of = customers.agg(F.max("as_of")).first()[0]
    if as_of is None:
        log.warning(
            "There are no customers, so there is no report date to evaluate for."
        )
        return store.read("run_metrics")

    run_timestamp = datetime.combine(as_of, time.min, timezone.utc)
    runs = [
        Run(
            "Clustering_Evaluation",
            run_timestamp,
            [MetricPoint(COST_METRIC, centroids.total_cost(stats), step=len(stats))],
            {"k": len(stats)},
            {"model": _model_location(settings.model_dir or data_dir, model_id)},
            ended_at=run_timestamp,
            run_id=f"eval-{model_id}",
        )
        for model_id, stats in centroids.compute_cluster_stats(
            filter_complete_features(customers), models
        ).items()
    ]
    store.record(*runs)
    # The retry re-reads the store and writes only missing records, so it is normally a no-op.
    store.record(*runs)
    return store.read("run_metrics")


def _run_tracked_sweep(
    workspace: Workspace, customers: DataFrame, settings: Settings
) -> dict[int, kmeans.KMeansFit]:
    with RunStore(workspace).tracking(SWEEP_RUN_NAME, seed=settings.seed) as run:
        train_df = repartition_deterministically(
            filter_complete_features(customers).select("customer_id", *RFM)
        )
        fits = kmeans.sweep(train_df, settings.k_values, settings.seed)
        for k, fit in fits.items():
            run.points += [
                MetricPoint(COST_METRIC, fit.wcss, k),
                MetricPoint(SILHOUETTE_METRIC, fit.silhouette, k),
            ]
    return fits


def _model_location(model_dir: str, model_id: int) -> str:
    return f"{table_path(model_dir, 'cluster_models')}#model_id={model_id}"
