"""Tests that compare clustering jobs with brute-force NumPy implementations."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    run_sql,
    make_sale,
    stored,
    write_tables,
)
from tillsight.operators import grouped_kmeans, kmeans
from tillsight.operators.elbow import find_elbow_points
from tillsight.operators.segments import recommend_cluster_actions
from tillsight.plans import clustering, segments, tracking
from tillsight.plans.segments import propose_cluster_actions
from tillsight.runtime import create_literal_df, union_all
from tillsight.settings import Settings

RFM_COLUMNS = ["recency", "frequency", "monetary"]
FEATURES_SCHEMA = "recency int, frequency bigint, monetary double"
CENTER_COLUMNS = ["center_recency", "center_frequency", "center_monetary"]


def load_rfm_features(data_dir):
    return (
        run_reference_sql(data_dir, "customer_features")
        .to_pandas()[RFM_COLUMNS]
        .dropna()
        .to_numpy()
    )


def load_saved_models(data_dir):
    """Return the saved cluster models, oldest first."""
    return run_sql(
        data_dir, "FROM cluster_models ORDER BY saved_at, model_id"
    ).to_pylist()


def scale_features(features):
    stddevs = features.std(axis=0, ddof=1) if len(features) > 1 else np.zeros(3)
    return features / np.where(np.ptp(features, axis=0) > 0, stddevs, np.inf)


def compute_squared_distances(points, centers):
    return ((points[:, None] - np.array(centers)) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]


def compute_inertia(points, labels):
    groups = (points[labels == cluster] for cluster in np.unique(labels))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def brute_force_silhouette(points, labels):
    unique_labels, label_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(unique_labels) < 2:
        return None
    is_member = labels[:, None] == unique_labels
    dist_sums = compute_squared_distances(points, points) @ is_member
    intra_dist = dist_sums[is_member] / np.maximum(sizes[label_idx] - 1, 1)
    inter_dist = np.where(is_member, np.inf, dist_sums / sizes).min(axis=1)
    return np.where(
        sizes[label_idx] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()


def test_finds_elbow_of_non_monotonic_cost_curve(spark):
    # K-means costs for k = 2 to 10 on one retailer's customers.
    costs = [
        8988.65,
        7561.13,
        4031.53,
        4041.70,
        2503.42,
        1930.67,
        2208.71,
        1500.56,
        1385.09,
    ]
    points = [("sweep", k, cost) for k, cost in enumerate(costs, start=2)]
    elbow = find_elbow_points(
        create_literal_df(spark, points, "id string, k int, cost double"), "id"
    ).first()
    assert (elbow.elbow_k, round(elbow.elbow_distance, 4)) == (4, 3.2156)


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir", "models_only_dir"])
def test_silhouette_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = load_rfm_features(data_dir)
    expected = []
    for model in load_saved_models(data_dir):
        points = features / model["divisors"]
        labels = compute_squared_distances(points, model["centers"]).argmin(axis=1)
        score = brute_force_silhouette(points, labels)
        expected.append(
            (model["model_id"], len(model["centers"]), len(set(labels)), score)
        )
    assert_same_rows(clustering.cluster_silhouette(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir", "models_only_dir"])
def test_center_refinement_matches_lloyds_algorithm(spark, request, data, out_dir):
    data_dir = request.getfixturevalue(data)
    model = load_saved_models(data_dir)[-1]
    points = load_rfm_features(data_dir) / model["divisors"]
    centers = np.array(model["centers"])
    for iterations in range(1, 21):
        previous_centers = centers.copy()
        labels = compute_squared_distances(points, centers).argmin(axis=1)
        for cluster in np.unique(labels):
            centers[cluster] = points[labels == cluster].mean(axis=0)
        if np.linalg.norm(centers - previous_centers, axis=1).max() <= 1e-4:
            break
    sq_dists = compute_squared_distances(points, centers)
    cluster_sq_dists = [
        sq_dists[sq_dists.argmin(axis=1) == cluster, cluster]
        for cluster in range(len(centers))
    ]
    assert_same_rows(
        clustering.refine_cluster_centers(spark, data_dir, out_dir),
        [
            (i, *centers[i], len(dists), dists.sum(), iterations)
            for i, dists in enumerate(cluster_sq_dists)
        ],
    )
    (refined_model,) = stored(spark, f"{out_dir}/models", "cluster_models").collect()
    assert refined_model.model_id > max(
        saved_model["model_id"] for saved_model in load_saved_models(data_dir)
    )
    assert refined_model.divisors == model["divisors"] and np.allclose(
        refined_model.centers, centers
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_sweep_metrics_are_consistent_with_centers(spark, request, data, out_dir):
    data_dir = request.getfixturevalue(data)
    points = scale_features(load_rfm_features(data_dir))
    result = clustering.kmeans_sweep(spark, data_dir, out_dir)
    fits_by_k = dict(list(result.toPandas().sort_values("cluster").groupby("k")))
    assert list(fits_by_k) == list(range(2, 11))
    for k, fit in fits_by_k.items():
        sq_dists = compute_squared_distances(points, fit[CENTER_COLUMNS])
        labels = sq_dists.argmin(axis=1)
        assert list(fit.customer_count) == list(np.bincount(labels, minlength=k))
        assert np.allclose(fit.wcss, sq_dists.min(axis=1).sum(), rtol=1e-9)
        assert np.allclose(
            fit.silhouette, brute_force_silhouette(points, labels), rtol=1e-9
        )
        assert compute_inertia(points, labels) >= 0.95 * fit.wcss.max()
    assert fits_by_k[10].wcss.max() <= fits_by_k[2].wcss.max()
    tracked_curve = tracking.get_latest_elbow_curve(spark, f"{out_dir}/run_store")
    curve_columns = ("k", "wcss", "silhouette")
    assert_same_rows(
        tracked_curve.select(*curve_columns), result.select(*curve_columns).distinct()
    )


@pytest.mark.parametrize("distinct", [1, 4, 12])
def test_sweep_returns_k_centers_capped_at_distinct_point_count(spark, distinct):
    separated_points = [(1, 1, 30.0**power) for power in range(distinct)] * 2
    fits_by_k = kmeans.sweep(
        create_literal_df(spark, separated_points, FEATURES_SCHEMA), [2, 10], seed=42
    )
    assert [len(fit.model.centers) for fit in fits_by_k.values()] == [
        min(k, distinct) for k in fits_by_k
    ]


def test_clustering_uses_elbow_k_and_saves_reusable_model(spark, medium_dir, out_dir):
    result = clustering.cluster_customers(spark, medium_dir, out_dir)
    rows = result.toPandas()
    costs = np.array(rows.costs[0])
    chosen_k = rows.chosen_k[0]
    assert chosen_k == 2 + np.abs(costs - np.linspace(costs[0], costs[-1], 9)).argmax()
    cost = compute_inertia(
        scale_features(rows[RFM_COLUMNS].to_numpy()), rows.cluster.to_numpy()
    )
    assert costs[chosen_k - 2] == pytest.approx(cost, rel=0.05)
    assert len(rows) == len(load_rfm_features(medium_dir))

    settings = Settings(model_dir=f"{out_dir}/models")
    reassigned_df = segments.assign_clusters(spark, medium_dir, settings=settings)
    assert_same_rows(
        reassigned_df["customer_id", "cluster"], result["customer_id", "cluster"]
    )
    runs = tracking.build_run_table(spark, f"{out_dir}/run_store").select(
        "run_name", "optimal_k"
    )
    assert_same_rows(
        runs,
        [("Customer_Clustering", None), ("Customer_Clustering_Final", str(chosen_k))],
    )
    assert stored(spark, out_dir, "elbow_curve").count() == 9
    assert "monetary_scaled" in stored(spark, out_dir, "customer_clusters").columns


def test_clusters_are_independent_of_file_layout(spark, small_dir, tmp_path):
    raw_df = stored(spark, small_dir, "transactions_raw")
    raw_df.union(raw_df).repartition(5).write.parquet(
        f"{tmp_path}/transactions_raw.parquet"
    )
    settings = Settings(k_values=(3, 5, 7))
    baseline_clusters, repartitioned_clusters = (
        clustering.cluster_customers(spark, data_dir, settings=settings).drop("costs")
        for data_dir in (small_dir, str(tmp_path))
    )
    assert_same_rows(baseline_clusters, repartitioned_clusters)


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_clustering_converges_for_each_country(spark, request, data, out_dir):
    data_dir = request.getfixturevalue(data)
    assignments = clustering.cluster_by_country(spark, data_dir, out_dir).toPandas()
    rows = assignments.merge(
        run_reference_sql(data_dir, "customer_features").to_pandas()
    )
    assert len(rows) == len(load_rfm_features(data_dir))
    country_groups = [group for _, group in rows.groupby("country", dropna=False)]
    for group in country_groups:
        points = scale_features(group[RFM_COLUMNS].to_numpy())
        labels = group.cluster.to_numpy()
        assert len(set(labels)) == min(4, len(np.unique(points, axis=0)))
        reassigned_inertia = (
            compute_squared_distances(points, compute_centroids(points, labels))
            .min(axis=1)
            .sum()
        )
        assert reassigned_inertia >= 0.95 * compute_inertia(points, labels)
    assert stored(spark, f"{out_dir}/models", "country_clusterings").count() == len(
        country_groups
    )


def test_grouped_kmeans_recovers_true_clusters_in_large_group(spark):
    true_cluster = F.col("id") % 4
    customers = spark.range(30_000).select(
        F.when(F.col("id") >= 100, "large").alias("country"),
        true_cluster.alias("planted"),
        (true_cluster * 200 + F.hash("id") % 20).alias("recency"),
        (true_cluster % 2 * 50 + F.hash("id", F.lit(1)) % 5).alias("frequency"),
        (true_cluster * 1000.0 + F.hash("id", F.lit(2)) % 100).alias("monetary"),
    )
    models = grouped_kmeans.fit_per_group(customers, "country", 4, seed=42)
    assignments = grouped_kmeans.assign_per_group(customers, models, "country")
    assert assignments.select("country", "planted", "cluster").distinct().count() == 8
    assert assignments.select("country", "cluster").distinct().count() == 8


def test_outlier_does_not_collapse_close_clusters_at_any_group_size(spark):
    spend = F.when(F.col("id") == 0, 1e6).otherwise(20.0 + F.col("id") % 3)
    customers = union_all(
        spark.range(size).withColumns(
            {
                "country": F.lit(size),
                "recency": F.lit(5),
                "frequency": F.lit(1),
                "monetary": spend,
            }
        )
        for size in (3, 2001, 2101, 50_000)
    )
    # All points except the outlier share one summary cell, which yields only two initial centers.
    with patch.object(
        grouped_kmeans, "_summary_cell", return_value=F.col("monetary") > 100
    ):
        models = grouped_kmeans.fit_per_group(customers, "country", 4, seed=42)
    assignments = grouped_kmeans.assign_per_group(customers, models, "country")
    cluster_counts = assignments.groupBy("country").agg(F.count_distinct("cluster"))
    assert_same_rows(cluster_counts, [(3, 3), (2001, 4), (2101, 4), (50_000, 4)])


def test_scaling_factors_are_saved(spark, small_dir, out_dir):
    clustering.scale_rfm_features(spark, small_dir, out_dir)
    saved_stddevs = dict(
        stored(spark, f"{out_dir}/models", "feature_scaling").collect()
    )
    customers = (
        run_reference_sql(small_dir, "customer_features")
        .to_pandas()
        .dropna(subset="monetary")
    )
    assert saved_stddevs == pytest.approx(customers[RFM_COLUMNS].std().to_dict())


def test_every_non_empty_cluster_has_recommended_action(spark, medium_dir):
    recommendations = propose_cluster_actions(spark, medium_dir)
    sizes = run_reference_sql(
        medium_dir, "segment_summary", "SELECT cluster, customer_count FROM result"
    )
    assert_same_rows(recommendations.select("cluster", "customer_count"), sizes)
    rows = recommendations.toPandas()
    assert (rows.customer_share.sum(), rows.revenue_share.sum()) == pytest.approx(
        (1, 1)
    )
    assert rows[["persona", "description", "action"]].notna().all(axis=None)
    assert (
        rows.action[rows.avg_recency.idxmax()]
        != rows.action[rows.avg_monetary.idxmax()]
    )


@pytest.mark.parametrize(
    "job", [clustering.cluster_customers, clustering.cluster_by_country]
)
def test_single_customer_is_assigned_to_cluster_zero(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, transactions_raw=[make_sale()])
    assert_same_rows(job(spark, data_dir).select("customer_id", "cluster"), [("1", 0)])


def test_evaluation_logging_is_idempotent(spark, awkward_dir, out_dir):
    first_run_files = set(
        clustering.log_evaluation_runs(spark, awkward_dir, out_dir).inputFiles()
    )
    rerun_df = clustering.log_evaluation_runs(spark, awkward_dir, out_dir)
    assert first_run_files <= set(rerun_df.inputFiles())
    assert_same_rows(rerun_df, run_reference_sql(awkward_dir, "log_evaluation_runs"))
    params = stored(spark, f"{out_dir}/run_store", "run_params")
    assert_same_rows(
        params, [("eval-1", "k", "2"), ("eval-2", "k", "5"), ("eval-3", "k", "2")]
    )


def test_recommendations_match_cluster_profiles(spark):
    profiles = {
        "Key accounts": (1, 10, 400, 90_000.0, 0),
        "Lapsed big spenders": (2, 200, 60, 9000.0, 1),
        "Valuable regulars": (7, 15, 80, 6000.0, 0),
        "Long gone": (30, 700, 8, 200.0, 1),
        "Drifting away": (30, 90, 15, 500.0, 1),
        "Newcomers and light buyers": (30, 12, 3, 80.0, 0),
    }
    rows = [
        (cluster, *features)
        for cluster, (size, *features) in enumerate(profiles.values())
        for _ in range(size)
    ]
    customers = create_literal_df(
        spark, rows, f"cluster int, {FEATURES_SCHEMA}, is_churned int"
    )
    recommendations = recommend_cluster_actions(customers).orderBy("cluster").collect()
    assert [row.persona for row in recommendations] == list(profiles)
    assert len({row.action for row in recommendations}) == len(profiles)
    assert sum(row.revenue_share for row in recommendations) == pytest.approx(1)
    assert recommendations[0].description.startswith(
        "1.0% of customers with 51.9% of revenue."
    )
