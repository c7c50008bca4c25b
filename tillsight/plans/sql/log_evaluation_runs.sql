-- uses: cluster_cost, customer_features
SELECT run_id, metric, value, step, logged_at FROM run_metrics
UNION ALL
SELECT 'eval-' || model_id, 'WCSS', max(total_wcss), count(*), as_of::TIMESTAMP
FROM cluster_cost, (SELECT DISTINCT as_of FROM customer_features)
GROUP BY model_id, as_of
