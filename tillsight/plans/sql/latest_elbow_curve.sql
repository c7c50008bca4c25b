-- uses: metric_history
WITH newest AS (
    SELECT experiment_id, first(run_id ORDER BY start_time DESC, run_id) AS run_id
    FROM tracked_runs
    WHERE lifecycle_stage = 'active' AND run_name = 'Customer_Clustering'
    GROUP BY experiment_id
)
SELECT
    experiment_id, run_id, step AS k,
    if(isfinite(costs.value), costs.value, NULL) AS wcss,
    if(isfinite(scores.value), scores.value, NULL) AS silhouette
FROM newest
JOIN (SELECT * FROM metric_history WHERE metric = 'WCSS') AS costs USING (run_id)
LEFT JOIN (SELECT * FROM metric_history WHERE metric = 'silhouette_score') AS scores
    USING (run_id, step)
