-- uses: metric_history
WITH metrics AS (
    SELECT run_id, map(list(metric), list(value)) AS latest
    FROM metric_history WHERE is_latest GROUP BY run_id
), params AS (
    SELECT run_id, map(list(param), list(value)) AS given FROM run_params GROUP BY run_id
), notes AS (
    SELECT run_id, list(tag || '=' || coalesce(value, '') ORDER BY tag) AS tags
    FROM run_tags WHERE NOT contains(tag, 'log-model.history') GROUP BY run_id
)
SELECT
    run_id, experiment_id, run_name, status, start_time,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
    latest['accuracy'] AS accuracy,
    latest['auc'] AS auc,
    latest['WCSS'] AS wcss,
    latest['silhouette_score'] AS silhouette_score,
    latest['final_silhouette_score'] AS final_silhouette_score,
    given['optimal_k'] AS optimal_k,
    given['model_type'] AS model_type,
    coalesce(tags, []) AS tags
FROM tracked_runs
LEFT JOIN metrics USING (run_id) LEFT JOIN params USING (run_id) LEFT JOIN notes USING (run_id)
WHERE lifecycle_stage = 'active'
