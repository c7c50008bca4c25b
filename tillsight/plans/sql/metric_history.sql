SELECT
    run_id, metric, step, value, logged_at,
    count(*) OVER (PARTITION BY run_id, metric, step) AS write_count,
    step = max(step) OVER (PARTITION BY run_id, metric) AS is_latest
FROM (SELECT DISTINCT * FROM run_metrics)
QUALIFY
    row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_at DESC, value DESC) = 1
