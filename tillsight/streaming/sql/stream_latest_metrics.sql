-- uses: metric_history
SELECT run_id, metric, step, logged_at, value FROM metric_history WHERE is_latest
