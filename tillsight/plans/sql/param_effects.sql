-- uses: compare_models
SELECT
    model_label, param, value AS param_value,
    count(*) AS run_count,
    avg(score) AS avg_accuracy,
    max(score) AS best_accuracy,
    first(run_id ORDER BY score DESC, run_id) AS best_run_id
FROM compare_models JOIN tracked_runs USING (run_id) JOIN run_params USING (run_id)
WHERE metric = 'accuracy' AND status = 'FINISHED'
GROUP BY ALL
