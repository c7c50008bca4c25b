-- uses: metric_history
SELECT
    experiment_id, metric, run_id,
    CASE if(strlen(run_name) = length(run_name), lower(run_name), '')
        WHEN 'logisticregression' THEN 'Logistic Regression'
        WHEN 'decisiontree' THEN 'Decision Tree'
        WHEN 'randomforest' THEN 'Random Forest'
        ELSE coalesce(nullif(run_name, ''), run_id)
    END AS model_label,
    value AS score,
    row_number() OVER (PARTITION BY experiment_id, metric ORDER BY value DESC, run_id) AS position
FROM tracked_runs JOIN metric_history USING (run_id)
WHERE lifecycle_stage = 'active' AND metric IN ('accuracy', 'auc') AND is_latest AND isfinite(value)
