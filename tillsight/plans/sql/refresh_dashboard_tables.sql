-- uses: segment_summary, latest_forecasts, latest_elbow_curve, compare_models
SELECT *
FROM (
    SELECT 'segment_spend', 'all', cluster::VARCHAR, avg_monetary FROM segment_summary
    UNION ALL SELECT 'forecast', stock_code, ds::VARCHAR, yhat FROM latest_forecasts
    UNION ALL SELECT 'wcss', experiment_id, k::VARCHAR, wcss FROM latest_elbow_curve
    UNION ALL SELECT 'silhouette', experiment_id, k::VARCHAR, silhouette FROM latest_elbow_curve
    UNION ALL SELECT metric, experiment_id, run_id, score FROM compare_models
) AS points (panel, series, x, y)
WHERE y IS NOT NULL
