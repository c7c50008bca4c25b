SELECT
    experiment_id,
    name,
    count(run_id) AS run_count,
    count(*) FILTER (status = 'FINISHED') AS finished_count,
    first(run_id ORDER BY start_time DESC, run_id) AS latest_run_id
FROM experiments
LEFT JOIN (SELECT * FROM tracked_runs WHERE lifecycle_stage = 'active') USING (experiment_id)
WHERE experiments.lifecycle_stage = 'active'
GROUP BY ALL
