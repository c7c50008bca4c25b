-- uses: migrate_tracking_store
WITH fields AS (
    SELECT
        run_id, name, min(experiment_id) AS experiment_id,
        if(count(DISTINCT text_value) = 1, nullif(nullif(min(text_value), ''), 'null'), NULL) AS given
    FROM migrate_tracking_store
    WHERE kind = 'meta'
    GROUP BY run_id, name
), runs AS (
    SELECT run_id, min(experiment_id) AS experiment_id, map(list(name), list(given)) AS meta
    FROM fields
    GROUP BY run_id
), found AS (
    SELECT
        run_id,
        experiment_id,
        meta['run_name'] AS run_name,
        CASE meta['status']
            WHEN '1' THEN 'RUNNING' WHEN '2' THEN 'SCHEDULED' WHEN '3' THEN 'FINISHED'
            WHEN '4' THEN 'FAILED' WHEN '5' THEN 'KILLED'
        END AS status,
        meta['lifecycle_stage'] AS lifecycle_stage,
        meta['user_id'] AS user_id,
        epoch_ms(try_cast(meta['start_time'] AS BIGINT)) AS start_time,
        epoch_ms(try_cast(meta['end_time'] AS BIGINT)) AS end_time
    FROM runs
), stored AS (
    SELECT run_id, experiment_id, run_name, status, lifecycle_stage, user_id, start_time, end_time
    FROM tracked_runs
), differing AS (SELECT * FROM found EXCEPT SELECT * FROM stored)
SELECT *, if(run_id IN (SELECT run_id FROM stored), 'updated', 'inserted') AS change FROM differing
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN differing USING (run_id)
