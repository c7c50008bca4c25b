-- uses: metric_history
WITH offsets AS (
    SELECT
        run_id, step,
        step - first_value(step) OVER curve AS x,
        value - first_value(value) OVER curve AS y,
        last_value(step) OVER curve - first_value(step) OVER curve AS dx,
        last_value(value) OVER curve - first_value(value) OVER curve AS dy
    FROM metric_history
    WHERE metric = 'WCSS' AND isfinite(value)
    WINDOW curve AS (
        PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
), elbows AS (
    SELECT
        run_id,
        count(*) AS point_count,
        first(step ORDER BY distance DESC, step) AS elbow_k,
        max(distance) AS elbow_distance
    FROM (SELECT *, abs(dx * y - dy * x) / sqrt(dx ** 2 + dy ** 2) AS distance FROM offsets)
    GROUP BY run_id
    HAVING count(*) >= 3
), best AS (
    SELECT run_id, first(step ORDER BY value DESC, step) AS silhouette_k
    FROM metric_history
    WHERE metric = 'silhouette_score' AND isfinite(value)
    GROUP BY run_id
)
SELECT *, elbow_k = silhouette_k AS agrees FROM elbows LEFT JOIN best USING (run_id)
