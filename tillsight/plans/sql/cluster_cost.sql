-- uses: all_assignments
WITH centers AS (
    SELECT model_id, (generate_subscripts(centers, 1) - 1)::INTEGER AS cluster FROM cluster_models
), costs AS (
    SELECT
        model_id, cluster, count(customer_id) AS customer_count,
        coalesce(sum(squared_distance), 0) AS wcss
    FROM centers LEFT JOIN all_assignments USING (model_id, cluster)
    GROUP BY ALL
)
SELECT *, sum(wcss) OVER (PARTITION BY model_id) AS total_wcss FROM costs
