-- uses: all_assignments
SELECT customer_id, model_id, cluster, squared_distance
FROM all_assignments
WHERE model_id = (SELECT last(model_id ORDER BY saved_at, model_id) FROM cluster_models)
