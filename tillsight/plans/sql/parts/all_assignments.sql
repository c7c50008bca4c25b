-- Every customer's point and nearest centre under every saved clustering.
-- uses: customer_features
WITH points AS (
    SELECT
        customer_id, model_id, centers,
        recency / divisors[1] AS x, frequency / divisors[2] AS y, monetary / divisors[3] AS z
    FROM customer_features, cluster_models
    WHERE monetary IS NOT NULL
), measured AS (
    SELECT *, [(x - c[1]) ** 2 + (y - c[2]) ** 2 + (z - c[3]) ** 2 FOR c IN centers] AS distances
    FROM points
)
SELECT
    customer_id, model_id, x, y, z,
    (list_position(distances, list_min(distances)) - 1)::INTEGER AS cluster,
    list_min(distances) AS squared_distance
FROM measured
