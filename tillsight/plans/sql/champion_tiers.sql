-- uses: label_customers
WITH champions AS (
    SELECT *, avg(monetary) OVER (PARTITION BY cluster) AS tier_avg_monetary
    FROM label_customers
    WHERE segment_label = 'Champion' AND cluster IS NOT NULL
)
SELECT
    customer_id, cluster, monetary,
    dense_rank() OVER (ORDER BY tier_avg_monetary DESC, cluster)::INTEGER AS tier,
    tier_avg_monetary
FROM champions
