-- uses: sales, assign_clusters
WITH bought AS (
    SELECT DISTINCT cluster, stock_code, customer_id
    FROM sales JOIN assign_clusters USING (customer_id)
    WHERE stock_code IS NOT NULL
), sizes AS (
    SELECT cluster, count(*) AS size FROM assign_clusters GROUP BY cluster
), overall AS (
    SELECT stock_code, count(*) / (SELECT count(*) FROM assign_clusters) AS overall_reach
    FROM bought GROUP BY stock_code
), reaches AS (
    SELECT cluster, stock_code, count(*) AS buyers, count(*) / any_value(size) AS reach
    FROM bought JOIN sizes USING (cluster) GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY cluster ORDER BY reach - overall_reach DESC, stock_code)
        AS position
FROM reaches JOIN overall USING (stock_code)
QUALIFY position <= 10
