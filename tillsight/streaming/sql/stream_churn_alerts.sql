-- uses: sales, customer_features
SELECT
    customer_id,
    day AS last_purchase,
    day + 61 AS alert_date,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS returned_on
FROM (SELECT DISTINCT customer_id, day FROM sales)
QUALIFY coalesce(returned_on, (SELECT max(as_of) FROM customer_features)) - day > 60
