-- uses: sales
WITH dated AS (SELECT *, max(day) OVER () - 59 AS cutoff FROM sales)
SELECT
    customer_id,
    cutoff,
    (cutoff - max(day))::INTEGER AS recency,
    count(invoice_no) AS frequency,
    round(sum(amount), 3)::DOUBLE AS monetary,
    (customer_id NOT IN (SELECT customer_id FROM dated WHERE day >= cutoff))::INTEGER AS is_churned
FROM dated
WHERE day < cutoff
GROUP BY customer_id, cutoff
