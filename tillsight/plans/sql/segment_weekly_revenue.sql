-- uses: sales, monthly_rfm_snapshots
SELECT
    week_start,
    coalesce(segment_label, 'None') AS segment_label,
    count(DISTINCT sales.customer_id) AS customer_count,
    count(*) AS line_count,
    round(sum(amount), 3)::DOUBLE AS revenue
FROM sales
LEFT JOIN monthly_rfm_snapshots AS snapshots
    ON snapshots.customer_id = sales.customer_id AND as_of = date_trunc('month', day)
GROUP BY ALL
