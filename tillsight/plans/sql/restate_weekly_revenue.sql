-- uses: sales_by_arrival
SELECT
    week_start,
    (sum(amount) FILTER (NOT is_new))::DOUBLE AS revenue_before,
    sum(amount)::DOUBLE AS revenue,
    count(*) FILTER (is_new) AS new_lines,
    if(bool_and(is_new), 'inserted', if(bool_or(is_new), 'restated', 'unchanged')) AS change
FROM sales_by_arrival
GROUP BY week_start
