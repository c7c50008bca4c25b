-- uses: sales
SELECT
    week_start,
    count(*) FILTER (NOT is_late) AS line_count,
    coalesce(sum(amount) FILTER (NOT is_late), 0)::DOUBLE AS revenue,
    count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(amount) FILTER (is_late), 0)::DOUBLE AS late_revenue
FROM (SELECT *, first_loaded_at >= week_start + INTERVAL 14 DAY AS is_late FROM sales)
GROUP BY week_start
