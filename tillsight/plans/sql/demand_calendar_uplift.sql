-- uses: sales
WITH days AS (
    SELECT stock_code, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM sales
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
), counted AS (
    SELECT
        stock_code,
        if(dayofmonth(day) = 1, 'month_start', if(isodow(day) > 5, 'weekend', 'weekday')) AS day_type,
        count(DISTINCT day) AS day_count,
        coalesce(sum(quantity), 0)::BIGINT AS units
    FROM days LEFT JOIN sales USING (stock_code, day)
    GROUP BY ALL
)
SELECT
    *,
    units / day_count AS units_per_day,
    units_per_day
        / nullif(max(units / day_count) FILTER (day_type = 'weekday') OVER product, 0) AS uplift
FROM counted
WINDOW product AS (PARTITION BY stock_code)
