-- uses: sales
WITH weeks AS (
    SELECT
        country,
        unnest(generate_series(min(week_start), (SELECT max(week_start) FROM sales), INTERVAL 7 DAY))
            ::DATE AS week_start
    FROM sales
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT
    country, week_start, count(day) AS line_count,
    coalesce(round(sum(amount), 3), 0)::DOUBLE AS revenue
FROM weeks LEFT JOIN sales USING (country, week_start)
GROUP BY ALL
