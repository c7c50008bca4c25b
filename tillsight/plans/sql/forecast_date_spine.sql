-- uses: product_weekly_demand
SELECT stock_code, week_start AS ds, revenue AS y, false AS is_future FROM product_weekly_demand
UNION ALL
SELECT stock_code, max(week_start) + unnest(generate_series(1, 90))::INTEGER, NULL, true
FROM product_weekly_demand
GROUP BY stock_code
