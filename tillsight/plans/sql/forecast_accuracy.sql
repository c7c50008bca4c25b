-- uses: read_forecast_files, product_weekly_demand, sales
WITH compared AS (
    SELECT points.*, coalesce(revenue, 0) AS actual
    FROM read_forecast_files AS points
    LEFT JOIN product_weekly_demand AS sold
        ON sold.stock_code = points.stock_code AND week_start = ds
    WHERE isodow(ds) = 1 AND ds > issued_on AND ds + 6 <= (SELECT max(day) FROM sales)
)
SELECT
    file_name,
    stock_code,
    count(*) AS week_count,
    avg(abs(yhat - actual)) AS mae,
    sqrt(avg((yhat - actual) ** 2)) AS rmse,
    avg(abs(yhat - actual) / abs(actual)) FILTER (actual <> 0) AS mape,
    avg((actual BETWEEN yhat_lower AND yhat_upper)::INTEGER)
        FILTER (yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL) AS coverage
FROM compared
GROUP BY ALL
