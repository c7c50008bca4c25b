-- uses: read_forecast_files
SELECT stock_code, ds, file_name, yhat, yhat_lower, yhat_upper
FROM read_forecast_files
QUALIFY rank() OVER (PARTITION BY stock_code ORDER BY issued_on DESC, file_name DESC) = 1
