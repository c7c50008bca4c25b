-- uses: typed_rows
SELECT
    loaded_at::DATE AS load_date,
    count(*) AS row_count,
    count(*) FILTER (failed_rule = 'bad_quantity') AS bad_quantity,
    count(*) FILTER (failed_rule = 'no_customer') AS no_customer,
    count(*) FILTER (failed_rule = 'bad_date') AS bad_date,
    count(*) FILTER (failed_rule IS NULL) AS valid_rows,
    count(*) FILTER (failed_rule IS NULL AND loaded_at > invoice_date + INTERVAL 24 HOUR)
        AS late_rows
FROM typed_rows
GROUP BY ALL
