-- Clean lines with their loads, their calendar and their exact amount.
-- uses: typed_rows
SELECT
    invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    count(*) AS copies,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    invoice_date::DATE AS day,
    date_trunc('week', invoice_date)::DATE AS week_start,
    quantity * unit_price::DECIMAL(24, 9) AS amount
FROM typed_rows
WHERE failed_rule IS NULL
GROUP BY ALL
