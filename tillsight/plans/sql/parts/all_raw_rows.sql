-- Raw rows and landed export lines together, typed, with the first cleaning rule that they break.
-- uses: land_export_files
WITH written AS (
    SELECT * FROM transactions_raw UNION ALL BY NAME SELECT * FROM land_export_files
), typed AS (
    SELECT * REPLACE (
        regexp_replace(customer_id, '\.0$', '') AS customer_id,
        CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
        CASE
            WHEN strftime(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                = invoice_date AND invoice_date >= '0001'
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
        END AS invoice_date
    )
    FROM written
)
SELECT
    *,
    CASE
        WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
        WHEN coalesce(customer_id, '') = '' THEN 'no_customer'
        WHEN invoice_date IS NULL THEN 'bad_date'
    END AS failed_rule
FROM typed
