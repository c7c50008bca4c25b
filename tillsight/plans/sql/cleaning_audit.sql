-- uses: typed_rows
WITH outcomes AS (
    SELECT
        coalesce(failed_rule, if(row_number() OVER same_line = 1, 'kept', 'duplicate')) AS found,
        quantity * unit_price AS amount
    FROM typed_rows
    WINDOW same_line AS (
        PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price,
            customer_id, country
    )
)
SELECT
    outcome,
    count(found) AS row_count,
    count(found) / (SELECT greatest(count(*), 1) FROM outcomes) AS share,
    coalesce(sum(amount), 0) AS amount
FROM unnest(['bad_quantity', 'no_customer', 'bad_date', 'duplicate', 'kept']) AS names (outcome)
LEFT JOIN outcomes ON found = outcome
GROUP BY outcome
