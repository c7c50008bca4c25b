-- uses: export_lines
SELECT
    file_name,
    fields[1] AS invoice_no,
    fields[2] AS stock_code,
    fields[3] AS description,
    try_cast(fields[4] AS INTEGER) AS quantity,
    fields[5] AS invoice_date,
    try_cast(fields[6] AS DOUBLE) AS unit_price,
    fields[7] AS customer_id,
    fields[8] AS country
FROM export_lines
WHERE reason IS NULL
