-- uses: all_raw_rows
SELECT
    invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    first(file_name ORDER BY landed_at NULLS FIRST, file_name) AS source_file
FROM all_raw_rows LEFT JOIN (SELECT file_name, landed_at FROM export_files) USING (file_name)
WHERE failed_rule IS NULL
GROUP BY ALL
