-- uses: sales
WITH invoices AS (
    SELECT customer_id, min(day) AS day, round(sum(amount), 3) AS value
    FROM sales
    WHERE invoice_no IS NOT NULL
    GROUP BY customer_id, invoice_no
)
SELECT
    customer_id,
    count(day) AS invoice_count,
    avg(value) AS avg_invoice_value,
    CASE WHEN invoice_count > 1 THEN (max(day) - min(day)) / (invoice_count - 1) END AS avg_gap_days
FROM (SELECT DISTINCT customer_id FROM sales) LEFT JOIN invoices USING (customer_id)
GROUP BY customer_id
