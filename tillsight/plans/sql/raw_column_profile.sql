WITH cells AS (
    SELECT
        unnest(['invoice_no', 'stock_code', 'description', 'invoice_date', 'customer_id', 'country'])
            AS name,
        unnest([invoice_no, stock_code, description, invoice_date, customer_id, country]) AS word
    FROM transactions_raw
    UNION ALL BY NAME
    SELECT unnest(['quantity', 'unit_price']) AS name, unnest([quantity, unit_price]) AS number
    FROM transactions_raw
), profiled AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE SELECT * EXCLUDE (loaded_at) FROM transactions_raw)
)
SELECT
    column_name,
    count(name) AS row_count,
    count(name) - count(word) - count(number) AS null_count,
    count(DISTINCT word) + count(DISTINCT number) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (word = '') END AS empty_count,
    max(length(word))::INTEGER AS max_length,
    CASE WHEN NOT is_text THEN count(*) FILTER (number <= 0) END AS non_positive_count
FROM profiled LEFT JOIN cells ON name = column_name
GROUP BY column_name, is_text
