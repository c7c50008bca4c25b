-- Every export line that is not skipped, with its fields and, if malformed, the reason.
WITH lines AS (
    SELECT
        file_name,
        unnest(regexp_split_to_array(content, '\r?\n')) AS line_text,
        generate_subscripts(regexp_split_to_array(content, '\r?\n'), 1) AS line_no
    FROM export_files
), split AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){8}') AS well_formed,
        [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)
        ] AS fields
    FROM lines
    WHERE line_text <> '' AND NOT contains(line_text, 'InvoiceNo,StockCode')
)
SELECT
    *,
    CASE
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN fields[4] IS NOT NULL AND NOT (
            regexp_full_match(fields[4], '[+-]?\d+') AND try_cast(fields[4] AS INTEGER) IS NOT NULL
        ) THEN 'bad_quantity'
        WHEN fields[6] IS NOT NULL AND NOT (
            regexp_full_match(fields[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(fields[6] AS DOUBLE)), false)
        ) THEN 'bad_price'
    END AS reason
FROM split
