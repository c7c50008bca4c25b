WITH lines AS (
    SELECT
        file_name, stock_code, issued_on,
        string_split(unnest(regexp_split_to_array(content, '\r?\n')), ',') AS fields,
        generate_subscripts(regexp_split_to_array(content, '\r?\n'), 1) AS line_no
    FROM forecast_files
), typed AS (
    SELECT
        *,
        try_cast(fields[1] AS DATE) AS ds,
        [
            CASE
                WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(field AS DOUBLE))
                THEN try_cast(field AS DOUBLE)
            END
            FOR field IN fields
        ] AS numbers
    FROM lines
)
SELECT
    file_name, stock_code, issued_on, ds,
    numbers[2] AS yhat, numbers[3] AS yhat_lower, numbers[4] AS yhat_upper
FROM typed
WHERE len(fields) = 4 AND ds::VARCHAR = fields[1] AND numbers[2] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, ds ORDER BY line_no DESC) = 1
