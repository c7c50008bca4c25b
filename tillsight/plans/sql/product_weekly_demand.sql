-- uses: sales
WITH usual AS (
    SELECT stock_code, description
    FROM sales
    WHERE description IS NOT NULL
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
)
SELECT
    stock_code, week_start, usual.description,
    sum(quantity)::BIGINT AS units,
    round(sum(amount), 3)::DOUBLE AS revenue
FROM sales LEFT JOIN usual USING (stock_code)
WHERE stock_code IS NOT NULL
GROUP BY ALL
