-- An article's running balance of units tells the outcome without pairing any lines: a sale is
-- cancelled as far as the balance later falls below it, and a return is unmatched as far as it
-- takes the balance to a new low below zero.
-- uses: typed_rows
WITH lines AS (
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM typed_rows
    WHERE quantity <> 0 AND customer_id <> '' AND invoice_date IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY invoice_date, quantity DESC) AS place FROM lines
), balances AS (
    SELECT *, sum(quantity) OVER so_far AS balance
    FROM numbered
    WINDOW so_far AS (PARTITION BY customer_id, stock_code, unit_price ORDER BY place)
), outcomes AS (
    SELECT
        date_trunc('week', invoice_date)::DATE AS week_start,
        coalesce(unit_price, 0)::DECIMAL(24, 9) AS price,
        greatest(quantity, 0) AS sold,
        stock_code IS NOT NULL AND unit_price IS NOT NULL AS can_match,
        if(can_match, least(sold, balance - min(balance) OVER from_here), 0)::BIGINT AS cancelled,
        greatest(
            if(can_match, least(min(balance) OVER until_here, 0) - balance, -quantity::BIGINT), 0
        )::BIGINT AS unmatched
    FROM balances
    WINDOW
        from_here AS (PARTITION BY customer_id, stock_code, unit_price ORDER BY place DESC),
        until_here AS (
            PARTITION BY customer_id, stock_code, unit_price ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
)
SELECT
    week_start,
    round(sum(sold * price), 3)::DOUBLE AS gross_revenue,
    sum(cancelled)::BIGINT AS returned_units,
    round(sum(cancelled * price), 3)::DOUBLE AS returned_revenue,
    round(sum((sold - cancelled) * price), 3)::DOUBLE AS net_revenue,
    sum(unmatched)::BIGINT AS unmatched_units,
    round(sum(unmatched * price), 3)::DOUBLE AS unmatched_value
FROM outcomes
GROUP BY week_start
