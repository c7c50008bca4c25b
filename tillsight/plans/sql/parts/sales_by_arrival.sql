-- Clean lines, marked as new if they were first loaded in the last 90 days.
-- uses: sales
SELECT *, first_loaded_at >= (SELECT max(loaded_at)::DATE - 90 FROM transactions_raw) AS is_new
FROM sales
