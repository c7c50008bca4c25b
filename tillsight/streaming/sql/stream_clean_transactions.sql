-- uses: sales
SELECT * EXCLUDE (copies, last_loaded_at, day, week_start, amount) FROM sales
