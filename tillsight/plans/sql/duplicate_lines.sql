-- uses: sales
SELECT * EXCLUDE (day, week_start, amount) FROM sales WHERE copies > 1
