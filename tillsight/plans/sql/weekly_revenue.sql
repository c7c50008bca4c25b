-- uses: sales
SELECT week_start, sum(amount)::DOUBLE AS revenue FROM sales GROUP BY week_start
