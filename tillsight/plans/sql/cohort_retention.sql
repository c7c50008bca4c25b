-- uses: sales
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(day))::DATE AS cohort FROM sales GROUP BY ALL
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY ALL
)
SELECT
    cohort,
    date_diff('month', cohort, day)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    round(sum(amount), 3)::DOUBLE AS revenue,
    cohort_size,
    active_customers / cohort_size AS retention
FROM sales JOIN cohorts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
