-- uses: sales
WITH silences AS (
    SELECT
        lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS returned_on,
        coalesce(returned_on, (SELECT last_day(max(day)) + 1 FROM sales)) - day AS days
    FROM (SELECT DISTINCT customer_id, day FROM sales)
)
SELECT
    churn_days,
    count(*) FILTER (days > churn_days AND returned_on IS NOT NULL) AS returned,
    count(*) FILTER (days > churn_days AND returned_on IS NULL) AS still_silent,
    returned / nullif(returned + still_silent, 0) AS return_share
FROM (SELECT *, unnest([30, 45, 60, 90, 120, 180, 365]) AS churn_days FROM silences)
GROUP BY churn_days
