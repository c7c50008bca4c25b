WITH purchases AS (
    SELECT DISTINCT *, last_day(max(ts::DATE) OVER ()) + 1 AS as_of
    FROM events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT
    user_id,
    as_of,
    (as_of - max(ts::DATE))::INTEGER AS recency,
    count(*) AS frequency,
    sum(value) FILTER (isfinite(value)) AS monetary,
    (recency > 60)::INTEGER AS is_churned
FROM purchases
GROUP BY user_id, as_of
