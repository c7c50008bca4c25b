-- uses: monthly_rfm_snapshots
WITH cells AS (
    SELECT
        as_of,
        unnest(['recency', 'frequency', 'monetary']) AS feature,
        unnest([recency, frequency, monetary]::DOUBLE[]) AS value
    FROM monthly_rfm_snapshots
), months AS (
    SELECT as_of, feature, count(*) AS customer_count, avg(value) AS mean
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
), bands AS (
    SELECT
        as_of,
        feature,
        (sign(value) * floor(log2(abs(value) + 1)))::INTEGER AS band,
        count(*) / any_value(customer_count) AS share
    FROM cells JOIN months USING (as_of, feature) WHERE value IS NOT NULL GROUP BY ALL
), newest AS (
    SELECT feature, band, share AS share_now FROM bands WHERE as_of = (SELECT max(as_of) FROM bands)
)
SELECT months.*, 1 - sum(least(share, coalesce(share_now, 0))) AS drift
FROM months JOIN bands USING (as_of, feature) LEFT JOIN newest USING (feature, band)
GROUP BY ALL
