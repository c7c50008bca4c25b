-- uses: customer_features
SELECT
    customer_id,
    coalesce(recency / nullif(stddev_samp(recency) OVER (), 0), 0) AS recency_scaled,
    coalesce(frequency / nullif(stddev_samp(frequency) OVER (), 0), 0) AS frequency_scaled,
    coalesce(monetary / nullif(stddev_samp(monetary) OVER (), 0), 0) AS monetary_scaled
FROM customer_features
WHERE monetary IS NOT NULL
