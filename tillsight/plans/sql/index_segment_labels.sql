-- uses: labeled_features
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY segment_label) AS label_count FROM labeled_features
)
SELECT
    customer_id,
    segment_label,
    (dense_rank() OVER (ORDER BY label_count DESC, segment_label) - 1)::INTEGER AS label_index,
    label_count
FROM counted
