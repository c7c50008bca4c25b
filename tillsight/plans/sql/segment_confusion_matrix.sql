-- uses: score_segments, labeled_features
SELECT
    segment_label,
    predicted_label,
    count(*) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY segment_label) AS share_of_true,
    count(*) / sum(count(*)) OVER (PARTITION BY predicted_label) AS share_of_predicted
FROM score_segments JOIN labeled_features USING (customer_id)
GROUP BY segment_label, predicted_label
