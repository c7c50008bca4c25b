-- uses: segment_predictions
WITH counted AS (
    SELECT
        model_id,
        count(customer_id) AS customer_count,
        count(*) FILTER (predicted_label = segment_label) AS correct_count
    FROM tree_models LEFT JOIN segment_predictions USING (model_id)
    WHERE task = 'segment'
    GROUP BY model_id
)
SELECT
    *,
    correct_count / nullif(customer_count, 0) AS accuracy,
    row_number() OVER (ORDER BY correct_count DESC, model_id)::INTEGER AS position
FROM counted
