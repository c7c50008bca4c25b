-- uses: segment_predictions
SELECT * EXCLUDE (segment_label)
FROM segment_predictions
WHERE model_id = (
    SELECT last(model_id ORDER BY saved_at, model_id) FROM tree_models WHERE task = 'segment'
)
