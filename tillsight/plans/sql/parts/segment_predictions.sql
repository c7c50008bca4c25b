-- uses: class_probabilities, labeled_features
SELECT customer_id, as_of, model_id, class_name AS predicted_label, probability, segment_label
FROM class_probabilities JOIN labeled_features USING (customer_id)
WHERE period = 'current' AND task = 'segment'
QUALIFY row_number() OVER (PARTITION BY customer_id, model_id ORDER BY -probability, class_no) = 1
