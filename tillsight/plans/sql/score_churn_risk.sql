-- uses: class_probabilities, customer_features
SELECT
    customer_id, as_of, model_id,
    probability AS churn_probability,
    row_number() OVER (ORDER BY probability DESC, customer_id) AS risk_rank
FROM class_probabilities JOIN customer_features USING (customer_id)
WHERE period = 'current' AND class_name = '1' AND model_id = (
    SELECT last(model_id ORDER BY saved_at, model_id) FROM tree_models WHERE task = 'churn'
)
