-- uses: class_probabilities, churn_training_set
SELECT model_id, probability AS score, is_churned
FROM class_probabilities JOIN churn_training_set USING (customer_id)
WHERE period = 'earlier' AND task = 'churn' AND class_name = '1'
