-- Every saved tree model's class probabilities for current customers and for churn examples.
-- uses: customer_features, churn_training_set
WITH RECURSIVE subjects AS (
    SELECT 'current' AS period, customer_id, [recency, frequency, monetary] AS features
    FROM customer_features WHERE monetary IS NOT NULL
    UNION ALL
    SELECT 'earlier', customer_id, [recency, frequency, monetary]
    FROM churn_training_set WHERE monetary IS NOT NULL
), walk AS (
    SELECT subjects.*, model_id, tree_no, node_no FROM subjects, tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT
        period, customer_id, features, model_id, tree_no,
        CASE WHEN features[feature + 1] <= threshold THEN left_no ELSE right_no END
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no)
    WHERE feature <> -1
), shares AS (
    SELECT
        period, customer_id, model_id, task,
        generate_subscripts(classes, 1) AS class_no,
        unnest(classes) AS class_name,
        unnest(class_counts) / list_sum(class_counts) AS share
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) JOIN tree_models USING (model_id)
    WHERE feature = -1
)
SELECT * EXCLUDE (share), round(avg(share), 9) AS probability FROM shares GROUP BY ALL
