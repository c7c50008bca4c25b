-- The area as the Mann-Whitney statistic, from the mean ranks of the churned examples.
-- uses: scored_churn_examples
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scored_churn_examples
    WINDOW by_score AS (PARTITION BY model_id ORDER BY score)
)
SELECT
    model_id,
    count(*) FILTER (is_churned = 1) AS positives,
    count(*) FILTER (is_churned = 0) AS negatives,
    (sum(mean_rank * is_churned) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM tree_models LEFT JOIN ranked USING (model_id)
WHERE task = 'churn'
GROUP BY model_id
