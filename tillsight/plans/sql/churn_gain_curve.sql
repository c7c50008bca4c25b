-- uses: scored_churn_examples
SELECT DISTINCT
    model_id,
    score::DECIMAL(10, 9) AS threshold,
    count(*) OVER from_top AS contacted,
    sum(is_churned) OVER from_top::BIGINT AS churners_reached,
    churners_reached / nullif(sum(is_churned) OVER model, 0) AS true_positive_rate,
    (contacted - churners_reached) / nullif(sum(1 - is_churned) OVER model, 0) AS false_positive_rate
FROM scored_churn_examples
WINDOW model AS (PARTITION BY model_id), from_top AS (PARTITION BY model_id ORDER BY score DESC)
