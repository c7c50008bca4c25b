-- uses: label_customers, score_churn_risk
SELECT
    cluster,
    segment_label,
    count(*) AS customer_count,
    sum(churn_probability) AS expected_leavers,
    sum(monetary) AS spend,
    sum(monetary * churn_probability) AS spend_at_risk
FROM label_customers JOIN score_churn_risk USING (customer_id)
GROUP BY ALL
