-- uses: sales, label_rules
WITH months AS (
    SELECT unnest(generate_series(last_day(min(day)) + 1, last_day(max(day)) + 1, INTERVAL 1 MONTH))
        ::DATE AS as_of
    FROM sales
), snapshots AS (
    SELECT
        customer_id,
        as_of,
        (as_of - max(day))::INTEGER AS recency,
        count(invoice_no) AS frequency,
        round(sum(amount), 3)::DOUBLE AS monetary,
        (recency > 60)::INTEGER AS is_churned
    FROM sales JOIN months ON day < as_of
    GROUP BY customer_id, as_of
)
SELECT snapshots.*, coalesce(label, 'Standard') AS segment_label
FROM snapshots
LEFT JOIN label_rules
    ON recency >= r_from AND recency < r_to AND frequency >= f_from AND frequency < f_to
    AND monetary >= m_from AND monetary < m_to
