-- uses: label_customers, label_rules
WITH means AS (
    SELECT
        cluster,
        avg(recency) AS avg_recency,
        avg(frequency) AS avg_frequency,
        avg(monetary) AS avg_monetary,
        count(*) AS customer_count
    FROM label_customers
    WHERE cluster IS NOT NULL
    GROUP BY cluster
)
SELECT means.*, coalesce(label, 'Standard') AS segment_label
FROM means
LEFT JOIN label_rules
    ON avg_recency >= r_from AND avg_recency < r_to AND avg_frequency >= f_from
    AND avg_frequency < f_to AND avg_monetary >= m_from AND avg_monetary < m_to
