-- uses: customer_features, label_rules
SELECT customer_features.*, coalesce(label, 'Standard') AS segment_label
FROM customer_features
LEFT JOIN label_rules
    ON recency >= r_from AND recency < r_to AND frequency >= f_from AND frequency < f_to
    AND monetary >= m_from AND monetary < m_to
