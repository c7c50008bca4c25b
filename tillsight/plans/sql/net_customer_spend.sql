-- uses: typed_rows, labeled_features, label_rules
WITH lines AS (
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM typed_rows
    WHERE quantity <> 0 AND customer_id <> '' AND invoice_date IS NOT NULL
), net AS (
    SELECT
        customer_id,
        count(*) FILTER (quantity < 0) AS returned_lines,
        round(sum(quantity * unit_price::DECIMAL(24, 9)), 3)::DOUBLE AS net_monetary
    FROM lines
    GROUP BY customer_id
)
SELECT
    customer_id, monetary, returned_lines, net_monetary, segment_label,
    coalesce(label, 'Standard') AS net_label
FROM labeled_features
JOIN net USING (customer_id)
LEFT JOIN label_rules
    ON recency >= r_from AND recency < r_to AND frequency >= f_from AND frequency < f_to
    AND net_monetary >= m_from AND net_monetary < m_to
