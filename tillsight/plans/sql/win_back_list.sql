-- uses: sales, labeled_features
WITH homes AS (
    SELECT customer_id, first(country ORDER BY invoice_date DESC, country) AS country
    FROM sales
    WHERE country IS NOT NULL
    GROUP BY customer_id
)
SELECT
    customer_id, country, last_purchase, monetary, segment_label,
    row_number() OVER (PARTITION BY country ORDER BY monetary DESC NULLS LAST, customer_id)
        AS country_rank
FROM labeled_features LEFT JOIN homes USING (customer_id)
WHERE is_churned = 1
