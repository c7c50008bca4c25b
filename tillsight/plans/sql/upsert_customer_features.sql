-- uses: customer_features, sales_by_arrival
WITH changes AS (
    SELECT
        customer_id,
        count(*) FILTER (is_new) AS new_lines,
        if(bool_and(is_new), 'inserted', if(bool_or(is_new), 'updated', 'carried')) AS change
    FROM sales_by_arrival
    GROUP BY customer_id
)
SELECT * FROM customer_features JOIN changes USING (customer_id)
