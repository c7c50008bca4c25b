-- uses: sales
SELECT
    customer_id,
    (SELECT last_day(max(day)) + 1 FROM sales) AS as_of,
    max(day) AS last_purchase,
    ((SELECT last_day(max(day)) + 1 FROM sales) - last_purchase)::INTEGER AS recency,
    count(invoice_no) AS frequency,
    round(sum(amount), 3)::DOUBLE AS monetary,
    ((SELECT last_day(max(day)) + 1 FROM sales) - last_purchase > 60)::INTEGER AS is_churned
FROM sales
GROUP BY customer_id
