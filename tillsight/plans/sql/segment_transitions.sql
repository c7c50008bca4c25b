-- uses: monthly_rfm_snapshots
WITH moves AS (
    SELECT
        this.as_of,
        coalesce(earlier.segment_label, 'None') AS from_label,
        this.segment_label AS to_label,
        count(*) AS customer_count
    FROM monthly_rfm_snapshots AS this
    LEFT JOIN monthly_rfm_snapshots AS earlier
        ON earlier.customer_id = this.customer_id AND earlier.as_of = this.as_of - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY as_of, from_label) AS share
FROM moves
