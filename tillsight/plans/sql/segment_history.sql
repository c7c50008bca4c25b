-- uses: monthly_rfm_snapshots
WITH ended AS (
    SELECT
        *,
        (
            SELECT min(later.as_of)
            FROM monthly_rfm_snapshots AS later
            WHERE later.customer_id = this.customer_id AND later.as_of > this.as_of
                AND later.segment_label <> this.segment_label
        ) AS valid_to
    FROM monthly_rfm_snapshots AS this
)
SELECT customer_id, min(as_of) AS valid_from, valid_to, segment_label, valid_to IS NULL AS is_current
FROM ended
GROUP BY ALL
