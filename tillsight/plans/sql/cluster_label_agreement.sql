-- uses: label_customers, segment_summary
SELECT
    cluster,
    own.segment_label,
    summary.segment_label AS cluster_label,
    count(*) AS customer_count,
    count(*) / max(summary.customer_count) AS share,
    own.segment_label = summary.segment_label AS agrees
FROM label_customers AS own JOIN segment_summary AS summary USING (cluster)
GROUP BY ALL
