-- uses: labeled_features, assign_clusters
SELECT customer_id, as_of, recency, frequency, monetary, is_churned, cluster, segment_label
FROM labeled_features LEFT JOIN assign_clusters USING (customer_id)
