-- uses: labeled_features, assign_clusters
SELECT customer_id, recency, frequency, monetary, cluster, segment_label
FROM labeled_features LEFT JOIN assign_clusters USING (customer_id)
