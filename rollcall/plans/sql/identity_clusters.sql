SELECT id, cluster_id, cluster_size FROM clustered_rows
