SELECT MAP {}::MAP(VARCHAR, BIGINT) AS node_counts, MAP {}::MAP(VARCHAR, BIGINT) AS relationship_counts
