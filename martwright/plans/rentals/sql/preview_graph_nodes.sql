SELECT *, row_number() OVER (PARTITION BY label ORDER BY node_id)::INTEGER AS rank_no
FROM ${graph_nodes}
QUALIFY rank_no <= 10
