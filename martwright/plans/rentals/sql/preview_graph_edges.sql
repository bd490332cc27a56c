SELECT *, row_number() OVER (PARTITION BY edge_type ORDER BY src, dst)::INTEGER AS rank_no
FROM ${build_listing_graph}
QUALIFY rank_no <= 10
