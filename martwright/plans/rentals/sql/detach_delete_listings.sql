WITH nodes AS (
    SELECT node_id, label FROM ${graph_nodes} WHERE availability_365 IS DISTINCT FROM 0
), edges AS (
    SELECT * FROM ${build_listing_graph}
    WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)
)
SELECT *, (SELECT count(*) FROM edges WHERE dst = node_id) AS in_degree,
       (SELECT count(*) FROM edges WHERE src = node_id) AS out_degree
FROM nodes
