SELECT label, count(*) AS node_count FROM ${graph_nodes} GROUP BY label
