"""Connected components by iterative graph contraction.

In each pass, every task computes the components of its local edges, each node selects the lowest-ranked leader
proposed by any task, and the edges are rewritten to connect leaders. Leaders are ranked by a hash that is reseeded
on every pass, so each pass eliminates a constant fraction of the nodes and the number of passes is logarithmic,
even for one long chain (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup
from martwright.session import materialize, materialize_with_count

# Bounds per-task memory regardless of partition size.
EDGES_PER_CHUNK = 1_000_000


def build_star_edges(memberships: DataFrame, node_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) that connect nodes with equal values in all other columns. Nulls never match.

    Each node is linked to the minimum node of its group, so a group of n nodes needs n - 1 edges instead of n².
    """
    group_keys = [name for name in memberships.columns if name != node_col]
    members = memberships.where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in group_keys)
    )
    hubs = members.groupBy(*group_keys).agg(F.min(node_col).alias("b"))
    return (
        lookup(members, hubs, group_keys)
        .select(F.col(node_col).alias("a"), "b")
        .where("a != b")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` (the minimum reachable node id) and ``component_size`` to a column of unique bigint ids."""
    [node_col] = nodes.columns
    members = _contract_graph(edges).toDF(node_col, "leader")
    components = members.groupBy("leader").agg(
        F.min(node_col).alias("component_id"), F.count("*").alias("component_size")
    )
    return nodes.join(lookup(members, components, "leader"), node_col, "left").select(
        node_col,
        F.coalesce("component_id", node_col).alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def _contract_graph(edges: DataFrame, pass_no: int = 0) -> DataFrame:
    """Map each ``node`` that has an edge to another node to a ``leader`` shared by its whole component."""
    undirected_edges = edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges, edge_count = materialize_with_count(undirected_edges.distinct(), "edges")
    if edge_count == 0:
        return edges.toDF("node", "leader").limit(0)

    candidates = _local_leaders(edges, edge_count, pass_no)
    leaders = materialize(
        candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader")),
        "leaders",
    )
    contracted_edges = lookup(edges, leaders.toDF("a", "leader_a"), "a")
    contracted_edges = lookup(
        contracted_edges, leaders.toDF("b", "leader_b"), "b", skewed_like=edges
    )
    top_leaders = _contract_graph(
        contracted_edges.select("leader_a", "leader_b").toDF("a", "b"), pass_no + 1
    )
    if top_leaders.isEmpty():
        return leaders
    resolved_df = lookup(
        leaders, top_leaders.toDF("leader", "top_leader"), "leader", "left"
    )
    return materialize(
        resolved_df.select("node", F.coalesce("top_leader", "leader").alias("leader")),
        "leaders",
    )


def _local_leaders(edges: DataFrame, edge_count: int, pass_no: int) -> DataFrame:
    """Return each node's candidate leaders: per chunk of edges, the reachable node with the lowest hash (``rank``)."""
    chunk_size = EDGES_PER_CHUNK

    # Nested functions are serialized by value, so executors do not need this package installed.
    def find_chunk_leaders(batches):
        import numpy as np
        import pyarrow as pa

        # Index the chunk's nodes from 0 in rank order, so that the lowest index is the preferred leader.
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_idx, endpoint_idx = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([rank_a, rank_b])[first_idx]
        rank_order = np.argsort(ranks, kind="stable")
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        left, right = np.argsort(rank_order)[endpoint_idx].reshape(2, -1)

        # Union-find: link each edge's higher endpoint to its lower one, compress paths, and repeat on unmerged edges.
        leader = np.arange(len(nodes))
        while len(left):
            np.minimum.at(leader, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(next_leader := leader[leader], leader):
                leader = next_leader
            is_unmerged = leader[left] != leader[right]
            left = leader[left[is_unmerged]]
            right = leader[right[is_unmerged]]
        return pa.record_batch(
            [nodes, nodes[leader], ranks[leader]], names=["node", "leader", "rank"]
        )

    def process_partition(batches):
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_size:
                yield find_chunk_leaders(chunk)
                chunk, row_count = [], 0
        if row_count:
            yield find_chunk_leaders(chunk)

    # Coalesce small files, because a larger partition covers more of each component.
    coalesced_edges = edges.coalesce(-(-edge_count // chunk_size))
    ranked_edges = coalesced_edges.select(
        "a", "b", F.xxhash64(F.lit(pass_no), "a"), F.xxhash64(F.lit(pass_no), "b")
    )
    return ranked_edges.mapInArrow(
        process_partition, "node bigint, leader bigint, rank bigint"
    )
