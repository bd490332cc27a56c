"""A property graph stored as node and edge DataFrames. Fixed-length patterns are matched with joins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.changes import delete_by_keys, delete_where
from martwright.operators.joins import lookup
from martwright.operators.quality import check_foreign_key
from martwright.operators.skew import measured


def node_id(label: str, id_col: Column) -> Column:
    """Build ``<label>:<raw id>``, so that raw ids do not collide across labels. A null id returns null."""
    return F.concat(F.lit(f"{label}:"), id_col.cast("string"))


def raw_id(label: str, node_col: str) -> Column:
    """Extract the raw id from a ``node_id`` as a string. This avoids a join to the nodes when only the id is needed."""
    return F.substr(node_col, F.lit(len(label) + 2))


@dataclass(frozen=True)
class PropertyGraph:
    """``nodes`` has ``node_id``, ``label`` and property columns. ``edges`` has ``src``, ``edge_type``, ``dst``."""

    nodes: DataFrame
    edges: DataFrame

    def nodes_of(self, label: str, *properties: str | Column) -> DataFrame:
        """Return ``node_id`` and the selected properties of the nodes with the given label."""
        return self.nodes.where(F.col("label") == label).select("node_id", *properties)

    def edges_of(
        self,
        edge_type: str | None = None,
        src: DataFrame | None = None,
        dst: DataFrame | None = None,
    ) -> DataFrame:
        """Match ``(src)-[edge_type]->(dst)`` and return one row per edge, with the properties of the given nodes.

        An omitted argument matches anything.
        """
        typed_edges = (
            self.edges.where(F.col("edge_type") == edge_type)
            if edge_type
            else self.edges
        )
        matches = typed_edges.select("src", "dst")
        for endpoint, nodes in (("dst", dst), ("src", src)):
            if nodes is not None:
                matches = lookup(
                    matches,
                    nodes.withColumnRenamed("node_id", endpoint),
                    endpoint,
                    skewed_like=typed_edges,
                )
        return matches

    def anchored_at(self, edge_type: str, *node_ids: str) -> "PropertyGraph":
        """Filter edges of ``edge_type`` to those incident to the given nodes, to restrict a pattern to those nodes."""
        is_incident = F.col("src").isin(*node_ids) | F.col("dst").isin(*node_ids)
        return PropertyGraph(
            self.nodes,
            self.edges.where((F.col("edge_type") != edge_type) | is_incident),
        )

    def linked_to_all(self, edge_type: str, *target_ids: str) -> DataFrame:
        """Return the distinct ``node_id`` of each node that has an ``edge_type`` edge to every target."""
        target_edges = self.edges_of(edge_type).where(F.col("dst").isin(*target_ids))
        target_sets = target_edges.groupBy(F.col("src").alias("node_id")).agg(
            F.collect_set("dst").alias("targets")
        )
        return target_sets.where(F.size("targets") == len(set(target_ids))).select(
            "node_id"
        )

    def in_degrees(self, edge_type: str, output_col: str) -> DataFrame:
        """Return ``node_id`` and its in-degree over ``edge_type`` edges, omitting nodes that have none."""
        return (
            self.edges_of(edge_type)
            .groupBy(F.col("dst").alias("node_id"))
            .agg(F.count("*").alias(output_col))
        )

    def degrees(self) -> DataFrame:
        """Return every node with its ``in_degree`` and ``out_degree`` across all edge types."""
        endpoints = self.edges.select(
            F.posexplode(F.array("src", "dst")).alias("is_dst", "node_id")
        )
        counts = endpoints.groupBy("node_id").agg(
            F.sum("is_dst").alias("in_degree"),
            F.sum(1 - F.col("is_dst")).alias("out_degree"),
        )
        return (
            self.nodes.select("node_id", "label")
            .join(counts, "node_id", "left")
            .fillna(0)
        )

    def label_counts(self) -> DataFrame:
        """Return the ``node_count`` for each label."""
        return self.nodes.groupBy("label").agg(F.count("*").alias("node_count"))

    def detach_delete(self, condition: Column) -> "PropertyGraph":
        """Delete the nodes where the condition is true, along with their incident edges."""
        deleted_ids = measured(self.nodes.where(condition).select("node_id"))
        edges = delete_by_keys(
            delete_by_keys(self.edges, deleted_ids.toDF("src"), ["src"]),
            deleted_ids.toDF("dst"),
            ["dst"],
        )
        return PropertyGraph(delete_where(self.nodes, condition), edges)

    def check_edge_ends(self) -> DataFrame:
        """Check referential integrity by counting the edge endpoints that have no matching node."""
        endpoints = self.edges.select(F.explode(F.array("src", "dst")).alias("node_id"))
        return check_foreign_key(
            "edge_ends_are_nodes", endpoints, "node_id", self.nodes, "node_id"
        )
