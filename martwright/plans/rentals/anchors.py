"""Traversals of the stored graph that start from an anchor node: a host, listing or neighborhood."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.graph import PropertyGraph, node_id, raw_id
from martwright.operators.joins import lookup, left_join_children
from martwright.operators.shaping import stack
from martwright.operators.skew import measured
from martwright.plans.rentals.graph import (
    LISTING_PROPERTIES,
    read_graph,
    store_graph,
    read_stored_graph,
)
from martwright.sources.warehouse import Warehouse


def traverse_from_anchors(
    graph: PropertyGraph,
    host_id: int | None = None,
    listing_id: int | None = None,
    neighborhood: str | None = None,
) -> DataFrame:
    """Return the listings reachable from each given ``anchor``, with one row per review and author.

    Listings without reviews and reviews without an author are retained with nulls. Anchor filters are pushed down to
    the scan, and each hop's size is measured so that the small frontier is broadcast and the graph is not shuffled.
    """

    def matches_node(column: str, label: str, entity_id: int | None) -> Column:
        return F.col(column) == node_id(label, F.lit(entity_id))

    neighborhoods = measured(
        graph.nodes_of("Neighborhood", "name").where(
            F.col("name") == F.lit(neighborhood)
        )
    )
    listing_ids_by_anchor = {
        "host": graph.edges_of("HOSTS")
        .where(matches_node("src", "Host", host_id))
        .select("dst"),
        "listing": graph.nodes_of("Listing").where(
            matches_node("node_id", "Listing", listing_id)
        ),
        "neighborhood": graph.edges_of("IN_NEIGHBORHOOD", dst=neighborhoods).select(
            "src"
        ),
    }
    frontier = measured(
        stack(
            ids.toDF("node_id").withColumn("anchor", F.lit(name))
            for name, ids in listing_ids_by_anchor.items()
        )
    )
    properties = [*LISTING_PROPERTIES, "bedrooms"]
    listings = measured(
        graph.nodes_of("Listing", *properties).join(frontier, "node_id")
    )
    reviews = measured(
        left_join_children(
            listings, graph.edges_of("REVIEWS").toDF("review", "node_id"), "node_id"
        )
    )
    author_edges = measured(
        lookup(
            graph.edges_of("WROTE").toDF("user", "review"), reviews, "review", "semi"
        )
    )
    users = graph.nodes_of("User", "user_id", "name").toDF(
        "user", "user_id", "user_name"
    )
    return reviews.join(author_edges.join(users, "user"), "review", "left").select(
        "anchor",
        *properties,
        raw_id("Review", "review").cast("bigint").alias("review_id"),
        "user_id",
        "user_name"
    )


def trace_graph_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph and traverse it from the lowest host ID, most reviewed listing and first neighborhood by name."""
    warehouse = Warehouse.scratch(spark, "graph_lookup")
    warehouse.apply(store_graph, read_graph(spark, data_dir))
    graph = read_stored_graph(warehouse)

    listings = graph.nodes_of("Listing", "listing_id").join(
        graph.in_degrees("REVIEWS", "reviews"), "node_id", "left"
    )
    anchors = [
        graph.nodes_of("Host", "host_id").select(F.min("host_id")),
        listings.orderBy(F.desc_nulls_last("reviews"), "listing_id")
        .limit(1)
        .select("listing_id"),
        graph.nodes_of("Neighborhood", "name").select(F.min("name")),
    ]
    return traverse_from_anchors(
        graph, *spark.range(1).select([anchor.scalar() for anchor in anchors]).first()
    )
