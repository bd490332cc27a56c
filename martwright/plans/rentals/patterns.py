"""Queries on the listing graph. The transformations accept either a stored or a derived graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.components import connected_components, build_star_edges
from martwright.operators.graph import PropertyGraph, raw_id
from martwright.operators.ranking import SortOrder, top_k, top_k_per_group
from martwright.plans.rentals.graph import (
    LISTING_PROPERTIES,
    read_graph,
    explode_reviews,
)
from martwright.sources.tables import read_table


def _order_by_price() -> SortOrder:
    return [F.asc_nulls_last("price"), "listing_id"]


def _order_by_user() -> SortOrder:
    return [F.asc_nulls_last("user_name"), "user_id"]


def _get_neighborhood_nodes(graph: PropertyGraph) -> DataFrame:
    return graph.nodes_of(
        "Neighborhood", "neighborhood_id", F.col("name").alias("neighborhood_name")
    )


def hosts_by_location(graph: PropertyGraph) -> DataFrame:
    """Count hosts per location. Hosts without a location are grouped under null."""
    hosts = graph.nodes_of("Host", F.col("location").alias("host_location"))
    return hosts.groupBy("host_location").agg(F.count("*").alias("host_count"))


def cheapest_per_host(graph: PropertyGraph, k: int) -> DataFrame:
    """Return the ``k`` cheapest listings per host. Null prices sort last."""
    host_listings = graph.edges_of(
        "HOSTS", dst=graph.nodes_of("Listing", *LISTING_PROPERTIES)
    )
    cheapest = top_k_per_group(host_listings, ["src"], _order_by_price(), k)
    return cheapest.select(
        raw_id("Host", "src").cast("bigint").alias("host_id"),
        "rank_no",
        *LISTING_PROPERTIES,
    )


def cheapest_per_neighborhood(graph: PropertyGraph, bedrooms: int, k: int) -> DataFrame:
    """Return the ``k`` cheapest listings per neighborhood with the given number of bedrooms."""
    listings = graph.nodes_of("Listing", *LISTING_PROPERTIES, "bedrooms").where(
        F.col("bedrooms") == bedrooms
    )
    cheapest = top_k_per_group(
        graph.edges_of("IN_NEIGHBORHOOD", src=listings), ["dst"], _order_by_price(), k
    )
    return cheapest.join(
        _get_neighborhood_nodes(graph), F.col("dst") == F.col("node_id")
    ).select("neighborhood_id", "neighborhood_name", "rank_no", *LISTING_PROPERTIES)


def _find_review_paths(
    graph: PropertyGraph, k: int, listings: DataFrame | None = None
) -> DataFrame:
    """Find the ``(User)-[WROTE]->(Review)-[REVIEWS]->(listings)`` paths that can rank in a top ``k`` by reviewer.

    In dirty data, one review id may map to many users and many listings. Only its first ``k`` users can affect
    the result, so the rest are pruned before the join to listings to limit fan-out.
    """
    users = graph.nodes_of("User", "user_id", F.col("name").alias("user_name"))
    top_authors = top_k_per_group(
        graph.edges_of("WROTE", src=users), ["dst"], _order_by_user(), k
    )
    reviews = top_authors.select(F.col("dst").alias("node_id"), "user_id", "user_name")
    return graph.edges_of("REVIEWS", src=reviews, dst=listings).select(
        "user_id",
        "user_name",
        raw_id("Review", "src").cast("bigint").alias("review_id"),
        raw_id("Listing", "dst").cast("bigint").alias("listing_id"),
    )


def first_reviewers(graph: PropertyGraph, k: int) -> DataFrame:
    """Return the first ``k`` reviews per listing, ordered by reviewer name."""
    ranked = top_k_per_group(
        _find_review_paths(graph, k),
        ["listing_id"],
        [*_order_by_user(), "review_id"],
        k,
    )
    return ranked.select("listing_id", "rank_no", "user_id", "user_name", "review_id")


def first_reviewers_with_amenities(
    graph: PropertyGraph, amenities: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` reviews, ordered by reviewer name, across the listings that have all ``amenities``."""
    matching_listings = graph.linked_to_all(
        "HAS", *[f"Amenity:{name}" for name in amenities]
    )
    return top_k(
        _find_review_paths(graph, k, matching_listings),
        [*_order_by_user(), "review_id", "listing_id"],
        k,
    )


def top_amenities(graph: PropertyGraph, k: int) -> DataFrame:
    """Return the ``k`` most common amenities, with their listing count as ``frequency``."""
    amenities = graph.in_degrees("HAS", "frequency").select(
        raw_id("Amenity", "node_id").alias("name"), "frequency"
    )
    return top_k(amenities, [F.desc("frequency"), "name"], k)


def top_neighborhoods(graph: PropertyGraph, k: int) -> DataFrame:
    """Return the ``k`` neighborhoods with the most listings. Neighborhoods that share a name are counted separately."""
    counts = _get_neighborhood_nodes(graph).join(
        graph.in_degrees("IN_NEIGHBORHOOD", "listing_count"), "node_id"
    )
    return top_k(
        counts.drop("node_id"), [F.desc("listing_count"), "neighborhood_id"], k
    )


def find_listing_components(listings: DataFrame) -> DataFrame:
    """Assign each listing to a connected component, linking listings that share a host or a reviewer."""
    host_edges = build_star_edges(
        listings.select("listing_id", "host_id"), "listing_id"
    )
    reviewer_edges = build_star_edges(
        explode_reviews(listings).select("listing_id", "user_id"), "listing_id"
    )
    return connected_components(
        listings.select("listing_id"), host_edges.union(reviewer_edges)
    )


def graph_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes per label to verify a load."""
    return read_graph(spark, data_dir).label_counts()


def preview_graph_nodes(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` nodes per label, with all their properties, to spot-check a load."""
    return top_k_per_group(
        read_graph(spark, data_dir).nodes, ["label"], ["node_id"], limit
    )


def preview_graph_edges(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` edges per type to spot-check a load."""
    return top_k_per_group(
        read_graph(spark, data_dir).edges, ["edge_type"], ["src", "dst"], limit
    )


def count_hosts_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts per stated location."""
    return hosts_by_location(read_graph(spark, data_dir))


def cheapest_listings_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 cheapest listings per host."""
    return cheapest_per_host(read_graph(spark, data_dir), 10)


def cheapest_three_bedroom_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 cheapest three-bedroom listings per neighborhood."""
    return cheapest_per_neighborhood(read_graph(spark, data_dir), bedrooms=3, k=5)


def listing_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 reviewers per listing, ordered by name. A user appears once per review."""
    return first_reviewers(read_graph(spark, data_dir), 10)


def washer_dryer_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 reviewers, ordered by name, across the listings with both a washer and a dryer."""
    return first_reviewers_with_amenities(
        read_graph(spark, data_dir), ["Washer", "Dryer"], 10
    )


def commonest_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 most common amenities."""
    return top_amenities(read_graph(spark, data_dir), 5)


def busiest_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 neighborhoods with the most listings."""
    return top_neighborhoods(read_graph(spark, data_dir), 5)


def listing_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing with the minimum id and size of its connected component of shared hosts and reviewers."""
    return find_listing_components(read_table(spark, data_dir, "listings"))
