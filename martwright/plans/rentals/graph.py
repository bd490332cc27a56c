"""Load listings into a property graph and update the stored graph.

::

    (Host)-[HOSTS]->(Listing)-[IN_NEIGHBORHOOD]->(Neighborhood)
                    (Listing)-[HAS]->(Amenity)
    (User)-[WROTE]->(Review)-[REVIEWS]->(Listing)
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.graph import PropertyGraph, node_id
from martwright.operators.quality import enforce_checks
from martwright.operators.shaping import stack
from martwright.sources.draft import Counts, Draft, replace
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

NODES = "graph.nodes"
EDGES = "graph.edges"

LISTING_PROPERTIES = [
    "listing_id",
    "name",
    "property_type",
    "price",
    "availability_365",
]


def explode_reviews(listings: DataFrame) -> DataFrame:
    """Explode each listing's reviews into rows, dropping entries with a null review id."""
    return listings.select("listing_id", F.inline("reviews")).where(
        F.col("review_id").isNotNull()
    )


def _build_nodes(label: str, properties: DataFrame) -> DataFrame:
    """Build nodes from a DataFrame of properties whose first column is the raw id."""
    raw_id = F.col(properties.columns[0])
    return properties.where(raw_id.isNotNull()).select(
        node_id(label, raw_id).alias("node_id"), F.lit(label).alias("label"), "*"
    )


def _build_edges(
    src_label: str, edge_type: str, dst_label: str, raw_ids: DataFrame
) -> DataFrame:
    src, dst = map(F.col, raw_ids.columns)
    return raw_ids.where(src.isNotNull() & dst.isNotNull()).select(
        node_id(src_label, src).alias("src"),
        F.lit(edge_type).alias("edge_type"),
        node_id(dst_label, dst).alias("dst"),
    )


def derive_listing_graph(listings: DataFrame) -> PropertyGraph:
    """Build the graph from listings with unique ids. Conflicting names or locations resolve to the minimum value.

    The graph is lazy, so a query only computes the labels and edge types it uses.
    """
    reviews = explode_reviews(listings)
    amenities = listings.select(
        "listing_id", F.explode(F.array_distinct("amenities")).alias("name")
    )
    review_links = listings.select(
        F.explode(F.array_distinct("reviews.review_id")).alias("review_id"),
        "listing_id",
    )
    nodes = [
        _build_nodes("Listing", listings.select(*LISTING_PROPERTIES, "bedrooms")),
        _build_nodes(
            "Host",
            listings.groupBy("host_id").agg(F.min("host_location").alias("location")),
        ),
        _build_nodes(
            "Neighborhood",
            listings.groupBy("neighborhood_id").agg(
                F.min("neighborhood_name").alias("name")
            ),
        ),
        _build_nodes("Amenity", amenities.select("name").distinct()),
        _build_nodes("Review", review_links.select("review_id").distinct()),
        _build_nodes(
            "User", reviews.groupBy("user_id").agg(F.min("user_name").alias("name"))
        ),
    ]
    edges = [
        _build_edges(
            "Host", "HOSTS", "Listing", listings.select("host_id", "listing_id")
        ),
        _build_edges(
            "Listing",
            "IN_NEIGHBORHOOD",
            "Neighborhood",
            listings.select("listing_id", "neighborhood_id"),
        ),
        _build_edges("Listing", "HAS", "Amenity", amenities),
        _build_edges("Review", "REVIEWS", "Listing", review_links),
        _build_edges(
            "User", "WROTE", "Review", reviews.select("user_id", "review_id").distinct()
        ),
    ]
    return PropertyGraph(stack(nodes), stack(edges))


def read_stored_graph(source: Warehouse | Draft) -> PropertyGraph:
    """Read the graph written by ``store_graph``."""
    return PropertyGraph(source.read(NODES), source.read(EDGES))


def store_graph(draft: Draft, graph: PropertyGraph) -> Counts:
    """Overwrite the stored graph, partitioned by label and edge type. Fail if there are dangling edges."""
    row_counts = draft.write(
        replace(NODES, graph.nodes, partition_by="label"),
        replace(EDGES, graph.edges, partition_by="edge_type"),
    )
    enforce_checks(read_stored_graph(draft).check_edge_ends())
    return {"nodes": row_counts[NODES], "edges": row_counts[EDGES]}


def delete_nodes(draft: Draft, condition: Column) -> Counts:
    """Delete the stored nodes that match ``condition``, along with their edges. ``F.lit(True)`` empties the graph."""
    graph = read_stored_graph(draft)
    remaining = store_graph(draft, graph.detach_delete(condition))
    return {
        "deleted_nodes": graph.nodes.count() - remaining["nodes"],
        "deleted_edges": graph.edges.count() - remaining["edges"],
    }


def read_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Derive the graph from the input listings without storing it."""
    return derive_listing_graph(read_table(spark, data_dir, "listings"))


def build_listing_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listing graph and return its edges."""
    warehouse = Warehouse.scratch(spark, "graph")
    warehouse.apply(store_graph, read_graph(spark, data_dir))
    return warehouse.read(EDGES)


def detach_delete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete listings with no availability from the stored graph and return the degrees of the remaining nodes."""
    warehouse = Warehouse.scratch(spark, "graph_cleanup")
    warehouse.apply(store_graph, read_graph(spark, data_dir))
    warehouse.apply(
        delete_nodes, (F.col("label") == "Listing") & (F.col("availability_365") == 0)
    )
    return read_stored_graph(warehouse).degrees()
