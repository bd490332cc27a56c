"""Cluster transitively linked locations that merging on exact coordinates would leave separate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.components import connected_components, build_star_edges
from martwright.plans.resolution.survivors import COORDINATE_COLUMNS, has_coordinates
from martwright.sources.tables import read_table


def cluster_locations(locations: DataFrame) -> DataFrame:
    """Return ``id``, ``cluster_id`` and ``cluster_size``, linking locations that share a point or a US FIPS code."""
    point_keys = locations.where(has_coordinates()).select("id", *COORDINATE_COLUMNS)
    county_keys = locations.where(
        (F.col("country") == "US") & (F.col("fips") > 0)
    ).select("id", "fips")
    edges = build_star_edges(point_keys, "id").union(
        build_star_edges(county_keys, "id")
    )
    return connected_components(locations.select("id"), edges).toDF(
        "id", "cluster_id", "cluster_size"
    )


def cluster_linked_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location with the minimum id and size of its cluster."""
    return cluster_locations(read_table(spark, data_dir, "locations"))
