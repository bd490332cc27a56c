"""Compare the incidence rate of each resolved location with those of its nearest neighbors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.nearest import nearest_neighbors
from martwright.plans.resolution.merging import resolve_mart
from martwright.plans.resolution.survivors import has_coordinates
from martwright.session import materialize
from martwright.sources.tables import read_table


def compare_with_neighbors(
    locations: DataFrame, cases: DataFrame, k: int = 5
) -> DataFrame:
    """Pair each location that has valid coordinates with its ``k`` nearest neighbors.

    Each pair includes the latest non-null incidence rate of both locations.
    """
    is_valid = (
        has_coordinates()
        & F.col("latitude").between(-90, 90)
        & F.col("longitude").between(-180, 180)
    )
    cases_with_rate = cases.dropna(subset=["incident_rate"])
    rates = materialize(
        cases_with_rate.groupBy("location_id").agg(
            F.max_by("incident_rate", "last_update")
        ),
        "latest-rates",
    )
    neighbors = nearest_neighbors(locations.where(is_valid), k)
    return (
        neighbors.join(rates.toDF("id", "incident_rate"), "id", "left")
        .join(
            rates.toDF("neighbor_id", "neighbor_incident_rate"), "neighbor_id", "left"
        )
        .select(*neighbors.columns, "incident_rate", "neighbor_incident_rate")
    )


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each deduplicated location, with the latest incidence rate of both."""
    locations = read_table(spark, data_dir, "locations")
    cases = read_table(spark, data_dir, "cases")
    return compare_with_neighbors(*resolve_mart(locations, cases))
