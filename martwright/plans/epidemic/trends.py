"""Case trends over time and incidence rate distributions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.times import days_since, epoch_seconds, month_start
from martwright.operators.joins import lookup
from martwright.plans.epidemic.mart import CASE_KEY, remap_location_ids
from martwright.plans.resolution.merging import resolve_dimension
from martwright.sources.tables import read_table

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 500
# Must divide a day evenly, so that no interval spans a month boundary.
INTERVAL_SECONDS = 300


def _build_confirmed_series(cases: DataFrame) -> DataFrame:
    """Return the maximum confirmed count per location and timestamp, matching the row that deduplication keeps."""
    valid_cases = cases.dropna(subset=["location_id", "confirmed"])
    return valid_cases.groupBy(CASE_KEY).agg(F.max("confirmed").alias("confirmed"))


def compute_monthly_new_cases(cases: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the net change in cumulative cases and the number of downward corrections per country and month.

    Counts are compared within short intervals and then between consecutive intervals. This limits skew from
    high-volume locations: a window partition holds either a single interval's facts or one row per interval.
    """
    interval_window = Window.partitionBy("location_id", "interval").orderBy(
        "last_update"
    )
    intervals = (
        _build_confirmed_series(cases)
        .withColumn(
            "interval", F.floor(epoch_seconds(F.col("last_update")) / INTERVAL_SECONDS)
        )
        .withColumn(
            "fell", F.col("confirmed") < F.lag("confirmed").over(interval_window)
        )
        .groupBy("location_id", "interval")
        .agg(
            month_start(F.min("last_update")).alias("month"),
            F.min_by("confirmed", "last_update").alias("opening"),
            F.max_by("confirmed", "last_update").alias("closing"),
            F.count_if("fell").alias("falls"),
        )
    )
    previous_closing = F.lag("closing", default=0).over(
        Window.partitionBy("location_id").orderBy("interval")
    )
    return (
        intervals.withColumn("previous", previous_closing)
        .join(
            locations.select(F.col("id").alias("location_id"), "country"), "location_id"
        )
        .groupBy("country", "month")
        .agg(
            F.sum(F.col("closing") - F.col("previous")).alias("new_confirmed"),
            (F.sum("falls") + F.count_if(F.col("opening") < F.col("previous"))).alias(
                "corrections"
            ),
        )
    )


def fit_trends(cases: DataFrame, horizon: datetime, min_points: int = 3) -> DataFrame:
    """Fit a least-squares line to each location's confirmed counts; return its slope and projection at ``horizon``."""
    # Time is measured relative to the horizon, so the projection equals the intercept.
    points = _build_confirmed_series(cases).withColumn(
        "day", days_since(F.col("last_update"), horizon)
    )
    slope = F.when(F.min("confirmed") == F.max("confirmed"), 0.0).otherwise(
        F.regr_slope("confirmed", "day")
    )
    trends = points.groupBy("location_id").agg(
        F.count("*").alias("points"),
        slope.alias("daily_growth"),
        (F.avg("confirmed") - slope * F.avg("day")).alias("projected_confirmed"),
    )
    return trends.where(F.col("points") >= min_points)


def compute_incidence_quantiles(cases: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 incidence rates per country using mergeable sketches."""
    rates = cases.select(F.col("location_id").alias("id"), "incident_rate").where(
        "incident_rate IS NOT NULL"
    )
    quantiles = F.percentile_approx(
        "incident_rate", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        lookup(rates, locations.select("id", "country"), "id")
        .groupBy("country")
        .agg(
            F.count("*").alias("value_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
        )
    )


def monthly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new confirmed cases per country and month, after merging duplicate locations."""
    locations, crosswalk = resolve_dimension(read_table(spark, data_dir, "locations"))
    return compute_monthly_new_cases(
        remap_location_ids(read_table(spark, data_dir, "cases"), crosswalk), locations
    )


def fit_case_trends(
    spark: SparkSession, data_dir: str, horizon: datetime = datetime(2021, 5, 1)
) -> DataFrame:
    """Return each location's daily growth in confirmed cases and its projected count at ``horizon``."""
    return fit_trends(read_table(spark, data_dir, "cases"), horizon)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate incidence percentiles per country, which are more robust to outliers than means."""
    return compute_incidence_quantiles(
        read_table(spark, data_dir, "cases"), read_table(spark, data_dir, "locations")
    )
