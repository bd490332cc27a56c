"""Duplicate detection and survivorship rules for locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import strip
from martwright.operators.dedupe import keep_greatest
from martwright.operators.joins import lookup

COORDINATE_COLUMNS = ["latitude", "longitude"]


def has_coordinates() -> Column:
    """Return a predicate for known coordinates. Some reports use (0, 0) as a placeholder for unknown."""
    latitude, longitude = map(F.col, COORDINATE_COLUMNS)
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )


def select_best_per_point(
    locations: DataFrame, trim: bool = True, count_as: str | None = None
) -> DataFrame:
    """Return the most complete location for each coordinate pair.

    Survivorship rules, in priority order:

    1. The highest positive ``fips``, among rows with a ``combined_key``.
    2. The longest ``combined_key``, among rows without a ``fips``.
    3. The longest ``state``, among rows with neither.
    4. The lowest ``id``.
    """
    fips = F.col("fips")
    combined_key = F.col("combined_key")

    def length_or_null(column: str) -> Column:
        return F.nullif(F.length(strip(column) if trim else column), F.lit(0))

    # A rule that does not apply yields null, which sorts lowest, so earlier rules take precedence.
    ranking = [
        F.when((fips > 0) & combined_key.isNotNull(), fips),
        F.when(fips.isNull(), length_or_null("combined_key")),
        F.when(fips.isNull() & combined_key.isNull(), length_or_null("state")),
        F.bitwise_not("id"),
    ]
    return keep_greatest(locations, COORDINATE_COLUMNS, ranking, count_as)


def choose_survivors(locations: DataFrame) -> DataFrame:
    """Deduplicate locations by coordinates, keeping all locations whose coordinates are unknown."""
    return select_best_per_point(locations.where(has_coordinates())).unionByName(
        locations.where(~has_coordinates())
    )


def count_blocks(locations: DataFrame) -> DataFrame:
    """Return one row with the counts of ``locations`` and ``blocks`` (the expected number of survivors)."""
    blocking_key = F.struct(
        *COORDINATE_COLUMNS, F.when(~has_coordinates(), F.col("id"))
    )
    return locations.select(
        F.count("*").alias("locations"), F.count_distinct(blocking_key).alias("blocks")
    )


def build_crosswalk(candidates: DataFrame, survivors: DataFrame) -> DataFrame:
    """Map each duplicate candidate (``rid_id``) to its survivor (``kept_id``), including their coordinates."""
    candidate_ids = candidates.where(has_coordinates()).select(
        F.col("id").alias("rid_id"), *COORDINATE_COLUMNS
    )
    survivor_ids = survivors.where(has_coordinates()).select(
        F.col("id").alias("kept_id"), *COORDINATE_COLUMNS
    )
    return (
        lookup(candidate_ids, survivor_ids, COORDINATE_COLUMNS)
        .where("rid_id != kept_id")
        .select("rid_id", "kept_id", *COORDINATE_COLUMNS)
    )


def find_duplicate_candidates(locations: DataFrame) -> DataFrame:
    """Return locations whose latitude and longitude are both nonzero and each shared with some other id."""
    candidates = locations
    for axis in COORDINATE_COLUMNS:
        axis_values = (
            locations.where(F.col(axis) != 0)
            .groupBy(axis)
            .agg((F.min("id") != F.max("id")).alias("shared"))
        )
        candidates = lookup(
            candidates,
            axis_values.where("shared").select(axis),
            axis,
            "semi",
            skewed_like=locations,
        )
    return candidates
