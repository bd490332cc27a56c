"""Great-circle distances and k-nearest-neighbor search.

Locations are mapped to points on the unit sphere and indexed by a hierarchical 3D grid whose cell width halves at each
level. The poles and the antimeridian therefore need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.ranking import top_k_per_group
from martwright.operators.shaping import stack
from martwright.session import materialize

EARTH_RADIUS_KM = 6371.0
AXES = ["x", "y", "z"]
CELL_COLUMNS = ["level", *[f"cell_{axis}" for axis in AXES]]
# Cells at level n are 2^-n wide, which is about 0.1 mm at the finest level.
LEVELS, LEVELS_PER_PASS = 36, 12
# Distances in km that are equal to this many decimals are ties. The margin pads the search radius to include them.
TIE_DECIMALS, TIE_MARGIN = 6, 1e-9


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two structs of ``latitude`` and ``longitude``."""

    def haversine(degrees: Column) -> Column:
        return F.sin(F.radians(degrees) / 2) ** 2

    cos_lat_product = F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude))
    hav_angle = haversine(a.latitude - b.latitude) + cos_lat_product * haversine(
        a.longitude - b.longitude
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def to_unit_vector(point: Column) -> list[Column]:
    """Convert a struct of ``latitude`` and ``longitude`` to x, y and z on the unit sphere."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    return [
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    ]


def nearest_neighbors(locations: DataFrame, k: int) -> DataFrame:
    """Return each location's ``k`` nearest neighbors as ``id``, ``rank_no``, ``neighbor_id`` and ``distance_km``.

    ``locations`` has a unique ``id``, ``latitude`` and ``longitude``. The result is exact, and ties go to the lower id.
    Each location probes only the surrounding grid cells, at a level suited to the local density, so the number of
    candidate pairs grows linearly with the input however skewed its spatial distribution is.
    """
    point = F.struct("latitude", "longitude")
    points = locations.select("id", point.alias("point")).withColumns(
        dict(zip(AXES, to_unit_vector(F.col("point"))))
    )
    level = F.floor(-F.log2(2 * F.col("radius"))).cast("int")
    query_points = materialize(
        _add_search_radius(points, k).withColumn("level", level), "search-radii"
    )
    levels = query_points.select(F.collect_set("level")).first()[0]

    probes = query_points
    for axis in AXES:
        cell_range = [_cell(F.col(axis) + sign * F.col("radius")) for sign in (-1, 1)]
        probes = probes.withColumn(f"cell_{axis}", F.explode(F.sequence(*cell_range)))
    candidates = _assign_grid_cells(query_points, levels).select(
        *CELL_COLUMNS, F.struct("id", "point", *AXES).alias("other")
    )
    is_within_radius = (
        _squared_norm([F.col(axis) - F.col(f"other.{axis}") for axis in AXES])
        <= F.col("radius") ** 2
    )
    pairs = probes.join(candidates, CELL_COLUMNS).where(
        is_within_radius & (F.col("id") != F.col("other.id"))
    )
    distance = distance_km(F.col("point"), F.col("other.point")).alias("distance_km")
    pair_distances = pairs.select(
        "id", F.col("other.id").alias("neighbor_id"), distance
    )
    neighbors = top_k_per_group(
        pair_distances, ["id"], [F.round("distance_km", TIE_DECIMALS), "neighbor_id"], k
    )
    return neighbors.select("id", "rank_no", "neighbor_id", "distance_km")


def _add_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a ``radius`` guaranteed to contain ``k`` other points, by covering the smallest cell that has that many."""
    points = pending_points = materialize(points, "points")
    bounds = []
    for base_level in range(0, LEVELS, LEVELS_PER_PASS):
        cell_points = _assign_grid_cells(
            pending_points,
            list(range(base_level + 1, base_level + LEVELS_PER_PASS + 1)),
        )
        bbox = [
            agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
            for axis in AXES
            for agg_fn in (F.min, F.max)
        ]
        dense_cells = (
            cell_points.groupBy(CELL_COLUMNS)
            .agg(F.count("*").alias("points"), *bbox)
            .where(F.col("points") > k)
        )
        max_offsets = [
            F.greatest(
                F.col(axis) - F.col(f"min_{axis}"), F.col(f"max_{axis}") - F.col(axis)
            )
            for axis in AXES
        ]
        bound = cell_points.join(dense_cells, CELL_COLUMNS).groupBy("id", *AXES)
        bound = bound.agg(
            F.sqrt(F.min(_squared_norm(max_offsets))).alias("radius"),
            F.max("level").alias("level"),
        )
        bounds.append(materialize(bound, "cell-bounds"))
        pending_points = bounds[-1].where(
            F.col("level") == base_level + LEVELS_PER_PASS
        )
        if pending_points.isEmpty():
            break
    min_radii = stack(bounds).groupBy("id").agg(F.min("radius").alias("radius"))
    return points.join(min_radii, "id", "left").withColumn(
        "radius", F.coalesce("radius", F.lit(2.0)) + TIE_MARGIN
    )


def _assign_grid_cells(points: DataFrame, levels: list[int]) -> DataFrame:
    exploded_df = points.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    )
    return exploded_df.withColumns(
        {f"cell_{axis}": _cell(F.col(axis)) for axis in AXES}
    )


def _cell(coordinate: Column) -> Column:
    return F.floor(coordinate * F.pow(F.lit(2.0), "level"))


def _squared_norm(components: list[Column]) -> Column:
    return sum(component * component for component in components)
