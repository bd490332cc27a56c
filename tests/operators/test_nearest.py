import math
import random

from martwright.operators.nearest import nearest_neighbors
from tests.support import assert_rows_equal, frame

PLACE_SCHEMA = "id bigint, latitude double, longitude double"


def brute_force_knn(places, k):
    def haversine_km(a, b):
        dlat = math.radians(a[1] - b[1])
        dlon = math.radians(a[2] - b[2])
        cos_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
        return (
            2
            * 6371
            * math.asin(
                math.sqrt(
                    min(
                        math.sin(dlat / 2) ** 2 + cos_product * math.sin(dlon / 2) ** 2,
                        1,
                    )
                )
            )
        )

    for a in places:
        neighbors = sorted(
            (round(haversine_km(a, b), 6), b[0], haversine_km(a, b))
            for b in places
            if b is not a
        )
        yield from (
            (a[0], rank_no, *neighbor[1:])
            for rank_no, neighbor in enumerate(neighbors[:k], 1)
        )


def test_handles_dense_clusters_isolated_points_poles_and_antimeridian(
    spark, at_any_size
):
    rng = random.Random(0)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [
        (40 + rng.random() * scale, rng.random() * scale)
        for scale in (1, 1e-3, 1e-6)
        for _ in range(100)
    ]
    points += [(89.999, longitude) for longitude in range(-180, 180, 45)]
    points += [
        (latitude, longitude)
        for latitude in (0.0, 0.1, 0.2)
        for longitude in (179.9, 180.0, -180.0, -179.9)
    ]
    places = [
        (id_, latitude, float(longitude))
        for id_, (latitude, longitude) in enumerate(points)
    ]
    assert_rows_equal(
        nearest_neighbors(frame(spark, PLACE_SCHEMA, places), 5),
        brute_force_knn(places, 5),
    )


def test_handles_fewer_than_k_places(spark):
    places = [(1, 10.0, 20.0), (2, -10.0, -160.0), (3, 10.0, 21.0)]
    for count in (0, 1, 3):
        assert_rows_equal(
            nearest_neighbors(frame(spark, PLACE_SCHEMA, places[:count]), 5),
            brute_force_knn(places[:count], 5),
        )
