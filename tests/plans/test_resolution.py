from datetime import datetime

import pytest

from martwright.plans.epidemic.mart import CASES, LOCATIONS
from martwright.plans.resolution import candidates, merging, states, survivors
from martwright.plans.resolution.clusters import (
    cluster_linked_locations,
    cluster_locations,
)
from tests import brute_force
from tests.support import assert_rows_equal, frame, run_duckdb_sql

NOON = datetime(2020, 6, 2, 12)
FIELDS = ("id", "fips", "state", "combined_key", "latitude", "longitude")
# Maps each location row to the ID of its expected survivor record.
EXPECTED_SURVIVOR_IDS = {
    (1, 10, "TX", "a", 30.5, -97.5): 2,
    (2, 20, " tx", "b", 30.5, -97.5): 2,
    (3, None, "Texas", "longest key", 30.5, -97.5): 2,
    (4, None, "N", "ab   ", 10.0, 20.0): 5,
    (5, None, "N", "abcd", 10.0, 20.0): 5,
    (6, 99, "Longer", None, 11.0, 21.0): 7,
    (7, None, "ZZ", None, 11.0, 21.0): 7,
    (8, None, "US", None, 0.0, 0.0): 8,
    (9, None, " D.C.", None, 0.0, 0.0): 9,
    (10, None, None, None, None, 5.0): 10,
    (11, None, "A", None, -0.0, 5.0): 12,
    (12, None, "ABC", None, 0.0, 5.0): 12,
    (13, None, None, " ", 40.0, 50.0): -14,
    (-14, 0, None, "key", 40.0, 50.0): -14,
    (15, None, None, None, 40.0, 20.0): 15,
}


@pytest.fixture
def locations(spark):
    return frame(
        spark,
        "locations",
        [dict(zip(FIELDS, row), country="US") for row in EXPECTED_SURVIVOR_IDS],
    )


@pytest.fixture
def stored_mart(spark, warehouse, locations):
    case_counts = [
        (1, 9, None),
        (2, 5, 5),
        (11, 1, 1),
        (99, 1, 1),
        (None, 1, 1),
        (None, 2, 0),
    ]
    case_rows = [
        dict(location_id=id_, last_update=NOON, confirmed=confirmed, deaths=deaths)
        for id_, confirmed, deaths in case_counts
    ]
    warehouse.store({LOCATIONS: locations, CASES: frame(spark, "cases", case_rows)})
    return warehouse


def test_selects_most_complete_location_as_survivor(at_any_size, locations):
    survivors_df = survivors.choose_survivors(locations)
    assert_rows_equal(
        survivors_df.select("id"),
        {(survivor_id,) for survivor_id in EXPECTED_SURVIVOR_IDS.values()},
    )
    assert_rows_equal(
        survivors.build_crosswalk(locations, survivors_df).select("rid_id", "kept_id"),
        [
            (row[0], survivor_id)
            for row, survivor_id in EXPECTED_SURVIVOR_IDS.items()
            if row[0] != survivor_id
        ],
    )


def test_merge_entities_remaps_facts_to_survivors_and_is_idempotent(stored_mart):
    counts = stored_mart.apply(merging.merge_entities, facts_into=CASES)
    assert counts == {
        "kept": 9,
        "removed": 6,
        "cases": 4,
        "orphans_before": 3,
        "orphans_after": 2,
    }
    expected = [(2, 9, None), (12, 1, 1), (99, 1, 1), (None, 2, 0)]
    assert_rows_equal(
        stored_mart.read(CASES).select("location_id", "confirmed", "deaths"), expected
    )
    assert_rows_equal(
        stored_mart.read("exports.survivors").where("id = 2").select("state"),
        [(" tx",)],
    )
    assert_rows_equal(
        stored_mart.read("exports.standardized_survivors"),
        stored_mart.read(merging.RESOLVED_LOCATIONS),
    )

    stored_mart.store({LOCATIONS: stored_mart.read(merging.RESOLVED_LOCATIONS)})
    assert stored_mart.apply(merging.merge_entities)["removed"] == 0
    assert_rows_equal(stored_mart.read(merging.RESOLVED_CASES), stored_mart.read(CASES))


def test_duplicate_candidates_match_each_coordinate_independently_and_exclude_zeros(
    locations,
):
    assert_rows_equal(
        survivors.find_duplicate_candidates(locations).select("id"),
        [(n,) for n in [*range(1, 8), 13, -14, 15]],
    )


def test_merge_candidates_ranks_by_untrimmed_length_and_keeps_unknown_codes(
    stored_mart,
):
    counts = stored_mart.apply(candidates.merge_candidates)
    assert (
        counts["kept"],
        counts["removed"],
        counts["expanded"],
        counts["unknown_codes"],
    ) == (10, 5, 2, 1)
    assert_rows_equal(
        stored_mart.read(LOCATIONS).where("id BETWEEN 1 AND 9").select("id", "state"),
        [(2, "Texas"), (4, "N"), (7, "ZZ"), (8, None), (9, "District of Columbia")],
    )
    assert_rows_equal(
        stored_mart.read(states.UNKNOWN_CODES).select("id", "state"), [(7, "ZZ")]
    )
    assert_rows_equal(
        stored_mart.read(CASES).select("location_id", "confirmed"),
        [(2, 9), (11, 1), (99, 1), (None, 2)],
    )


def test_standardizes_state_names_idempotently(spark):
    cruise_ship_key = "Diamond Princess, Omaha, Nebraska, US"
    expected_by_input = {
        ("US", "\xa0tx\t", "key"): ("US", "Texas", "key"),
        (" us", "NY", None): ("US", "New York", None),
        ("US", "us", None): ("US", None, None),
        ("US", " zz ", None): ("US", "zz", None),
        ("US", None, None): ("US", None, None),
        ("US", " d.c.", None): ("US", "d.c.", None),
        (" Canada", " ON", None): (" Canada", " ON", None),
        (None, " TX", None): (None, " TX", None),
        ("Others", " D.C.", "key"): ("Others", "District of Columbia", "key"),
        ("US", " NE (From Diamond Princess)", "key"): (
            "US",
            "Nebraska",
            cruise_ship_key,
        ),
    }
    standardized_df = states.standardize_state_names(
        frame(
            spark,
            "country string, state string, combined_key string",
            expected_by_input,
        )
    )
    assert_rows_equal(standardized_df, expected_by_input.values())
    assert_rows_equal(
        states.standardize_state_names(standardized_df), expected_by_input.values()
    )


def brute_force_clusters(rows):
    coordinate_edges = [
        (id_, (lat, lon))
        for id_, _, _, lat, lon in rows
        if None not in (lat, lon) and (lat or lon)
    ]
    fips_edges = [
        (id_, fips)
        for id_, country, fips, _, _ in rows
        if country == "US" and (fips or 0) > 0
    ]
    return brute_force.components(
        [row[0] for row in rows], coordinate_edges + fips_edges
    )


def test_clusters_locations_transitively_by_coordinates_and_fips(spark):
    chained_rows = [
        (100 - n, "US", 1 + (n + 1) // 2, float(n // 2), 1.0) for n in range(40)
    ]
    isolated_rows = [
        (1, "US", 0, 0.0, 0.0),
        (2, "US", 0, 0.0, 0.0),
        (3, "us", 5, None, 1.0),
        (4, None, 5, None, 1.0),
    ]
    locations_df = frame(
        spark,
        "id bigint, country string, fips bigint, latitude double, longitude double",
        chained_rows + isolated_rows,
    )
    assert_rows_equal(
        cluster_locations(locations_df),
        [(row[0], 61, 40) for row in chained_rows] + [(n, n, 1) for n in range(1, 5)],
    )


def test_clusters_match_brute_force_on_sample_data(spark, data_dir, at_any_size):
    rows = run_duckdb_sql(
        "SELECT id, country, fips, latitude, longitude FROM locations", data_dir
    )[1]
    assert_rows_equal(
        cluster_linked_locations(spark, data_dir), brute_force_clusters(rows)
    )
