import pytest
from pyspark.sql import functions as F

from martwright.operators.changes import update_where
from martwright.operators.shaping import conform_to_schema
from martwright.plans.resolution import matching
from martwright.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, get_data_dir, frame, run_duckdb_sql


def test_matches_duplicates_with_masked_coordinates(spark):
    dataset_dir = get_data_dir("sf0.1")
    sql = """
        SELECT id, latitude, longitude, count(*) OVER (PARTITION BY latitude, longitude) AS sharers
        FROM locations WHERE latitude <> 0 OR longitude <> 0 QUALIFY sharers < 10
    """
    geocoded_rows = run_duckdb_sql(sql, dataset_dir)[1]
    coords_by_id = {
        id_: (latitude, longitude) for id_, latitude, longitude, _ in geocoded_rows
    }
    masked_ids = {id_ for id_ in coords_by_id if id_ % 10 == 0}
    masked_duplicate_ids = {
        id_ for id_, _, _, group_size in geocoded_rows if group_size > 1
    } & masked_ids
    locations_df = update_where(
        read_table(spark, dataset_dir, "locations"),
        F.col("id") % 10 == 0,
        {"latitude": F.lit(None)},
    )

    scored_df = matching.score_pairs(locations_df)
    suggested_pairs = [
        {pair.id, pair.matched_id}
        for pair in matching.suggest_merges(scored_df).collect()
    ]
    labeled_pairs = [
        pair
        for pair in suggested_pairs
        if pair & masked_ids and pair <= coords_by_id.keys()
    ]
    true_positives = [
        pair for pair in labeled_pairs if len({coords_by_id[id_] for id_ in pair}) == 1
    ]
    assert len(true_positives) >= 0.8 * len(labeled_pairs)
    assert (
        len(set().union(*true_positives) & masked_ids)
        >= 0.8 * len(masked_duplicate_ids)
        > 100
    )

    metrics = matching.evaluate_on_holdout(scored_df).first()
    assert metrics.precision >= 0.9 and metrics.recall >= 0.9


def test_suggested_pairs_are_unique_and_nearby_or_missing_coordinates(
    spark, data_dir, at_any_size
):
    pairs = matching.match_similar_locations(spark, data_dir).collect()
    assert (
        0 < len(pairs) == len({frozenset((pair.id, pair.matched_id)) for pair in pairs})
    )
    assert all(
        pair.distance_km is None or 0 < pair.distance_km <= matching.NEARBY_KM
        for pair in pairs
    )


def test_identical_names_yield_one_pair_each_and_no_suggestions_without_model(spark):
    duplicate_rows = [
        dict(id=n, admin2="Same Name", state="TX", country="US") for n in range(200)
    ]
    scored_df = matching.score_pairs(
        frame(
            spark, "locations", [*duplicate_rows, dict(id=-1), dict(id=-2, city=" - ")]
        )
    )
    assert_rows_equal(
        scored_df.select("id", "matched_id"), [(n, 0) for n in range(1, 200)]
    )
    assert_rows_equal(matching.suggest_merges(scored_df), [])


def test_ignores_coordinates_shared_by_many_states(spark):
    rows = [
        dict(id=n, state=f"State {n}", latitude=1.0 if n < 4 else 2.0, longitude=1.0)
        for n in range(6)
    ]
    attributes_df = matching.prepare_match_attributes(frame(spark, "locations", rows))
    assert_rows_equal(
        attributes_df.where("point IS NOT NULL").select("id"), [(4,), (5,)]
    )


@pytest.mark.parametrize("namesakes", [1, 1000])
def test_finds_nearby_match_despite_distant_locations_with_same_name(spark, namesakes):
    base_row = dict(
        admin2="Quillon",
        state="Texas",
        country="US",
        fips=48999,
        combined_key="Quillon, Texas, US",
    )
    duplicate_rows = [
        base_row | dict(id=id_, latitude=31.0 + id_ / 1000, longitude=-99.0)
        for id_ in (2, 3)
    ]
    distant_rows = [
        base_row | dict(id=1 - n, latitude=35.0 + n % 30, longitude=-99.0 + n // 30)
        for n in range(namesakes)
    ]
    locations_df = read_table(spark, get_data_dir("sf0.1"), "locations").union(
        frame(spark, "locations", duplicate_rows + distant_rows)
    )
    suggestions_df = matching.suggest_merges(matching.score_pairs(locations_df)).where(
        "name = 'quillon'"
    )
    assert_rows_equal(suggestions_df.select("id", "matched_id"), [(3, 2)])


def test_candidate_pair_count_is_linear_for_skewed_blocking_key(spark):
    column_exprs = {
        "latitude": 30 + F.rand(1),
        "longitude": -99 + F.rand(2),
        "admin2": F.lit("Same"),
        "country": F.lit("US"),
    }
    locations_df = conform_to_schema(
        spark.range(100_000).withColumns(column_exprs), SCHEMAS["locations"]
    )
    assert (
        matching.generate_candidate_pairs(
            matching.prepare_match_attributes(locations_df)
        ).count()
        <= 13 * 100_000
    )
