from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from martwright.operators.quality import AuditError
from martwright.plans.epidemic import mart, upkeep
from martwright.plans.epidemic.audits import DUPLICATE_ROWS, report_duplicates
from martwright.plans.epidemic.mart import CASES, LOCATIONS
from martwright.plans.resolution.candidates import merge_candidates
from martwright.plans.resolution.merging import (
    RESOLVED_CASES,
    merge_entities,
    merge_new_facts,
)
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    frame,
    stopping_at_publication,
)

EARLY_SCHEMA = "Province_State string, Country_Region string, Last_Update string, Latitude double, Confirmed bigint"
LATE_SCHEMA = (
    "Province_State string, Country_Region string, Last_Update timestamp_ntz, Lat double, Confirmed bigint, "
    "Incidence_Rate double"
)
JUNE = datetime(2020, 6, 2)


def test_place_key_includes_county_fields_only_for_us_states(spark):
    places = [
        (1, "A", "Texas", "US"),
        (1, "A", None, "US"),
        (1, "A", "Texas", " US"),
        (1, "A", "Texas", None),
    ]
    reports_df = frame(
        spark,
        "fips bigint, admin2 string, province_state string, country_region string",
        places,
    )
    keys_df = mart.union_seasons(reports_df).select("place_key")
    assert_rows_equal(
        keys_df, [("1|A|Texas|US",), ("|||US",), ("||Texas| US",), (None,)]
    )


def test_build_mart_handles_schema_drift_and_quarantines_invalid_reports(
    spark, warehouse
):
    early_rows = [
        ("Austin, TX, extra", "US", "6/2/20 0:00", 30.0, 5),
        ("Austin, TX, extra", "US", "2020-06-02 02:00:00+02", None, None),
        ("Hubei", "China", "n.a.", 1.0, 5),
        ("Nowhere", None, "6/2/20 0:00", 1.0, 5),
    ]
    late_rows = [("Austin, TX, extra", "US", JUNE, 30.5, 6, 0.25)] * 2
    counts = warehouse.apply(
        mart.build_mart,
        frame(spark, EARLY_SCHEMA, early_rows),
        frame(spark, LATE_SCHEMA, late_rows),
    )

    assert counts == {"locations": 2, "cases": 1, "duplicates": 3, "quarantined": 2}
    assert_rows_equal(
        warehouse.read(LOCATIONS).select("city", "state", "latitude"),
        [("Austin", " TX", 30.5), (None, "Hubei", 1.0)],
    )
    facts_df = warehouse.read(CASES).join(
        warehouse.read(LOCATIONS), F.expr("id = location_id")
    )
    assert_rows_equal(
        facts_df.select("city", "last_update", "confirmed", "incident_rate"),
        [("Austin", JUNE, 6, 0.25)],
    )
    assert_rows_equal(
        warehouse.read(mart.REJECTED_REPORTS).select("reason"),
        [("no_time",), ("no_country",)],
    )


def test_surrogate_key_collision_fails_before_publication(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(mart, "surrogate_key", lambda key: F.length(key).cast("bigint"))
    reports_df = frame(
        spark,
        EARLY_SCHEMA,
        [(None, country, "6/2/20 0:00", None, 1) for country in ("Chad", "Peru")],
    )
    with pytest.raises(AuditError, match="locations_primary_key"):
        warehouse.apply(mart.build_mart, reports_df)
    assert not warehouse.tables()


def test_merge_reports_is_atomic_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    def make_reports(*rows):
        return frame(
            spark,
            EARLY_SCHEMA,
            [(None, country, f"{day}/20 0:00", *rest) for country, day, *rest in rows],
        )

    def read_facts(table):
        return warehouse.read(table).select(
            "place_key", F.month("last_update"), "confirmed"
        )

    initial_df = make_reports(
        ("Chad", "1/31", 1.0, 1), ("Chad", "6/1", 1.0, 5), ("Peru", "6/1", 1.0, 5)
    )
    warehouse.apply(mart.build_mart, initial_df)
    january_partitions = [
        folder
        for folder in warehouse.tables()[CASES].folders
        if folder.endswith("2020-01-01")
    ]
    batch_df = make_reports(
        ("Chad", "6/1", 2.0, 6), ("Peru", "6/1", None, 4), ("Mali", "7/1", 3.0, 9)
    )

    with stopping_at_publication(), pytest.raises(SimulatedCrash):
        warehouse.apply(mart.merge_reports, batch_df)
    assert_rows_equal(
        read_facts(CASES), [("|||Chad", 1, 1), ("|||Chad", 6, 5), ("|||Peru", 6, 5)]
    )

    assert warehouse.apply(mart.merge_reports, batch_df) == {
        "inserted": 1,
        "updated": 1,
        "quarantined": 0,
    }
    assert_rows_equal(
        read_facts(mart.CASE_CHANGES), [("|||Chad", 6, 6), ("|||Mali", 7, 9)]
    )
    assert warehouse.apply(mart.merge_reports, batch_df) == {
        "inserted": 0,
        "updated": 0,
        "quarantined": 0,
    }
    assert_rows_equal(
        read_facts(CASES),
        [("|||Chad", 1, 1), ("|||Chad", 6, 6), ("|||Peru", 6, 5), ("|||Mali", 7, 9)],
    )
    assert_rows_equal(
        warehouse.read(LOCATIONS).select("country", "latitude"),
        [("Chad", 2.0), ("Peru", 1.0), ("Mali", 3.0)],
    )
    assert (
        january_partitions
        and january_partitions[0] in warehouse.tables()[CASES].folders
    )


def test_repair_jobs_report_row_counts_and_are_idempotent(spark, warehouse):
    rows = [(1, -1), (1, 0), (2, None), (2, None), (None, 3), (None, 4)]
    cases_df = frame(
        spark,
        "cases",
        [
            dict(location_id=id_, last_update=JUNE, active=active)
            for id_, active in rows
        ],
    )
    warehouse.store(
        {
            CASES: cases_df,
            LOCATIONS: frame(spark, "locations", [dict(id=1, country="Chad")]),
        }
    )

    assert [
        warehouse.apply(upkeep.delete_impossible_facts)["deleted"] for _ in range(2)
    ] == [1, 0]
    assert [warehouse.apply(upkeep.dedupe_facts)["kept"] for _ in range(2)] == [3, 3]
    assert [
        warehouse.apply(upkeep.add_placeholder_locations, cases_df)["inserted"]
        for _ in range(2)
    ] == [1, 0]
    assert_rows_equal(
        warehouse.read(CASES).select("location_id", "active"),
        [(1, 0), (2, None), (None, 4)],
    )
    assert_rows_equal(
        warehouse.read(LOCATIONS).select("id", "country", "state"),
        [(1, "Chad", None), (2, "Unknown", None)],
    )


def test_report_duplicates_writes_rows_with_duplicate_keys(spark, warehouse):
    cases_df = frame(
        spark,
        "cases",
        [dict(location_id=id_, last_update=JUNE) for id_ in (1, 2, 2, None, None)],
    )
    warehouse.apply(report_duplicates, cases_df)
    assert_rows_equal(
        warehouse.read(DUPLICATE_ROWS), cases_df.where("location_id IS DISTINCT FROM 1")
    )


@pytest.mark.parametrize(
    "resolve", [merge_candidates, partial(merge_entities, facts_into=CASES)]
)
def test_build_placeholders_entity_resolution_and_merge_end_to_end(
    spark, warehouse, resolve, at_any_size
):
    def make_reports(*rows):
        schema = "Country_Region string, Last_Update string, Latitude double, Longitude double, Confirmed bigint"
        df = frame(
            spark,
            schema,
            [
                (name, f"6/{day}/20 0:00", coord, coord, count)
                for name, day, coord, count in rows
            ],
        )
        return df.withColumn("Combined_Key", F.col("Country_Region"))

    warehouse.apply(
        mart.build_mart,
        make_reports(("Burma", 1, 1.0, 5), ("Myanmar", 1, 1.0, 4), ("Peru", 1, 2.0, 1)),
    )
    orphans_df = frame(spark, "cases", [dict(location_id=id_) for id_ in (1, 2, 3)])
    warehouse.apply(upkeep.add_placeholder_locations, orphans_df)
    warehouse.apply(resolve)
    resolved_ids = {id_ for [id_] in warehouse.read(LOCATIONS).select("id").collect()}

    batch_df = make_reports(
        ("Burma", 1, 1.0, 6), ("Burma", 2, 1.0, 7), ("Republic of Myanmar", 3, 1.0, 8)
    )
    assert warehouse.apply(mart.merge_reports, batch_df) == {
        "inserted": 2,
        "updated": 1,
        "quarantined": 0,
    }
    merged_ids = [id_ for [id_] in warehouse.read(LOCATIONS).select("id").collect()]
    assert {1, 2, 3} < resolved_ids < set(merged_ids) and len(merged_ids) == len(
        resolved_ids
    ) + 1

    # The first surviving record is now merged into another, so the oldest name must resolve through both merges.
    warehouse.apply(resolve)
    warehouse.apply(mart.merge_reports, make_reports(("Burma", 4, 1.0, 9)))
    facts_df = warehouse.read(CASES).join(
        warehouse.read(LOCATIONS), F.expr("id = location_id"), "left"
    )
    expected = [("Republic of Myanmar", day, day + 5) for day in (1, 2, 3, 4)] + [
        ("Peru", 1, 1)
    ]
    assert_rows_equal(
        facts_df.select("country", F.day("last_update"), "confirmed"), expected
    )


def test_merge_new_facts_remaps_ids_using_stored_crosswalk(spark, warehouse):
    def make_facts(*rows):
        records = [
            dict(location_id=id_, last_update=datetime(2020, month, 1), confirmed=n)
            for id_, month, n in rows
        ]
        return frame(spark, "cases", records)

    locations_df = frame(
        spark,
        "locations",
        [dict(id=id_, latitude=1.0, longitude=1.0) for id_ in (1, 2)],
    )
    warehouse.apply(
        mart.store_mart,
        locations_df,
        make_facts((2, 1, 1), (1, 6, 5), (None, 6, 5), (1, 7, 9)),
    )
    warehouse.apply(merge_entities)
    january_partition = min(warehouse.tables()[RESOLVED_CASES].folders)
    batch_df = make_facts((2, 6, 6), (2, 6, 6), (None, 6, 7), (2, 7, 8), (99, 8, 1))

    with stopping_at_publication(), pytest.raises(SimulatedCrash):
        warehouse.apply(merge_new_facts, batch_df)
    counts = [warehouse.apply(merge_new_facts, batch_df) for _ in range(2)]
    assert counts[0] == {
        "inserted": 1,
        "updated": 2,
        "orphans_before": 1,
        "orphans_after": 2,
    }
    assert counts[1] == {
        "inserted": 0,
        "updated": 0,
        "orphans_before": 2,
        "orphans_after": 2,
    }
    expected_df = make_facts((1, 1, 1), (1, 6, 6), (None, 6, 7), (1, 7, 9), (99, 8, 1))
    assert_rows_equal(warehouse.read(RESOLVED_CASES).drop("month"), expected_df)
    assert january_partition in warehouse.tables()[RESOLVED_CASES].folders
