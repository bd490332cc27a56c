from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.plans.census.profiles import ALL_PROFILES
from martwright.plans.epidemic.mart import CASES, LOCATIONS
from martwright.plans.reports import apportioning, factors, views
from martwright.plans.resolution.merging import (
    RESOLVED_CASES,
    RESOLVED_LOCATIONS,
    resolve_mart,
)
from tests.support import assert_rows_equal, frame, count_scanned_rows

PROFILE_SCHEMA = "area string, profile string, subcategory string, label string, estimate decimal(38,9), percent decimal(38,9)"
FACT_SCHEMA = (
    "location_id bigint, last_update timestamp_ntz, deaths bigint, incident_rate double"
)


@pytest.fixture
def tables(spark):
    profile_rows = [
        ("US", "social", "ancestry", "Dutch", None, Decimal(25)),
        ("US", "social", "ancestry", "Unknown", None, None),
        ("District", "social", "ancestry", "Dutch", None, Decimal(99)),
        (
            "US",
            "housing",
            "gross rent as a percentage of household income",
            "Half",
            None,
            Decimal(50),
        ),
        ("US", "demographics", None, "Total population", Decimal(1_000_000), None),
        ("US", "demographics", None, "Total population", Decimal(10), None),
    ]
    fact_rows = [
        (1, datetime(2020, 12, 31), 3, None),
        (1, datetime(2020, 12, 31, 23, 59, 59, 999_999), 5, None),
        (1, datetime(2021, 1, 1), 1000, None),
        (2, datetime(2020, 12, 31), 1000, None),
        (1, datetime(2021, 4, 14, 4), None, 100.0),
        (None, datetime(2021, 4, 14, 4), None, 300.0),
        (2, datetime(2021, 4, 14, 9), None, 9000.0),
    ]
    return {
        "profiles": frame(spark, PROFILE_SCHEMA, profile_rows).withColumn(
            "subcategory2", F.lit(None).cast("string")
        ),
        "cases": frame(spark, FACT_SCHEMA, fact_rows).withColumn("confirmed", F.lit(1)),
        "locations": frame(
            spark, "locations", [dict(id=1, country="US"), dict(id=2, country="Chad")]
        ),
    }


def test_total_sums_us_facts_over_full_days(tables):
    assert_rows_equal(
        apportioning.DEATHS_BY_ANCESTRY.run(tables),
        [("Dutch", 25, 200.0), ("Unknown", None, None)],
    )


def test_mean_includes_all_locations_at_latest_us_snapshot(tables):
    assert_rows_equal(
        apportioning.AFFECTED_BY_RENT_BURDEN.run(tables), [("Half", 50, 1000.0)]
    )


def test_custom_report_can_filter_mean_by_location(tables):
    snapshot_time_sql = factors.last_report_time_sql(
        factors.date_filter_sql("2021-04-14")
    )
    report = apportioning.Report(
        "rate",
        "housing",
        "true",
        factors.mean_product_sql(snapshot_time_sql, "incident_rate", places="id = 1"),
    )
    assert_rows_equal(report.run(tables), [("Half", 50, 50.0)])


def test_empty_fact_table_returns_percentages_with_null_values(tables):
    tables_without_facts = tables | {"cases": tables["cases"].limit(0)}
    assert_rows_equal(
        apportioning.AFFECTED_BY_RENT_BURDEN.run(tables_without_facts),
        [("Half", 50, None)],
    )


def test_totals_beyond_bigint_range_do_not_overflow(tables):
    overflow_tables = tables | {
        "cases": tables["cases"].withColumn("deaths", F.lit(2**62))
    }
    assert_rows_equal(
        apportioning.DEATHS_BY_ANCESTRY.run(overflow_tables).dropna(),
        [("Dutch", 25, 25.0 * 2**63)],
    )


def test_views_reflect_new_data_after_mart_overwrite(spark, warehouse, tables):
    cases_df = tables["cases"]
    locations_df = tables["locations"]
    warehouse.store(
        {
            CASES: cases_df,
            RESOLVED_CASES: cases_df,
            LOCATIONS: locations_df,
            RESOLVED_LOCATIONS: locations_df,
        }
    )
    warehouse.store({ALL_PROFILES: tables["profiles"]})
    for _ in range(2):
        views.publish_views(warehouse)
    assert {view.name for view in spark.catalog.listTables("test_reports")} >= set(
        views.VIEWS
    )
    assert_rows_equal(
        spark.table("test_reports.deaths_by_ancestry").dropna(), [("Dutch", 25, 200.0)]
    )

    warehouse.store({CASES: cases_df.withColumn("deaths", F.col("deaths") * 10)})
    assert_rows_equal(
        views.read_views(warehouse).dropna(),
        [
            ("deaths_by_ancestry", "Dutch", 2000.0),
            ("affected_by_rent_burden", "Half", 1000.0),
        ],
    )


def make_profile_row(profile, subcategory, label, percent, **extra_fields):
    percent = percent and Decimal(percent)
    return dict(
        area="US",
        profile=profile,
        subcategory=subcategory,
        label=label,
        percent=percent,
        **extra_fields,
    )


# Locations 1 and 2 are duplicates with different state spellings. Entity resolution merges them into 1 (Texas).
SAMPLE_LOCATIONS = [
    dict(
        id=1,
        fips=9,
        combined_key="Bell",
        state="TX",
        country="US",
        latitude=1.0,
        longitude=1.0,
    ),
    dict(id=2, state="Texas", country="US", latitude=1.0, longitude=1.0),
    dict(id=3, state="Ohio", country="US"),
    dict(id=4, country="Chad"),
]
# location_id, last_update, confirmed, deaths, recovered, active, incident_rate, case_fatality_ratio
SAMPLE_FACTS = [
    (1, datetime(2020, 12, 31), 1, 2, None, None, None, None),
    (1, datetime(2021, 1, 10), 100, 10, None, 30, None, None),
    (2, datetime(2021, 1, 10), 120, 8, None, 50, 70.0, None),
    (4, datetime(2021, 1, 10), 9000, 900, None, 900, None, None),
    (1, datetime(2021, 4, 14, 4), 200, 20, None, None, 100.0, 2.0),
    (3, datetime(2021, 4, 14, 4), 80, 2, None, None, 300.0, 4.0),
    (3, datetime(2021, 4, 15), 9000, 900, None, None, 900.0, 9.0),
]
SAMPLE_PROFILE_ROWS = [
    make_profile_row(
        "demographics", None, "Total population", None, estimate=Decimal(1_000_000)
    ),
    make_profile_row("demographics", "one race", "White", 60),
    make_profile_row("demographics", "two or more races", "Two", 5),
    make_profile_row("demographics", "one race", "Detail", 1, subcategory2="Asian"),
    make_profile_row("demographics", "Hispanic or Latino", "Cuban", 10),
    make_profile_row("demographics", "age", "Young", 25),
    make_profile_row("demographics", "age", "Median", None),
    make_profile_row("demographics", "age", "Male", 50, subcategory2="18 and over"),
    make_profile_row(
        "economics", None, "Workers 16 years and over", None, estimate=Decimal(3)
    ),
    make_profile_row("economics", "income", "Low", 20, category="employment"),
    make_profile_row(
        "housing", "gross rent as a percentage of household income", "Half", 50
    ),
    make_profile_row("housing", "gross rent", "Cheap", 10),
    make_profile_row("social", "ancestry", "Dutch", 25),
    make_profile_row("social", "School Enrollment", "College", 50),
]


@pytest.fixture
def hand_made(spark):
    return {
        "profiles": frame(
            spark,
            f"{PROFILE_SCHEMA}, category string, subcategory2 string",
            SAMPLE_PROFILE_ROWS,
        ),
        "cases": frame(spark, "cases", SAMPLE_FACTS),
        "locations": frame(spark, "locations", SAMPLE_LOCATIONS),
    }


# The latest US snapshot on 14 April has a mean incidence rate of 200 (2,000 people) and a mean fatality ratio of 3%.
@pytest.mark.parametrize(
    ("report", "unresolved", "resolved"),
    [
        (apportioning.AFFECTED_BY_RENT_BURDEN, {"Half": 0.5 * 2000}, None),
        (apportioning.DEATHS_BY_RACE, {"White": 0.6 * 60, "Two": 0.05 * 60}, None),
        (apportioning.ACTIVE_BY_ETHNICITY, {"Cuban": 0.1 * (30 + 50)}, None),
        (
            apportioning.CONFIRMED_BY_INCOME,
            {"Low": 0.2 * (100 + 120 + 200 + 80) * 3},
            None,
        ),
        (apportioning.DEATHS_BY_ANCESTRY, {"Dutch": 25.0 * 2}, None),
        (
            apportioning.STATE_AFFECTED_BY_RENT,
            {"Cheap": 0.1 * 700 * 0.0874},
            {"Cheap": 0.1 * 2000 * 0.0874},
        ),
        (
            apportioning.CONFIRMED_BY_EDUCATION,
            {"College": 0.5 * (100 + 120)},
            {"College": 0.5 * 120},
        ),
        (
            apportioning.DEATHS_BY_AGE,
            {"Young": 0.25 * (10 + 8 + 20 + 2)},
            {"Young": 0.25 * (8 + 20 + 2)},
        ),
    ],
)
def test_report_matches_hand_calculated_values(hand_made, report, unresolved, resolved):
    assert_rows_equal(report.run(hand_made).drop("percent"), unresolved.items())
    assert report.resolved == bool(resolved)
    if resolved:
        locations_df, cases_df = resolve_mart(
            hand_made["locations"], hand_made["cases"]
        )
        assert_rows_equal(
            report.run(hand_made | {"locations": locations_df, "cases": cases_df}).drop(
                "percent"
            ),
            resolved.items(),
        )


def test_views_scan_only_required_months(spark, warehouse, hand_made):
    cases_df = hand_made["cases"]
    locations_df = hand_made["locations"]
    mart_tables = {
        CASES: cases_df,
        RESOLVED_CASES: cases_df,
        LOCATIONS: locations_df,
        RESOLVED_LOCATIONS: locations_df,
    }
    warehouse.apply(
        views.store_report_tables, mart_tables | {ALL_PROFILES: hand_made["profiles"]}
    )
    views.publish_views(warehouse)
    # December has one fact row. April has three, scanned twice: once to find the snapshot and once to compute its mean.
    for view_name, expected_scanned_rows in (
        ("deaths_by_ancestry", 1),
        ("affected_by_rent_burden", 2 * 3),
    ):
        view_df = spark.table(f"test_reports.{view_name}")
        assert (
            view_df.collect()
            and count_scanned_rows(view_df, "mart/cases") == expected_scanned_rows
        )
