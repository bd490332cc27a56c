from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from martwright.plans.epidemic import trends
from martwright.plans.epidemic.audits import approx_key_audit, estimate_key_cardinality
from martwright.plans.epidemic.inspection import preview_seasons
from tests.support import assert_rows_equal, get_data_dir, frame, run_duckdb_sql

SERIES_SCHEMA = "location_id bigint, last_update timestamp_ntz, confirmed bigint"


def test_monthly_new_cases_handle_intraday_updates_and_gaps(spark):
    counts_by_time = {
        (1, 31, 8): 10,
        (1, 31, 9): 7,
        (1, 31, 10): 12,
        (2, 5, 0): None,
        (4, 1, 8): 11,
        (4, 1, 9): 20,
    }
    fact_rows = [
        (1, datetime(2020, *time_parts), confirmed)
        for time_parts, confirmed in counts_by_time.items()
    ]
    fact_rows += [
        (1, datetime(2020, 4, 1, 9), 3),
        (2, datetime(2020, 1, 5), 4),
        (9, datetime(2020, 1, 5), 100),
    ]
    locations_df = frame(spark, "id bigint, country string", [(1, "Chad"), (2, None)])
    assert_rows_equal(
        trends.compute_monthly_new_cases(
            frame(spark, SERIES_SCHEMA, fact_rows), locations_df
        ),
        [
            ("Chad", date(2020, 1, 1), 12, 1),
            ("Chad", date(2020, 4, 1), 8, 1),
            (None, date(2020, 1, 1), 4, 0),
        ],
    )


def test_monthly_new_cases_combine_time_buckets_of_high_volume_day(spark):
    counts = [n * 37 % 101 for n in range(3000)]
    fact_rows = [
        (1, datetime(2020, 5, 1) + timedelta(seconds=25 * n), count)
        for n, count in enumerate(counts)
    ]
    num_decreases = sum(
        current < previous for previous, current in zip(counts, counts[1:])
    )
    monthly_df = trends.compute_monthly_new_cases(
        frame(spark, SERIES_SCHEMA, fact_rows), frame(spark, "locations", [dict(id=1)])
    )
    assert_rows_equal(monthly_df, [(None, date(2020, 5, 1), counts[-1], num_decreases)])


def test_negative_initial_count_is_treated_as_correction(spark):
    facts_df = frame(spark, SERIES_SCHEMA, [(1, datetime(2020, 1, 5), -4)])
    locations_df = frame(spark, "locations", [dict(id=1)])
    assert_rows_equal(
        trends.compute_monthly_new_cases(facts_df, locations_df),
        [(None, date(2020, 1, 1), -4, 1)],
    )


def test_trends_require_three_timestamps_and_have_zero_slope_for_constant_counts(spark):
    days = [datetime(2021, 4, day) for day in (1, 2, 4)]
    fact_rows = [(1, day, 10 + 2 * day.day) for day in days] + [
        (1, days[0], 0),
        (1, datetime(2021, 4, 9), None),
    ]
    fact_rows += (
        [(2, day, 7) for day in days]
        + [(3, day, 1) for day in days[:2] * 2]
        + [(None, day, 1) for day in days]
    )
    trend_rows = trends.fit_trends(
        frame(spark, SERIES_SCHEMA, fact_rows), horizon=datetime(2021, 4, 10, 12)
    ).collect()
    assert_rows_equal(trend_rows, [(1, 3, 2.0, 31.0), (2, 3, 0.0, 7.0)])
    assert min(abs(row.daily_growth) for row in trend_rows) == 0


def test_approx_distinct_key_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT date_trunc('month', last_update)::DATE, count(*), count(DISTINCT location_id),
               count(DISTINCT (location_id, last_update))
        FROM cases GROUP BY 1 ORDER BY 1
    """
    for dataset_dir in (data_dir, get_data_dir("sf0.1")):
        estimates = sorted(approx_key_audit(spark, dataset_dir).collect())
        for estimate, exact in zip(
            estimates, run_duckdb_sql(sql, dataset_dir)[1], strict=True
        ):
            assert estimate[:2] == exact[:2]
            assert all(
                abs(actual - expected) <= max(2, 0.05 * expected)
                for actual, expected in zip(estimate[2:], exact[2:])
            )


def test_cardinality_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    timestamp_col = F.lit("2020-06-02").cast("timestamp_ntz")
    cases_df = spark.range(100_000).select(
        F.nullif("id", F.lit(0)).alias("location_id"),
        timestamp_col.alias("last_update"),
    )
    baseline = estimate_key_cardinality(cases_df.coalesce(1)).first()
    duplicated = estimate_key_cardinality(
        cases_df.union(cases_df).repartition(5)
    ).first()
    assert (baseline.row_count, duplicated.row_count) == (100_000, 200_000)
    assert baseline[2:] == duplicated[2:] == pytest.approx((99_999, 100_000), rel=0.05)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir, at_any_size
):
    sql = """
        SELECT country, list(incident_rate ORDER BY incident_rate)
        FROM cases JOIN locations ON id = location_id WHERE incident_rate IS NOT NULL GROUP BY 1
    """
    for dataset_dir in (data_dir, get_data_dir("sf0.1")):
        rates_by_country = dict(run_duckdb_sql(sql, dataset_dir)[1])
        estimates = trends.approx_rate_quantiles(spark, dataset_dir).collect()
        assert {row.country: row.value_count for row in estimates} == {
            country: len(rates_by_country[country]) for country in rates_by_country
        }
        for row in estimates:
            rates = rates_by_country[row.country]
            for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
                assert value in rates
                assert bisect_left(rates, value) <= (quantile + 0.01) * len(rates) + 1
                assert bisect_right(rates, value) >= (quantile - 0.01) * len(rates) - 1


def test_preview_samples_five_source_rows_per_season(spark, data_dir):
    preview_rows = preview_seasons(spark, data_dir).collect()
    columns = [name for name in preview_rows[0].asDict() if name != "sample_no"]
    source_rows = run_duckdb_sql(
        f"SELECT {', '.join(columns)} FROM daily_reports", data_dir
    )[1]
    assert Counter(
        tuple(row[name] for name in columns) for row in preview_rows
    ) <= Counter(source_rows)
    seasons = {row[0] for row in source_rows}
    assert_rows_equal(
        [row[:2] for row in preview_rows],
        [(season, sample_no) for season in seasons for sample_no in range(1, 6)],
    )
