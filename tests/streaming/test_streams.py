"""Streaming tests. Restart tests feed a stream two batches and crash it just before and just after the second commit."""

from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martwright import Warehouse
from martwright.plans.appstore.changes import REJECTED_REVIEWS
from martwright.streaming import daily_files, ratings, snapshots, totals
from martwright.streaming.arrivals import read_file_stream
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    frame,
    stopping_at_publication,
)


def run_with_restarts(start_query, write_batch, first_batch, second_batch):
    write_batch(first_batch)
    start_query().awaitTermination()
    write_batch(second_batch)
    for crash_context in (
        stopping_at_publication(),
        mock.patch.object(Warehouse, "_bind", side_effect=SimulatedCrash),
    ):
        with crash_context, pytest.raises(StreamingQueryException):
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def run_table_stream(spark, tmp_path):
    def run(table, start_stream, first_batch, second_batch):
        def write_batch(rows):
            frame(spark, table, rows).coalesce(1).write.parquet(
                str(tmp_path / "landing"), mode="append"
            )

        run_with_restarts(
            lambda: start_stream(
                read_file_stream(spark, str(tmp_path / "landing"), table)
            ),
            write_batch,
            first_batch,
            second_batch,
        )

    return run


def make_fact_row(location_id, day, hour, confirmed, deaths=None):
    return dict(
        location_id=location_id,
        last_update=datetime(2020, 6, day, hour),
        confirmed=confirmed,
        deaths=deaths,
    )


def test_late_facts_do_not_overwrite_newer_snapshots(warehouse, run_table_stream):
    first_batch = [
        make_fact_row(1, 5, 0, 10),
        make_fact_row(2, 5, 0, 10, 3),
        make_fact_row(None, 5, 0, 1),
    ]
    second_batch = [
        make_fact_row(1, 1, 0, 99),
        make_fact_row(2, 5, 0, 11),
        make_fact_row(3, 1, 0, None),
        make_fact_row(None, 5, 0, 1),
    ]
    run_table_stream(
        "cases",
        lambda facts_df: snapshots.start_snapshots_stream(facts_df, warehouse),
        first_batch,
        second_batch,
    )
    latest_df = warehouse.read(snapshots.LATEST_SNAPSHOTS).select(
        "location_id", "confirmed", "deaths"
    )
    assert_rows_equal(latest_df, [(1, 10, None), (2, 11, None), (3, None, None)])
    assert warehouse.read(snapshots.UNLOCATED_FACTS).count() == 2


def test_late_facts_update_daily_totals(spark, warehouse, run_table_stream):
    locations_df = frame(
        spark, "id bigint, country string", [(1, "Chad"), (2, "Chad"), (3, None)]
    )
    first_batch = [
        make_fact_row(1, 1, 8, 10, 4),
        make_fact_row(2, 1, 8, 5),
        make_fact_row(1, 30, 8, 50, 5),
        make_fact_row(9, 1, 8, 1),
        make_fact_row(None, 1, 8, 1),
    ]
    second_batch = [
        make_fact_row(1, 1, 9, 7),
        make_fact_row(2, 1, 7, 99, 99),
        make_fact_row(1, 30, 8, 50, 5),
        make_fact_row(3, 1, 0, None, 0),
    ]
    run_table_stream(
        "cases",
        lambda facts_df: totals.start_totals_stream(facts_df, locations_df, warehouse),
        first_batch,
        second_batch,
    )
    assert_rows_equal(
        totals.current_totals(warehouse),
        [
            ("Chad", date(2020, 6, 1), 2, 12, None),
            ("Chad", date(2020, 6, 30), 1, 50, 5),
            (None, date(2020, 6, 1), 1, None, 0),
        ],
    )


def test_reviews_are_counted_exactly_once(spark, warehouse, run_table_stream):
    apps_df = frame(
        spark,
        "apps",
        [dict(id="a", rating=1.0, reviews_count=99), dict(id="b"), dict(id="c")],
    )
    first_batch = [("a", "Kit", 5, date(2021, 1, 2)), ("c", "Kit", None, None)]
    second_batch = [("a", "Kit", 5, date(2021, 1, 2)), ("a", None, 2, date(2014, 1, 1))]
    second_batch += [("b", "", 3, None), ("z", "", 3, None)]
    run_table_stream(
        "app_reviews",
        lambda reviews_df: ratings.start_ratings_stream(reviews_df, apps_df, warehouse),
        first_batch,
        second_batch,
    )
    assert_rows_equal(
        ratings.current_ratings(warehouse),
        [("a", 3, 4.0, date(2021, 1, 2)), ("b", 1, 3.0, None)],
    )
    assert_rows_equal(
        warehouse.read(REJECTED_REVIEWS).select("reason"),
        [("no_rating",), ("unknown_app",)],
    )


def test_single_row_batch_rewrites_one_bucket(spark, warehouse):
    apps_df = frame(spark, "apps", [dict(id=str(n)) for n in range(200)])

    def upsert_and_list_bucket_dirs(row_count):
        warehouse.apply(
            snapshots.upsert_snapshots,
            frame(
                spark, "cases", [make_fact_row(n, 1, 0, 1) for n in range(row_count)]
            ),
        )
        reviews_df = frame(
            spark, "app_reviews", [(str(n), None, 5, None) for n in range(row_count)]
        )
        warehouse.apply(
            ratings.update_ratings, reviews_df, apps_df, buckets=row_count // 25 + 1
        )
        return [
            set(warehouse.tables()[table].folders)
            for table in (snapshots.LATEST_SNAPSHOTS, ratings.RATINGS)
        ]

    for dirs_before, dirs_after in zip(
        upsert_and_list_bucket_dirs(200), upsert_and_list_bucket_dirs(1)
    ):
        assert (
            len(dirs_before) == len(dirs_after) > 4
            and len(dirs_after - dirs_before) == 1
        )
    assert ratings.current_ratings(warehouse).agg(
        F.count("*"), F.sum("reviews_count")
    ).first() == (200, 201)


def test_batch_with_late_row_reads_only_affected_day_partitions(spark, warehouse):
    locations_df = frame(spark, "id bigint, country string", [(1, "Chad")])
    history_df = frame(
        spark, "cases", [make_fact_row(1, day, 0, day) for day in range(1, 9)]
    )
    warehouse.apply(totals.update_totals, history_df, locations_df)
    with mock.patch.object(
        totals, "materialize", wraps=totals.materialize
    ) as materialize_spy:
        warehouse.apply(
            totals.update_totals,
            frame(
                spark, "cases", [make_fact_row(1, 2, 5, 0), make_fact_row(1, 8, 5, 0)]
            ),
            locations_df,
        )
    scanned_partitions = {
        file.split("/")[-2] for file in materialize_spy.call_args.args[0].inputFiles()
    }
    assert scanned_partitions == {"day=2020-06-02", "day=2020-06-08"}


def test_file_lines_can_arrive_out_of_order(warehouse, run_table_stream):
    first_batch = [("01-22-2020.csv", 3, ",,Hubei,China")]
    second_batch = [
        ("01-22-2020.csv", 1, "Header"),
        ("01-22-2020.csv", 2, ",,Hubei,China"),
    ]
    run_table_stream(
        "report_lines",
        lambda lines_df: daily_files.start_lines_stream(lines_df, warehouse),
        first_batch,
        second_batch,
    )
    assert_rows_equal(
        daily_files.line_account(warehouse).drop("file_name"),
        [("header", 1), ("loaded", 2)],
    )


@pytest.mark.parametrize(
    "current",
    [
        daily_files.line_account,
        snapshots.current_snapshots,
        totals.current_totals,
        ratings.current_ratings,
    ],
)
def test_streaming_table_is_empty_before_first_batch(warehouse, current):
    assert_rows_equal(current(warehouse), [])
