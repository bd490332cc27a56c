from datetime import date, datetime

from martwright.functions.times import (
    days_since,
    month_start,
    parse_iso_time,
    parse_mixed_time,
)
from tests.support import evaluate_column_function


def test_parses_all_report_formats_as_utc(spark):
    expected = {
        "2020-03-23 23:19:34": datetime(2020, 3, 23, 23, 19, 34),
        "2020-02-29T23:43:02": datetime(2020, 2, 29, 23, 43, 2),
        "2020-06-02 02:33:08+00": datetime(2020, 6, 2, 2, 33, 8),
        "2020-06-02 02:33:08+02": datetime(2020, 6, 2, 0, 33, 8),
        "2020-06-02T02:33:08+05:30": datetime(2020, 6, 1, 21, 3, 8),
        "2020-06-02 18:00:00+18:00": datetime(2020, 6, 2),
        "3/8/20 5:31": datetime(2020, 3, 8, 5, 31),
        "12/01/99 00:00": datetime(2099, 12, 1),
        "1/22/2020 17:00": datetime(2020, 1, 22, 17),
    }
    assert evaluate_column_function(spark, parse_mixed_time, expected) == expected


def test_unsupported_formats_and_invalid_timestamps_return_null(spark):
    # Synthetic malformed timestamps.
    invalid = [
        "2020",
        "2020-03-23",
        "n.a.",
        "",
        None,
        " 3/8/20 5:31",
        "3/8/20 5:31\n",
        "3/8/020 5:31",
        "3/8/20 5:3",
    ]
    invalid += [
        "13/45/20 9:00",
        "2/30/20 9:00",
        "0/1/20 9:00",
        "1/1/20 24:00",
        "2021-02-29 00:00:00",
    ]
    invalid += [
        f"2020-03-23 {time}"
        for time in ("23:59:60", "10:00:00-05", "10:00:00+18:01", "10:00:00.5")
    ]
    assert evaluate_column_function(spark, parse_mixed_time, invalid) == dict.fromkeys(
        invalid
    )


def test_timestamps_ignore_session_time_zone_dst_gap(spark):
    dst_gap_time = "2020-03-08 02:30:00"
    assert evaluate_column_function(spark, parse_mixed_time, [dst_gap_time]) == {
        dst_gap_time: datetime(2020, 3, 8, 2, 30)
    }
    elapsed = evaluate_column_function(
        spark,
        lambda text: days_since(parse_iso_time(text), datetime(2020, 3, 9, 14, 30)),
        [dst_gap_time],
    )
    assert elapsed == {dst_gap_time: -1.5}


def test_month_start_handles_month_boundary(spark):
    expected = {
        "2020-12-31 23:59:59": date(2020, 12, 1),
        "2021-01-01 00:00:00": date(2021, 1, 1),
    }
    assert (
        evaluate_column_function(
            spark, lambda text: month_start(parse_iso_time(text)), expected
        )
        == expected
    )
