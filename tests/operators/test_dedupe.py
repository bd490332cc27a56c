import random
from collections import Counter

from pyspark.sql import functions as F

from martwright.operators import dedupe
from tests.brute_force import nulls_lowest
from tests.support import assert_rows_equal, frame, get_physical_plan

SCHEMA = "key int, first int, second int, other int"


def make_random_rows(count=3000):
    """Generate skewed rows (about a third have key 0) with small value ranges to force ties and exact duplicates."""
    rng = random.Random(7)
    keys = [0] * 300 + [None] * 5 + list(range(1, 600))
    return [
        (rng.choice(keys), *rng.choices([None, -1, 0, 1], k=3)) for _ in range(count)
    ]


def test_keep_greatest_returns_whole_rows_regardless_of_partitioning(spark):
    rows = make_random_rows()
    sorted_rows = sorted(rows, key=lambda row: nulls_lowest([row[2], row[1], row[3]]))
    key_counts = Counter(row[0] for row in rows)
    expected = [
        (*row, key_counts[key])
        for key, row in {row[0]: row for row in sorted_rows}.items()
    ]
    for num_partitions in (1, 5):
        df = frame(spark, SCHEMA, rows).repartition(num_partitions)
        assert_rows_equal(
            dedupe.keep_greatest(df, ["key"], ["second", "first"], count_as="rows"),
            expected,
        )


def test_keep_greatest_orders_by_expressions_and_uses_partial_aggregation(spark):
    df = frame(spark, SCHEMA, [(1, 5, 0, 0), (1, 2, 0, 0), (1, None, 0, 0)])
    lowest_df = dedupe.keep_greatest(df, ["key"], [-F.col("first")])
    assert "partial_max" in get_physical_plan(lowest_df)
    assert_rows_equal(lowest_df, [(1, 2, 0, 0)])


def test_keep_best_with_ties_returns_all_top_ranked_rows(at_any_size, spark):
    rows = make_random_rows()
    best_by_key = {
        row[0]: row[1:3] for row in sorted(rows, key=lambda row: nulls_lowest(row[1:3]))
    }
    tied_rows = [row for row in rows if row[1:3] == best_by_key[row[0]]]
    tie_counts = Counter(row[0] for row in tied_rows)
    actual_df = dedupe.keep_best_with_ties(
        frame(spark, SCHEMA, rows), ["key"], ["first", "second"], "ties"
    )
    assert ("Union" in get_physical_plan(actual_df)) == (at_any_size == "large")
    assert_rows_equal(actual_df, [(*row, tie_counts[row[0]]) for row in tied_rows])


def test_duplicates_are_numbered_consecutively_across_chunks(
    at_any_size, spark, monkeypatch
):
    monkeypatch.setattr(dedupe, "COPIES_PER_CHUNK", 64)
    rows = make_random_rows() + [(None, None, 1, None)] * 1280
    expected = [
        (*row, i + 1) for row, count in Counter(rows).items() for i in range(count)
    ]
    assert_rows_equal(
        dedupe.number_copies(frame(spark, SCHEMA, rows), "copy_no"), expected
    )
