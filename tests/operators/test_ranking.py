import itertools
import random

import pytest
from pyspark.sql import functions as F

from martwright.operators.ranking import (
    first_unequal_pairs,
    number_rows,
    top_k,
    top_k_per_group,
)
from tests.brute_force import nulls_lowest
from tests.support import assert_rows_equal, frame, get_physical_plan

SCHEMA = "key int, value int, id int"


def make_random_rows(count=3000):
    rng = random.Random(3)
    keys = [0] * 300 + [None] * 100 + list(range(1, 500))
    return [
        (rng.choice(keys), rng.choice([None, 1, 2, 3]), row_id)
        for row_id in range(count)
    ]


def reference_row_numbers(rows):
    groups = itertools.groupby(sorted(rows, key=nulls_lowest), key=lambda row: row[0])
    return [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group, start=1)
    ]


def test_top_k_ranks_rows_without_full_sort(spark):
    df = frame(spark, SCHEMA, [(1, None, 1), (1, 5, 3), (1, 5, 2), (1, 7, 4)])
    top_df = top_k(df, [F.desc_nulls_last("value"), "id"], 3)
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert [(row.rank_no, row.id) for row in top_df.collect()] == [
        (1, 4),
        (2, 2),
        (3, 3),
    ]


def test_top_k_per_group_limits_before_shuffle(spark):
    rows = make_random_rows()
    top_df = top_k_per_group(frame(spark, SCHEMA, rows), ["key"], ["value", "id"], 2)
    assert "2, Partial" in get_physical_plan(top_df)
    assert_rows_equal(
        top_df, [row for row in reference_row_numbers(rows) if row[-1] <= 2]
    )


def test_number_rows_handles_groups_of_any_size(at_any_size, spark):
    rows = make_random_rows()
    numbered_df = number_rows(frame(spark, SCHEMA, rows), ["key"], ["value", "id"], "n")
    assert ("Union" in get_physical_plan(numbered_df)) == (at_any_size == "large")
    assert_rows_equal(numbered_df, reference_row_numbers(rows))


def test_number_rows_supports_global_descending_order(at_any_size, spark):
    rows = make_random_rows()
    numbered_df = number_rows(frame(spark, SCHEMA, rows), [], [F.desc("id")], "n")
    assert_rows_equal(numbered_df, [(*row, len(rows) - row[2]) for row in rows])


@pytest.mark.parametrize(
    ("groups", "values", "count"),
    [(1, 2, 40), (1, 30, 30), (25, 2, 60), (4, 3, 9), (3, 1, 9)],
)
def test_first_unequal_pairs_matches_full_self_join(spark, groups, values, count):
    rng = random.Random(count + groups)
    rows = [
        (rng.randrange(groups), rng.randrange(values), row_id)
        for row_id in range(count)
    ]
    pairs = sorted(
        (a[0], a[1], b[1], a[2], b[2])
        for a in rows
        for b in rows
        if a[0] == b[0] and a[1] != b[1]
    )
    unpaired_rows = [
        (None, 0, -1),
        (None, 1, -2),
        (0, None, -3),
        (-1, 5, -4),
        (-1, 5, -5),
    ]
    actual_df = first_unequal_pairs(
        frame(spark, SCHEMA, rows + unpaired_rows), "key", "value", "id", k=6
    )
    assert_rows_equal(
        actual_df, [(rank, *pair) for rank, pair in enumerate(pairs[:6], start=1)]
    )
