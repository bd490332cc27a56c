import pytest

from martwright.operators import quality
from martwright.operators.shaping import stack
from tests.support import assert_rows_equal, frame


@pytest.fixture
def child(spark):
    return frame(
        spark,
        "a int, b int",
        [(1, 1), (1, 1), (1, 2), (None, 1), (None, 1), (9, 1), (9, None)],
    )


@pytest.fixture
def parent(spark):
    return frame(spark, "id int", [(1,), (1,), (2,), (None,)])


def build_all_checks(child, parent):
    return [
        quality.check_not_null("not_null", child, "a"),
        quality.check_unique("unique", child, ["a", "b"]),
        quality.check_primary_key("primary", child, ["a", "b"]),
        quality.check_foreign_key("foreign", child, "a", parent, "id"),
    ]


def test_checks_count_violations(child, parent):
    assert quality.run_checks(*build_all_checks(child, parent)) == {
        "not_null": 2,
        "unique": 2,
        "primary": 4,
        "foreign": 4,
    }


def test_empty_table_passes_with_zero_counts(child, parent):
    assert_rows_equal(
        stack(build_all_checks(child.limit(0), parent)).drop("check_name"),
        [(0, 0, True)] * 4,
    )


def test_enforce_checks_raises_only_for_required_checks(child, parent):
    passing = quality.check_not_null("sound", child.dropna(), "a")
    failing = quality.check_not_null("broken", child, "a")
    assert quality.enforce_checks(passing, also_measure=[failing]) == {"broken": 2}
    with pytest.raises(quality.AuditError, match="^broken: 2 violations$"):
        quality.enforce_checks(passing, failing)


def test_reconcile_row_counts_raises_on_missing_rows():
    quality.reconcile_row_counts("rows", 5, kept=3, dropped=2)
    with pytest.raises(quality.AuditError, match="5 rows"):
        quality.reconcile_row_counts("rows", 5, kept=3, dropped=1)


def test_null_foreign_keys_are_not_orphans(child, parent):
    assert_rows_equal(quality.orphans(child, "a", parent, "id"), [(9, 1), (9, None)])


def test_key_conflicts_include_null_duplicate_and_existing_keys(spark, parent):
    new_df = frame(
        spark,
        "id int, name string",
        [(2, "stored"), (3, "free"), (4, "one"), (4, "two"), (None, "none")],
    )
    assert_rows_equal(
        quality.find_key_conflicts(new_df, parent, "id"), new_df.where("name != 'free'")
    )
