"""Data-quality checks.

A check is a lazy one-row DataFrame of ``check_name``, ``checked_rows``, ``violations`` and ``passed``. Union checks
to build a report, use ``run_checks`` to get violation counts, or ``enforce_checks`` to fail a job before it publishes.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup
from martwright.operators.shaping import stack


class AuditError(Exception):
    """Raised when a required check fails."""


def check_not_null(check_name: str, df: DataFrame, column: str) -> DataFrame:
    """Count the rows where ``column`` is null."""
    return _build_check_result(
        check_name, df, F.count("*"), F.count_if(F.isnull(column))
    )


def check_unique(check_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count duplicate rows beyond the first for each key. Key columns may be null, and nulls compare equal."""
    return _build_check_result(
        check_name,
        _count_rows_per_key(df, keys),
        F.sum("_rows"),
        F.sum(F.col("_rows") - 1),
    )


def check_primary_key(check_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``check_unique``, but every row with a null key column is a violation."""
    allowed_count = F.when(reduce(operator.or_, map(F.isnull, keys)), 0).otherwise(1)
    return _build_check_result(
        check_name,
        _count_rows_per_key(df, keys),
        F.sum("_rows"),
        F.sum(F.col("_rows") - allowed_count),
    )


def check_foreign_key(
    check_name: str,
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Count child rows with no matching parent, including null foreign keys. The parent key need not be unique."""
    references_df = count_key_references(child_df, foreign_key, parent_df, parent_key)
    return _build_check_result(
        check_name,
        references_df,
        F.sum("child_rows"),
        F.sum(F.when(~F.col("found"), F.col("child_rows"))),
    )


def count_key_references(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each ``foreign_key`` value with its ``child_rows`` count and whether it is ``found`` in the parent."""
    parent_keys_df = (
        parent_df.select(F.col(parent_key).alias(foreign_key))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    child_counts_df = child_df.groupBy(foreign_key).agg(
        F.count("*").alias("child_rows")
    )
    return child_counts_df.join(parent_keys_df, foreign_key, "left").fillna(
        False, ["found"]
    )


def orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows that violate a foreign key. As in SQL, a null key is not a violation."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias(foreign_key)).distinct()
    return lookup(
        child_df.where(F.col(foreign_key).isNotNull()),
        parent_keys_df,
        foreign_key,
        "anti",
    )


def find_key_conflicts(
    new_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the new rows whose primary key is null, duplicated in ``new_df`` or already in ``existing_df``."""
    key_counts_df = _count_rows_per_key(new_df, [key])
    conflicts_df = key_counts_df.where(F.isnull(key) | (F.col("_rows") > 1)).select(key)
    conflicts_df = conflicts_df.union(
        existing_df.select(key).join(key_counts_df, key, "semi")
    )
    return lookup(new_df, conflicts_df, key, "semi", nulls_match=True)


def run_checks(*checks: DataFrame) -> dict[str, int]:
    """Run the checks in a single query and return violation counts by check name."""
    return {row.check_name: row.violations for row in stack(checks).collect()}


def enforce_checks(
    *checks: DataFrame, also_measure: Sequence[DataFrame] = ()
) -> dict[str, int]:
    """Raise unless all ``checks`` pass. Return violation counts for ``also_measure``, which run in the same query."""
    results = stack(
        [
            *(check.withColumn("required", F.lit(True)) for check in checks),
            *also_measure,
        ]
    ).collect()
    failures = [
        f"{row.check_name}: {row.violations} violations"
        for row in results
        if row.required and not row.passed
    ]
    if failures:
        raise AuditError("; ".join(failures))
    return {row.check_name: row.violations for row in results if not row.required}


def reconcile_row_counts(label: str, total: int, **part_counts: int) -> None:
    """Raise unless ``part_counts`` sum to ``total``."""
    if sum(part_counts.values()) != total:
        raise AuditError(f"{total} {label} are not accounted for by {part_counts}")


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("_rows"))


def _build_check_result(
    check_name: str, df: DataFrame, checked_rows: Column, violations: Column
) -> DataFrame:
    checked_rows = F.coalesce(checked_rows, F.lit(0))
    violations = F.coalesce(violations, F.lit(0))
    return df.select(
        F.lit(check_name).alias("check_name"),
        checked_rows.alias("checked_rows"),
        violations.alias("violations"),
        (violations == 0).alias("passed"),
    )
