"""Shared test helpers."""

import itertools
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.tables import SCHEMAS
from martwright.sources.warehouse import Warehouse


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema or input table name. Columns omitted from dict rows are null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(set(record) <= set(spark_schema.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each string and return a mapping of input to result."""
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def run_duckdb_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _normalize_value(value):
    """Recursively convert Spark and DuckDB structs and arrays to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if value is None or value != value:
        return 0, str(value)
    return 2, float(f"{value:.8e}") if isinstance(value, float) else value


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    return sorted(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates and ignoring order.

    Doubles are compared with a tolerance because summation order can affect the result.
    """
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_duckdb_sql(sql, data_dir)
    assert expected_rows, "An empty result would prove nothing"
    assert actual.columns == expected_columns, f"{actual.columns} != {expected_columns}"
    assert_rows_equal(actual, expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame, path_substring: str = "") -> int:
    """Count the rows an executed query scanned from files whose path contains ``path_substring``."""

    def sum_scan_rows(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            path_matches = (
                path_substring in plan.relation().location().rootPaths().toString()
            )
            row_count = (
                plan.metrics().apply("numOutputRows").value() if path_matches else 0
            )
        elif node_type == "AdaptiveSparkPlanExec":
            row_count = sum_scan_rows(plan.executedPlan())
        else:
            row_count = (
                sum_scan_rows(plan.plan())
                if node_type.endswith("QueryStageExec")
                else 0
            )
        child_plans = [
            nodes.apply(i)
            for nodes in (plan.children(), plan.subqueries())
            for i in range(nodes.size())
        ]
        return row_count + sum(map(sum_scan_rows, child_plans))

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at_publication(after: int = 0) -> Iterator[None]:
    """Allow ``after`` warehouse commits, then crash the next one after it writes its files but before it publishes."""
    original_publish = Warehouse._publish
    call_counter = itertools.count()

    def publish_or_crash(warehouse: Warehouse, *args) -> None:
        if next(call_counter) >= after:
            raise SimulatedCrash
        original_publish(warehouse, *args)

    with mock.patch.object(Warehouse, "_publish", publish_or_crash):
        yield
