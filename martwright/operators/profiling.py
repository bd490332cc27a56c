"""Profile sets of tables with a single scan of each."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.shaping import stack


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return stack(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def profile_tables(tables: Mapping[str, DataFrame], *metrics: str) -> DataFrame:
    """Return the ``table_name`` and the requested metrics of each table.

    Supported metrics are ``column_count``, ``row_count``, ``distinct_rows`` (nulls compare equal), ``key_count``
    (distinct values of the first column) and ``null_count`` (null values across all columns).
    """
    return stack(
        df.select(
            F.lit(name).alias("table_name"),
            *[_measure_expressions(df)[m].alias(m) for m in metrics],
        )
        for name, df in tables.items()
    )


def _measure_expressions(df: DataFrame) -> dict[str, Column]:
    quoted_cols = [f"`{name}`" for name in df.columns]
    return {
        "column_count": F.lit(len(quoted_cols)),
        "row_count": F.count("*"),
        "distinct_rows": F.expr(f"count(DISTINCT struct({', '.join(quoted_cols)}))"),
        "key_count": F.count_distinct(quoted_cols[0]),
        "null_count": F.expr(
            f"coalesce(sum({' + '.join(f'int({name} IS NULL)' for name in quoted_cols)}), 0)"
        ),
    }


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its position, type, row count and null count."""
    return stack(_profile_table_columns(name, df) for name, df in tables.items())


def _profile_table_columns(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name.lower()).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.select(F.array(column_stats).alias("columns")).select(F.inline("columns"))


def build_coverage_grid(
    df: DataFrame, entity_col: str, period_col: str, count_col: str
) -> DataFrame:
    """Count rows for every non-null entity in every observed period, filling missing combinations with 0.

    Each entity's counts are exploded over the list of periods, which is assumed to be small (e.g. seasons or months).
    """
    counts_df = (
        df.where(F.col(period_col).isNotNull()).groupBy(entity_col, period_col).count()
    )
    periods = counts_df.agg(F.collect_set(period_col)).scalar()
    return (
        counts_df.groupBy(entity_col)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(period_col, "count"))).alias(
                "_counts"
            )
        )
        .where(F.col(entity_col).isNotNull())
        .withColumn("_periods", periods)
        .withColumn(period_col, F.explode("_periods"))
        .select(
            entity_col,
            period_col,
            F.coalesce(F.col("_counts")[F.col(period_col)], F.lit(0)).alias(count_col),
        )
    )
