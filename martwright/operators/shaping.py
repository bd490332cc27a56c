"""Helpers for unions, schema alignment and DataFrame construction."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(
    df: DataFrame, schema: str, aliases: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Select and cast the columns of ``schema``, matching names case-insensitively.

    Where a column is null or missing, its ``aliases`` are tried in order, falling back to null.
    """
    available_cols = {name.lower() for name in df.columns}
    output_cols = []
    for field in StructType.fromDDL(schema):
        candidate_names = [field.name, *(aliases or {}).get(field.name, ())]
        source_cols = [
            F.col(name) for name in candidate_names if name.lower() in available_cols
        ] or [F.lit(None)]
        output_cols.append(
            F.coalesce(*[source.cast(field.dataType) for source in source_cols]).alias(
                field.name
            )
        )
    return df.select(output_cols)


def with_column_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It cannot do
    that with the output of a generator such as ``explode``.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow so that reading it needs no Python worker."""
    target_schema = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(target_schema)
    return spark.createDataFrame(
        pa.table(columns, names=target_schema.names), target_schema
    )
