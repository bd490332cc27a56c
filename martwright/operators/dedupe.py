"""Deduplication of rows that share a key. Null keys compare equal, and null values sort lowest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup
from martwright.operators.skew import transform_with_hot_keys, get_shuffle_partitions
from martwright.session import materialize

COPIES_PER_CHUNK = 50_000


def keep_greatest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    count_as: str | None = None,
) -> DataFrame:
    """Return the greatest row per key by ``order``, breaking ties on the remaining columns.

    This uses an aggregate rather than a window, so each task shuffles at most one row per key.
    ``count_as`` adds a column with the number of input rows for the key.
    """
    order_cols = [
        item if isinstance(item, str) else item.alias(f"_order_{i}")
        for i, item in enumerate(order)
    ]
    used_cols = {*keys, *(item for item in order if isinstance(item, str))}
    row_struct = F.struct(
        *order_cols, *[name for name in rows.columns if name not in used_cols]
    )
    greatest_df = rows.groupBy(*keys).agg(
        F.max(row_struct).alias("_best"), F.count("*").alias("_rows")
    )
    columns = [
        F.col(name if name in keys else f"_best.{name}") for name in rows.columns
    ]
    return greatest_df.select(
        *columns, *([F.col("_rows").alias(count_as)] if count_as else [])
    )


def keep_best_with_ties(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str
) -> DataFrame:
    """Return all rows tied for the greatest ``order`` within their key, with the number of them as ``count_as``."""

    def select_by_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        rank = F.rank().over(window.orderBy(*map(F.desc_nulls_last, order)))
        top_rows = df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
        return top_rows.withColumn(count_as, F.count("*").over(window))

    def select_by_aggregate(df: DataFrame) -> DataFrame:
        value_counts = df.groupBy(*keys, *order).agg(F.count("*").alias(count_as))
        top_values = materialize(
            keep_greatest(value_counts, keys, order), "best-levels"
        )
        return lookup(df, top_values, [*keys, *order], nulls_match=True)

    return transform_with_hot_keys(
        rows, keys, usual=select_by_window, hot=select_by_aggregate
    )


def number_copies(rows: DataFrame, name: str) -> DataFrame:
    """Keep all rows and add a 1-based row number within each group of exact duplicates.

    Duplicates are counted and then regenerated in chunks, so a very large group is spread across tasks.
    """

    def build_chunks(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
        return counts.withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), "_copies", F.lit(COPIES_PER_CHUNK))),
        )

    def build_repartitioned_chunks(df: DataFrame) -> DataFrame:
        # Set the partition count explicitly, or AQE would coalesce these few small rows back into one task.
        return build_chunks(df).repartition(
            get_shuffle_partitions(rows), *rows.columns, "_first"
        )

    chunks = transform_with_hot_keys(
        rows, rows.columns, usual=build_chunks, hot=build_repartitioned_chunks
    )
    row_numbers = F.sequence(
        "_first", F.least("_copies", F.col("_first") + COPIES_PER_CHUNK - 1)
    )
    return chunks.select(*rows.columns, F.explode(row_numbers).alias(name))
