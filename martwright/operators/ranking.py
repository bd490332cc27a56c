"""Top-k and row numbering. End every ``order`` with a unique tie-breaker column so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup
from martwright.operators.skew import transform_with_hot_keys, measured
from martwright.session import materialize

SortOrder = Sequence[str | Column]


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows with a leading ``rank_no`` column. The window runs over only those ``k`` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key, numbered in ``rank_no``.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so a hot key shuffles ``k`` rows per task.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank_no).where(F.col("rank_no") <= k)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a ``bigint`` row number per key, for groups of any size. With empty ``keys``, number the whole table."""

    def number_by_window(subset_df: DataFrame) -> DataFrame:
        # Use range rather than hash partitioning, so sorting the result by key needs no second shuffle.
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return subset_df.repartitionByRange(*keys).withColumn(
            output_col, row_number.cast("bigint")
        )

    def number_by_range(subset_df: DataFrame) -> DataFrame:
        sorted_df = subset_df.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        return number_rows_by_run(
            sorted_df.withColumn("_range", F.spark_partition_id()),
            keys,
            "_range",
            output_col,
        )

    return (
        transform_with_hot_keys(df, keys, usual=number_by_window, hot=number_by_range)
        if keys
        else number_by_range(df)
    )


def number_rows_by_run(
    df: DataFrame, keys: Sequence[str], run_col: str, output_col: str
) -> DataFrame:
    """Number each key's rows in their physical order without shuffling them, and drop ``run_col``.

    Rows with the same key and run must be contiguous within one partition; ``run_col`` orders a key's runs.
    Row positions are materialized first, since Spark may partition the same input differently on recomputation.
    """
    positioned_df = materialize(
        df.withColumn("_position", F.monotonically_increasing_id()), "positions"
    )
    run_stats_df = positioned_df.groupBy(*keys, run_col).agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(run_col))
    offsets_df = measured(
        run_stats_df.select(
            *keys, run_col, (cumulative_count - F.col("_last")).alias("_shift")
        )
    )
    joined_df = lookup(positioned_df, offsets_df, [*keys, run_col], nulls_match=True)
    return joined_df.withColumn(output_col, F.col("_position") + F.col("_shift")).drop(
        run_col, "_position", "_shift"
    )


def first_unequal_pairs(
    df: DataFrame, group: str, value: str, key: str, k: int
) -> DataFrame:
    """Return the first ``k`` ordered row pairs with the same ``group`` and different ``value``; nulls never match.

    Pairs are sorted by ``group``, ``<value>_1``, ``<value>_2``, ``<key>_1`` and ``<key>_2``. The result is
    exact without a full self-join: the first ``k`` pairs can only involve the first ``k`` groups that have
    a pair, their first ``k + 1`` values, and the first ``k`` keys of each value.
    """
    non_null_df = df.select(group, value, key).dropna(subset=[group, value])
    groups_df = (
        non_null_df.groupBy(group)
        .agg((F.min(value) != F.max(value)).alias("_has_pair"))
        .where("_has_pair")
    )
    top_groups_df = non_null_df.join(
        F.broadcast(groups_df.orderBy(group).limit(k)), group, "semi"
    )
    top_keys_df = top_k_per_group(top_groups_df, [group, value], [key], k)
    candidates_df = materialize(
        top_keys_df.orderBy(group, value, key).limit(k * (k + 1)), "pair-shortlist"
    )

    left_df, right_df = (
        candidates_df.select(
            group,
            F.col(value).alias(f"{value}_{side}"),
            F.col(key).alias(f"{key}_{side}"),
        )
        for side in (1, 2)
    )
    order = [group, f"{value}_1", f"{value}_2", f"{key}_1", f"{key}_2"]
    pairs_df = left_df.join(right_df, group).where(
        F.col(f"{value}_1") != F.col(f"{value}_2")
    )
    return top_k(pairs_df.select(order), order, k)
