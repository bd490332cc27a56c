"""Bulk ``UPDATE``, ``DELETE`` and ``MERGE`` operations. Each returns the updated DataFrame for a job to write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_on_keys, lookup
from martwright.operators.shaping import stack
from martwright.operators.skew import Transformation, fits_broadcast, has_small_input


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that it can be safely negated and stored."""
    return F.coalesce(condition, F.lit(False))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All assignments are evaluated against the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where the condition is true. Rows where it is null are kept."""
    return df.where(~null_as_false(condition))


def delete_by_keys(
    df: DataFrame, deletes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the rows whose key appears in ``deletes_df``."""
    return lookup(df, deletes_df.select(*keys), keys, "anti")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace matching rows and insert new ones. Keys must be unique and are compared with null-safe equality."""
    return join_on_keys(
        target_df, updates_df.select(*keys), keys, "anti", nulls_match=True
    ).unionByName(updates_df)


def merge_by_key(
    target_df: DataFrame, batch_df: DataFrame, key: str, combine: Transformation
) -> DataFrame:
    """Merge a batch into a table with one row per key. ``combine`` must reduce its input to one row per key.

    Rows with a null key pass through unchanged. If the batch is small and the target is not, target rows whose
    key is not in the batch are not shuffled.
    """
    batch_keys = batch_df.select(key).distinct()
    has_key = F.col(key).isNotNull()
    if has_small_input(target_df) or not fits_broadcast(batch_keys):
        merge_df = target_df.where(has_key)
        unchanged_df = target_df.where(~has_key)
    else:
        merge_df = lookup(target_df, batch_keys, key, "semi")
        unchanged_df = lookup(target_df, batch_keys, key, "anti")
    return stack(
        [
            combine(merge_df.unionByName(batch_df.where(has_key))),
            unchanged_df,
            batch_df.where(~has_key),
        ]
    )


def update_running_mean(
    parents: DataFrame,
    batch_df: DataFrame,
    key: str,
    value: str,
    mean: str,
    count: str,
    added: str,
) -> DataFrame:
    """Incrementally update each parent's ``mean`` and ``count``, and store the number of new values in ``added``.

    A null mean is replaced by the mean of the new values, and a null or negative count is treated as 0.
    """
    batch_totals = batch_df.groupBy(key).agg(
        F.count(value).alias(added), F.sum(F.col(value).cast("double")).alias("_sum")
    )
    old_count = F.greatest(count, F.lit(0))
    added_count = F.col(added)
    updated_mean = (F.col(mean) * old_count + F.col("_sum")) / (old_count + added_count)
    return update_where(
        parents.join(batch_totals, key, "left").fillna(0, [added]),
        added_count > 0,
        {
            mean: F.coalesce(updated_mean, F.col("_sum") / added_count),
            count: old_count + added_count,
        },
    ).drop("_sum")


def cluster_by(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort by ``columns``, so that filters on them can skip most of the written data.

    Data skipping in Parquet serves the same purpose as a database index. The input partition id is the last
    range key, so that a heavily skewed value can be split across several files.
    """
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*columns, "_origin")
    return partitioned_df.drop("_origin").sortWithinPartitions(*columns)
