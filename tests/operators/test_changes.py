import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.operators.changes import (
    cluster_by,
    delete_by_keys,
    delete_where,
    update_running_mean,
    merge_by_key,
    update_where,
    upsert,
)
from tests.support import assert_rows_equal, frame, get_physical_plan, settings


def test_update_where_evaluates_assignments_against_original_row(spark):
    df = frame(spark, "a int, b int", [(1, 2), (-1, 2), (None, 2)])
    swapped_df = update_where(df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")})
    assert_rows_equal(swapped_df, [(2, 1), (-1, 2), (None, 2)])


def test_deletes_keep_rows_with_null_condition_or_key(spark):
    df = frame(spark, "a int", [(1,), (0,), (0,), (None,)])
    assert_rows_equal(delete_where(df, F.col("a") > 0), [(0,), (0,), (None,)])
    assert_rows_equal(
        delete_by_keys(df, frame(spark, "a int", [(0,), (None,)]), ["a"]),
        [(1,), (None,)],
    )


def test_upsert_replaces_whole_rows_and_preserves_column_order(spark):
    target_df = frame(spark, "name string, id int", [("old", 1), ("kept", 2)])
    updates_df = frame(spark, "id int, name string", [(1, None), (3, "new")])
    assert_rows_equal(
        upsert(target_df, updates_df, ["id"]), [(None, 1), ("kept", 2), ("new", 3)]
    )


@pytest.mark.parametrize("threshold", ["1k", "10m"])
def test_merging_small_batch_into_large_table_does_not_shuffle_unmatched_rows(
    spark, threshold
):
    target_df = spark.range(1000).withColumn("n", F.lit(1))
    batch_df = frame(spark, "id bigint, n int", [(7, 2), (7, 3), (-1, 5)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        merged_df = merge_by_key(
            target_df,
            batch_df,
            "id",
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        )
    assert ("LeftAnti" in get_physical_plan(merged_df)) == (threshold == "1k")
    assert_rows_equal(
        merged_df, (dict.fromkeys(range(1000), 1) | {7: 6, -1: 5}).items()
    )


@pytest.mark.parametrize("threshold", ["1k", "10m", "-1"])
def test_merge_preserves_null_key_rows_at_any_broadcast_threshold(spark, threshold):
    target_df = spark.range(1000).select(
        F.when(F.col("id") > 2, F.col("id")).alias("id"), F.lit(1).alias("n")
    )
    batch_df = frame(spark, "id bigint, n int", [(7, 2), (None, 5)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        merged_df = merge_by_key(
            target_df,
            batch_df,
            "id",
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        )
    assert_rows_equal(
        merged_df.where("id IS NULL OR id = 7"), [(None, 1)] * 3 + [(None, 5), (7, 3)]
    )


def test_update_running_mean_includes_new_values(spark):
    parents_df = frame(
        spark,
        "id int, mean double, n bigint",
        [
            (1, 4.0, 8),
            (2, None, 0),
            (3, None, 8),
            (4, 1.0, -3),
            (5, 1.0, None),
            (6, None, None),
        ],
    )
    batch_df = frame(
        spark,
        "id int, value bigint",
        [*itertools.product(range(1, 6), (5, 4)), (6, None), (7, 1)],
    )
    assert_rows_equal(
        update_running_mean(parents_df, batch_df, "id", "value", "mean", "n", "added"),
        [
            (1, 4.1, 10, 2),
            (2, 4.5, 2, 2),
            (3, 4.5, 10, 2),
            (4, 4.5, 2, 2),
            (5, 4.5, 2, 2),
            (6, None, None, 0),
        ],
    )


def test_cluster_by_colocates_rare_value_and_splits_skewed_value(
    as_if_large, spark, tmp_path
):
    value = F.when(F.col("id") % 2 == 0, 500).otherwise(
        F.pmod(F.hash("id"), F.lit(1000))
    )
    df = spark.range(16_000, numPartitions=8).select(value.alias("value"))
    cluster_by(df, "value").write.parquet(str(tmp_path / "table"))

    file_stats = [
        pq.read_metadata(file).row_group(0).column(0).statistics
        for file in tmp_path.glob("table/*.parquet")
    ]
    assert len(file_stats) == 8
    assert sum(stats.min <= 77 <= stats.max for stats in file_stats) == 1
    assert sum(stats.min <= 500 <= stats.max for stats in file_stats) >= 3
    assert_rows_equal(spark.read.parquet(str(tmp_path / "table")), df)
