import pytest
from pyspark.sql import functions as F

from martwright.operators import joins
from martwright.operators.joins import (
    lookup,
    left_join_children,
    find_childless_parents,
)
from martwright.operators.skew import hot_key_condition
from martwright.session import materialize
from tests.support import assert_rows_equal, frame, get_physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are exact duplicates with key 1, and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 1).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(12_000, numPartitions=8).select(
        key.alias("key"), (row_id % 3).alias("value")
    )


@pytest.fixture
def dimension(spark):
    rows = [(key, f"name {key}") for key in [None, *range(1, 1500, 2)]]
    return frame(spark, "key bigint, name string", rows)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_matches_plain_join(at_any_size, facts, dimension, how, nulls_match):
    right_df = dimension.withColumnRenamed("key", "other")
    expected_df = facts.join(
        right_df, F.expr("key <=> other" if nulls_match else "key = other"), how
    ).drop("other")
    actual_df = lookup(facts, dimension, "key", how, nulls_match)
    assert actual_df.columns == expected_df.columns
    assert_rows_equal(actual_df, expected_df)


def test_lookup_broadcasts_only_small_dimensions(spark, facts, dimension):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(facts, dimension, "key", "left")
    )
    large_dimension = spark.range(10**10).toDF("key")
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup(facts, large_dimension, "key", "left")
    )


def test_lookup_spreads_hot_key_across_partitions(as_if_large, facts, dimension):
    joined_df = lookup(facts, dimension, "key").withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = [
        row["count"]
        for row in joined_df.where("key = 1").groupBy("task").count().collect()
    ]
    assert (
        len(partition_counts) >= 4 and max(partition_counts) < sum(partition_counts) / 2
    )


def test_key_skewed_on_both_sides_is_fully_joined_without_broadcast(
    as_if_large, spark, facts, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_MATCH_BYTES", 2)
    joined_df = lookup(
        facts,
        frame(spark, "key bigint, name string", [(1, "a"), (1, "b"), (1, "c")]),
        "key",
    )
    assert "Inner, BuildRight" not in get_physical_plan(joined_df)
    assert joined_df.count() == 3 * facts.where("key = 1").count()


def test_lookup_preserves_predicate_pushdown_and_column_pruning(
    as_if_large, spark, facts, dimension, tmp_path
):
    facts.withColumn("unused", F.lit("x")).write.parquet(str(tmp_path / "facts"))
    joined_df = lookup(
        spark.read.parquet(str(tmp_path / "facts")), dimension, "key", "left"
    )
    plan = get_physical_plan(joined_df.where("value = 2").select("name"))
    assert plan.count("EqualTo(value,2)") == 2 and "unused" not in plan


def test_hot_key_condition_matches_only_skewed_keys_including_null(
    as_if_large, spark, facts
):
    assert_rows_equal(
        facts.where(hot_key_condition(facts, ["key"])).select("key").distinct(),
        [(None,), (1,)],
    )
    assert hot_key_condition(spark.range(50_000), ["id"]) is None


@pytest.mark.parametrize(
    ("hot_value", "match"),
    [
        ("CAST(7 AS INT)", "7L"),
        ("-0.0D", "0.0D"),
        ("CAST('NaN' AS DOUBLE)", "CAST('NaN' AS DOUBLE)"),
    ],
)
def test_hot_key_matches_equal_values_with_different_representations(
    as_if_large, spark, hot_value, match
):
    skewed_df = materialize(
        spark.range(5000).select(F.expr(hot_value).alias("key")), "rows"
    )
    dimension = spark.range(1).select(
        F.expr(f"explode(array({match}, {2**40}))").alias("key")
    )
    assert lookup(skewed_df, dimension, "key").count() == 5000


def test_left_join_children_matches_plain_left_join(at_any_size, facts, dimension):
    joined_df = left_join_children(dimension, facts, "key").select(
        "key", "name", "value"
    )
    assert_rows_equal(joined_df, dimension.join(facts, "key", "left"))


def test_find_childless_parents_ignores_null_child_keys(spark):
    parents_df = frame(spark, "key int", [(1,), (2,)])
    children_df = frame(spark, "key int", [(1,), (None,)])
    assert_rows_equal(find_childless_parents(parents_df, children_df, "key"), [(2,)])
