import json
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from martwright.operators.quality import AuditError, check_unique, enforce_checks
from martwright.sources.draft import (
    append,
    compact,
    replace,
    replace_partitions,
    replace_as_json_lines,
)
from martwright.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    frame,
    get_physical_plan,
    stopping_at_publication,
)

SCHEMA = "kind string, n bigint"
ROWS = [("a", 1), ("b", 2)]


def write(draft, *writes):
    return draft.write(*writes)


def double_both(draft):
    return draft.write(
        *[
            replace(name, draft.read(name).withColumn("n", F.col("n") * 2))
            for name in ("t.x", "t.y")
        ]
    )


@pytest.fixture
def filled(spark, warehouse):
    warehouse.store(
        {"t.x": frame(spark, SCHEMA, ROWS), "t.y": frame(spark, SCHEMA, ROWS)}
    )
    return warehouse


def test_self_overwrite_preserves_snapshot_for_existing_readers(filled):
    snapshot_df = filled.read("t.x")
    assert filled.apply(double_both) == {"t.x": 2, "t.y": 2}
    assert_rows_equal(filled.read("t.x"), [("a", 2), ("b", 4)])
    assert_rows_equal(snapshot_df, ROWS)


def test_crash_before_commit_publishes_nothing_and_retry_is_idempotent(spark, filled):
    with stopping_at_publication(), pytest.raises(SimulatedCrash):
        filled.apply(double_both, change_id="double")
    assert_rows_equal(filled.read("t.x").union(filled.read("t.y")), ROWS * 2)
    assert len(filled.unused_loads()) == 2

    for _ in range(2):
        restarted = Warehouse(spark, filled.root.location)
        assert restarted.apply(double_both, change_id="double") == {"t.x": 2, "t.y": 2}
    assert_rows_equal(
        filled.read("t.x").union(filled.read("t.y")), [("a", 2), ("b", 4)] * 2
    )
    assert filled.history() == [
        (job, {"t.x": 2, "t.y": 2}) for job in ("store_tables", "double")
    ]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Made-up loss of a task")

    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert warehouse.store({"t.x": df}) == {"t.x": 100_000}
    assert_rows_equal(
        warehouse.read("t.x").select(F.count("*"), F.count_distinct("id")),
        [(100_000, 100_000)],
    )


def test_failed_audit_publishes_nothing(filled):
    def append_duplicates(draft):
        draft.write(append("t.x", draft.read("t.x")))
        return enforce_checks(check_unique("kind", draft.read("t.x"), ["kind"]))

    with pytest.raises(AuditError):
        filled.apply(append_duplicates)
    assert_rows_equal(filled.read("t.x"), ROWS)


def test_replayed_batch_is_skipped(spark, warehouse):
    for batch_id in (0, 1, 1, 0, 2):
        batch = append("t.x", frame(spark, SCHEMA, [("a", batch_id)]))
        warehouse.apply(write, batch, change_id="stream", sequence=batch_id)
    assert_rows_equal(warehouse.read("t.x"), [("a", 0), ("a", 1), ("a", 2)])


def test_stale_writer_fails_after_concurrent_commit(filled):
    def write_after_concurrent_commit(draft):
        filled.apply(double_both)
        return draft.write(replace("t.x", draft.read("t.x").limit(0)))

    with pytest.raises(FileExistsError):
        filled.apply(write_after_concurrent_commit)
    assert_rows_equal(filled.read("t.x"), [("a", 2), ("b", 4)])


def test_append_fills_missing_columns_with_null_and_rejects_unknown_columns(
    spark, filled
):
    filled.apply(write, append("t.x", frame(spark, "n int", [(7,)])))
    assert_rows_equal(filled.read("t.x"), [*ROWS, (None, 7)])
    with pytest.raises(ValueError, match="no column typo"):
        filled.apply(write, append("t.x", frame(spark, "typo int", [(7,)])))


def test_replace_partitions_overwrites_only_written_partitions(spark, filled):
    with pytest.raises(ValueError, match="not a partitioned table"):
        filled.apply(write, replace_partitions("t.x", filled.read("t.x")))
    filled.apply(write, replace("t.x", filled.read("t.x"), partition_by="kind"))
    filled.apply(double_both)
    filled.apply(
        write, replace_partitions("t.x", frame(spark, SCHEMA, [("b", 9), ("c", 3)]))
    )
    assert_rows_equal(filled.read("t.x"), [("a", 2), ("b", 9), ("c", 3)])
    assert "PartitionFilters: [isnotnull(kind" in get_physical_plan(
        filled.read("t.x").where("kind = 'a'")
    )


@pytest.mark.parametrize("partition_by", [None, "kind"])
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, warehouse, partition_by
):
    for _ in range(3):
        warehouse.apply(write, append("t.x", frame(spark, SCHEMA, ROWS), partition_by))
    warehouse.apply(compact, "t.x")
    assert_rows_equal(warehouse.read("t.x"), ROWS * 3)
    assert len(warehouse.read("t.x").inputFiles()) <= 2


def test_named_partition_tables_can_be_empty_and_support_appends(spark, warehouse):
    def create_partition_tables(draft):
        row_counts = draft.write(
            replace("t.all", frame(spark, SCHEMA, ROWS), partition_by="kind")
        )
        draft.name_partitions("t.a", "t.all", ["a"], ["n"])
        draft.name_partitions("t.z", "t.all", ["z"], ["kind", "n"])
        return row_counts

    warehouse.apply(create_partition_tables)
    assert_rows_equal(warehouse.read("t.z"), [])
    warehouse.apply(write, append("t.a", frame(spark, "n bigint", [(5,)])))
    warehouse.expose("t.a", "t.z")
    for df in (warehouse.read("t.a"), spark.table("test_t.a")):
        assert_rows_equal(df, [(1,), (5,)])
    assert spark.table("test_t.z").dtypes == [("kind", "string"), ("n", "bigint")]
    assert_rows_equal(warehouse.read("t.all"), ROWS)


def test_views_reflect_later_commits(spark, filled):
    filled.expose("t.x")
    filled.create_views({"reports.total": "SELECT sum(n) AS total FROM test_t.x"})
    assert_rows_equal(spark.table("test_reports.total"), [(3,)])
    reopened = Warehouse(spark, filled.root.location)
    reopened.apply(double_both)
    reopened.apply(write, append("t.x", frame(spark, SCHEMA, ROWS)))
    assert_rows_equal(spark.table("test_reports.total"), [(9,)])


def test_json_lines_export_preserves_nulls_and_newlines(spark, warehouse, tmp_path):
    warehouse.apply(
        write,
        replace_as_json_lines(
            "exports.x", frame(spark, SCHEMA, [("two\nlines", None)])
        ),
    )
    lines = [
        line
        for file in Path(tmp_path).rglob("part-*.json")
        for line in file.read_text().splitlines()
    ]
    assert [json.loads(line) for line in lines] == [{"kind": "two\nlines", "n": None}]
    assert_rows_equal(warehouse.read("exports.x"), [("two\nlines", None)])


def test_unknown_table_error_includes_table_name(warehouse):
    with pytest.raises(KeyError, match="t.missing"):
        warehouse.read("t.missing")
