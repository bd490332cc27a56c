from types import SimpleNamespace

import pytest

from martwright.session import (
    run_in_parallel,
    materialize_with_count,
    make_scratch_path,
)
from tests.support import assert_rows_equal


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df, row_count = materialize_with_count(spark.range(3), "numbers")
    assert_rows_equal(df, [(0,), (1,), (2,)])
    assert row_count == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_scratch_path_sets_default_checkpoint_dir_in_local_mode():
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_paths = [
        make_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
        for _ in range(2)
    ]
    assert len(checkpoint_dirs) == len(set(scratch_paths)) == 2
    assert all(path.startswith(checkpoint_dirs[-1]) for path in scratch_paths)


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda size: 1 / size, [1, 0])
