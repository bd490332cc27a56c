"""Spark session setup and helpers for scratch paths, materialization and concurrent jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh or a stream generates far more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("martwright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path that every executor can reach, under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="martwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize_with_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count observed during the write."""
    path = make_scratch_path(rows.sparkSession, purpose)
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["rows"],
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` as Parquet to the shared checkpoint directory and read them back.

    This truncates lineage, tolerates executor loss, and provides size statistics for join planning.
    """
    return materialize_with_count(rows, purpose)[0]


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread needs its own copy of the caller's local properties, hence one wrapper per item.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
