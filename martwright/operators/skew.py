"""Size estimation and hot key detection for choosing an execution strategy. The choice never affects results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.session import materialize

HOT_KEY_SAMPLE_FRACTION = 0.02
# A key is hot if this many keys of its size would exceed the average shuffle partition size.
HOT_KEYS_PER_PARTITION = 4
MIN_SAMPLED_ROWS = 5
MIN_BYTES_PER_TASK = 64 * 1024

Transformation = Callable[[DataFrame], DataFrame]


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether Spark's estimate of ``rows`` is within ``max_bytes``, or ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        _get_sql_conf(rows).autoBroadcastJoinThreshold()
        if max_bytes is None
        else max_bytes
    )
    return _bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the combined inputs of ``rows`` fit the broadcast threshold, so that no key can be large."""
    return (
        _estimate_input_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def measured(rows: DataFrame) -> DataFrame:
    """Materialize a join side so its actual size decides the join strategy, unless it is already broadcastable.

    Use this when a filter or aggregation probably makes the result small, which Spark's estimate cannot predict.
    """
    return rows if fits_broadcast(rows) else materialize(rows, "join-side")


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input that might otherwise run as a single task. Use before expensive per-row work."""
    if _estimate_input_bytes(rows) > _get_sql_conf(rows).filesMaxPartitionBytes():
        return rows
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        _estimate_input_bytes(rows) // MIN_BYTES_PER_TASK,
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > max(len(rows.inputFiles()), 1)
        else rows
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return _get_sql_conf(rows).numShufflePartitions()


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str], sample: float = HOT_KEY_SAMPLE_FRACTION
) -> Column | None:
    """Return a non-nullable predicate matching the keys that would cause skew, or None if there are none.

    The predicate works on any table with these key columns. Key frequencies sum to 1, so it matches fewer than
    ``HOT_KEYS_PER_PARTITION`` keys per shuffle partition, regardless of data size. ``sample`` is the
    fraction of ``rows`` to count; pass 1 if the input is already a sample.
    """
    if has_small_input(rows):
        return None
    key_types = dict(rows.select(*keys).dtypes)
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(data_type) for key, data_type in key_types.items()]
    )
    max_hot_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows)
    sampled_df = rows.select(key_hash.alias("key_hash")).sample(sample, seed=0)
    counts = dict(
        sampled_df.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    threshold = max(counts.pop(None, 0) / max_hot_keys, MIN_SAMPLED_ROWS)
    hot_hashes = [value for value, count in counts.items() if count > threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def transform_with_hot_keys(
    rows: DataFrame, keys: Sequence[str], usual: Transformation, hot: Transformation
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and the cheaper ``usual``, which keeps each key in one task, to the rest."""
    is_hot = hot_key_condition(rows, keys)
    if is_hot is None:
        return usual(rows)
    return usual(rows.where(~is_hot)).unionByName(hot(rows.where(is_hot)))


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_bytes(leaf_nodes.apply(i)) for i in range(leaf_nodes.size()))


def _bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
