"""Range partitioning helpers and a sort-merge join of keys to their matching prefixes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.skew import get_shuffle_partitions

# Ranges are hash-partitioned, so each partition needs several to balance the load.
RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 10
MAX_BOUND_BYTES = 1024
# Sentinel bytes: neither occurs in UTF-8, and both sort after every byte that does.
END_OF_KEY, END_OF_INTERVAL = b"\xfe", b"\xff"


def compute_range_bounds(keys: DataFrame) -> list:
    """Return sorted bounds that split a single-column DataFrame into roughly equal ranges, a few per shuffle partition."""
    sample_size = (
        SAMPLES_PER_RANGE * RANGES_PER_PARTITION * get_shuffle_partitions(keys)
    )
    sample = keys.sample(min(sample_size / max(keys.count(), 1), 1.0), seed=0).collect()
    return sorted(
        {key for [key] in sorted(sample)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]}
    )


def range_index(key: Column, bounds: Sequence) -> Column:
    """Count the ascending ``bounds`` that are less than ``key``, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.lit(list(bounds))
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds_array, acc + step - 1) < key, acc + step
        ).otherwise(acc),
    )


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``row`` of ``points`` with a ``stack`` of the ``value`` of every matching prefix, shortest first.

    Both DataFrames have a binary ``key``, which must be unique in ``prefixes``. The keys that start with a prefix form
    an interval, and any two such intervals are nested or disjoint. A single sweep over the sorted points and interval
    endpoints can therefore track the open intervals on a stack.

    The key space is split into ranges that are swept in parallel, and each interval is replicated to every range it
    overlaps. Nothing is broadcast, so the number of prefixes is unbounded. Point keys are salted with a hash of their
    row, so even a single hot key is spread across ranges.
    """
    salt = F.hash("row").cast("string").cast("binary")
    points = points.select(F.concat("key", F.lit(END_OF_KEY), salt).alias("key"), "row")
    keys = points.select("key").union(prefixes.select("key"))
    bounds = compute_range_bounds(keys.select(F.substring("key", 1, MAX_BOUND_BYTES)))

    start_key = F.col("key")
    end_key = F.concat("key", F.lit(END_OF_INTERVAL))
    range_ids = F.sequence(range_index(start_key, bounds), range_index(end_key, bounds))
    endpoints = [
        F.struct(key.alias("key"), F.lit(step).alias("step"))
        for key, step in ((start_key, 1), (end_key, -1))
    ]
    interval_events = prefixes.withColumn("range_no", F.explode(range_ids)).select(
        "range_no", "value", F.inline(F.array(*endpoints))
    )
    point_events = points.withColumns(
        {"range_no": range_index(F.col("key"), bounds), "step": F.lit(0)}
    )

    running_window = (
        Window.partitionBy("range_no")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        interval_events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    # Each stack level holds the value most recently pushed at that depth.
    pushed_values = [
        F.when((F.col("step") == 1) & (F.col("depth") == level + 1), F.col("value"))
        for level in range(max_depth)
    ]
    levels = F.array(
        *[
            F.last(value, ignorenulls=True).over(running_window)
            for value in pushed_values
        ]
    )
    events = (
        interval_events.unionByName(point_events, allowMissingColumns=True)
        .withColumn("depth", depth)
        .withColumn("levels", levels)
    )
    return events.where("step = 0").select(
        "row", F.slice("levels", 1, F.col("depth")).alias("stack")
    )
