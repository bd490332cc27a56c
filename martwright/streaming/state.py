"""Streaming state tables with one row per key, partitioned into buckets by the hash of the key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.operators.skew import Transformation
from martwright.sources.draft import Draft, Write, replace, replace_partitions
from martwright.sources.warehouse import Warehouse

_BUCKET_COLUMN_PREFIX = "bucket_of_"


def read_state(tables: Warehouse | Draft, table: str, schema: str) -> DataFrame:
    """Return the current state, or an empty DataFrame before the first batch."""
    return tables.read(table, or_empty=schema).select(StructType.fromDDL(schema).names)


def merge_into_state(
    draft: Draft,
    table: str,
    batch_df: DataFrame,
    key: str,
    combine: Transformation,
    buckets: int | None,
) -> Write:
    """Build a write that merges a batch into the state, reading and rewriting only the affected buckets.

    ``combine`` must reduce its input to one row per key. The bucket count is fixed when the table is created:
    ``buckets`` if given, otherwise one per cluster core.
    """
    stored_table = draft.tables.get(table)
    bucket_col = (
        stored_table
        and stored_table.partition_by
        or f"{_BUCKET_COLUMN_PREFIX}{buckets or draft.spark.sparkContext.defaultParallelism}"
    )
    buckets = int(bucket_col.removeprefix(_BUCKET_COLUMN_PREFIX))
    bucket_id = F.pmod(F.hash(key), F.lit(buckets))

    def combine_and_bucket(df: DataFrame) -> DataFrame:
        # Spark's hash partitioning uses the same hash function, so each task writes one bucket.
        return combine(df).repartition(buckets, key).withColumn(bucket_col, bucket_id)

    if not (stored_table and stored_table.partition_by):
        return replace(
            table,
            combine_and_bucket(
                draft.read(table, or_empty=batch_df.schema).unionByName(batch_df)
            ),
            bucket_col,
        )
    affected_buckets = [
        value for [value] in batch_df.select(bucket_id).distinct().collect()
    ]
    existing_df = draft.read(table, partitions=affected_buckets).drop(bucket_col)
    return replace_partitions(
        table, combine_and_bucket(existing_df.unionByName(batch_df))
    )
