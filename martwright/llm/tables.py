"""Helpers to read, filter and enrich corpus tables while preserving their other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.skew import fits_broadcast, repartition_small_input
from martwright.session import materialize

# Each cell holds 64 bits.
BITMAP_CELLS = 1 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id, for operators that reference rows by id.

    Among duplicates, the row with the greatest ``content_col`` is kept. The common case of unique ids only costs a
    scan of the id column.
    """
    non_null = rows.where(F.col(key).isNotNull())
    if non_null.groupBy(key).count().where("count > 1").isEmpty():
        return non_null
    packed = non_null.select(key, content_col, F.struct("*").alias("row"))
    return (
        packed.groupBy(key)
        .agg(F.max_by("row", F.struct(content_col, F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def exclude_ids(documents: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``unwanted``, preserving column order."""
    return join_by_id(
        documents, materialize(unwanted.select("doc_id"), "unwanted-ids"), "anti"
    ).select("row.*")


def expand_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a column, overwriting any column of the same name."""
    return unpack_structs(
        repartition_small_input(rows).select(
            F.struct("*").alias("row"), fields.alias("added")
        )
    )


def join_by_id(
    documents: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Left or anti join to materialized ``annotations``, packing the documents into ``row`` to avoid name collisions.

    Documents that are known to have no match bypass the join, so their text is not shuffled.
    """
    packed = documents.select("doc_id", F.struct("*").alias("row"))
    if fits_broadcast(annotations):
        return packed.join(F.broadcast(annotations), "doc_id", how)
    candidates, unmatched = split_by_ids(packed, annotations)
    return candidates.join(annotations, "doc_id", how).unionByName(
        unmatched, allowMissingColumns=True
    )


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``doc_id`` may be in the materialized table ``ids`` and those definitely not in it.

    A bounded-size bitmap filter avoids shuffling the rows. If there are enough ids to saturate it, all rows are
    returned as possible matches.
    """
    if ids.count() > 64 * BITMAP_CELLS:
        return rows, rows.limit(0)
    cell = F.pmod(F.xxhash64(F.expr("bigint(doc_id) >> 6")), F.lit(BITMAP_CELLS))
    bit = F.expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = ids.groupBy(cell.alias("_cell")).agg(F.bit_or(bit).alias("_bits"))
    joined = rows.join(F.broadcast(bitmap), cell == F.col("_cell"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit) != 0
    return joined.where(is_set).select(rows.columns), joined.where(~is_set).select(
        rows.columns
    )


def unpack_structs(packed: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs into columns. Fields of ``added`` take precedence on name collisions."""
    added_names = {name.lower() for name in packed.schema["added"].dataType.names}
    retained_names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return packed.select(
        *[F.col("row")[name].alias(name) for name in retained_names], "added.*"
    )
