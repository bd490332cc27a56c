"""Helpers for running Python and NumPy code over Arrow batches in bounded-size chunks.

With long texts, Spark's default batches use several hundred megabytes of off-heap memory per task. Building any of
these UDFs therefore lowers the batch size limit for the whole session, unless it is already configured. The limit
does not affect results.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# A task's working memory is proportional to the chunk size, or to its longest text, since texts are never split.
CHUNK_BYTES = 1 << 18
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def iter_chunks(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    """Yield chunks of the columns as Python lists. Null strings become empty, and invalid UTF-8 is replaced."""
    columns = [
        column.cast(pa.string()) if pa.types.is_null(column.type) else column
        for column in columns
    ]
    row_sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        for texts in filter(_is_string_column, columns)
    )
    for row_slice in iter_chunk_slices(row_sizes):
        yield [_values(column[row_slice]) for column in columns]


def iter_chunk_slices(row_sizes: Sequence[int]) -> Iterator[slice]:
    """Split rows into consecutive slices of roughly ``CHUNK_BYTES``, given the size of each row."""
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(row_sizes)])


def iter_list_chunks(lists: pa.ListArray) -> Iterator[pa.ListArray]:
    """Split an array-of-structs column into chunks, sized by the structs' last field, which must be binary."""
    byte_offsets = np.append(
        0, pc.binary_length(lists.flatten().flatten()[-1]).to_numpy().cumsum()
    )
    row_sizes = np.diff(
        byte_offsets[lists.value_lengths().to_numpy().cumsum()], prepend=0
    )
    return (lists[row_slice] for row_slice in iter_chunk_slices(row_sizes))


def per_text(
    func: Callable[..., Sequence], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to chunks of the columns. It must return one value of the DDL type ``return_type`` per row."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*batch: pa.Array) -> pa.Array:
        results = [pa.array(func(*chunk), arrow_type) for chunk in iter_chunks(batch)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return _nondeterministic_udf(apply, data_type)(*columns)


def apply_list_udf(
    func: Callable[[list[tuple]], object], return_type: str, structs: Column | str
) -> Column:
    """Apply ``func`` to each row's array of flat, null-free structs, passed as tuples. ``return_type`` is DDL."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(lists: pa.Array) -> pa.Array:
        fields = [
            field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
        ]
        ends = np.cumsum(lists.value_lengths().fill_null(0)).tolist()
        row_slices = map(slice, [0, *ends], ends)
        return pa.array(
            [
                func(list(zip(*(field[row].tolist() for field in fields))))
                for row in row_slices
            ],
            arrow_type,
        )

    return _nondeterministic_udf(apply, data_type)(structs)


def apply_batched_list_udf(
    func: Callable[[pa.ListArray], Sequence], return_type: str, structs: Column | str
) -> Column:
    """Apply ``func`` to each ``iter_list_chunks`` chunk, producing one value of DDL type ``return_type`` per row."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(lists: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type) for chunk in iter_list_chunks(lists)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return _nondeterministic_udf(apply, data_type)(structs)


def flat_map_texts(
    texts_df: DataFrame, func: Callable[[list[str]], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Map each (id, text) row of ``texts_df`` to zero or more output rows.

    ``func`` takes a chunk of texts and yields batches of columns. The first column holds the index of each row's
    source text within the chunk, and is replaced with that text's id.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, chunk in iter_chunks(batch.columns):
                for text_idx, *columns in func(chunk):
                    if len(text_idx):
                        yield pa.record_batch(
                            [np.array(ids)[text_idx], *columns], schema=arrow_schema
                        )

    set_default_batch_limit(texts_df.sparkSession)
    return texts_df.mapInArrow(apply, schema)


def set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _nondeterministic_udf(func: Callable, data_type: DataType) -> Callable[..., Column]:
    """Create a nondeterministic Arrow UDF, so Spark does not inline and rerun it in every filter on its result."""
    set_default_batch_limit(SparkSession.active())
    return F.arrow_udf(func, data_type).asNondeterministic()


def _is_string_column(column: pa.Array) -> bool:
    return pa.types.is_string(column.type) or pa.types.is_large_string(column.type)


def _values(column: pa.Array) -> list:
    if _is_string_column(column):
        return [
            (text or b"").decode(errors="replace")
            for text in column.cast(pa.binary()).to_pylist()
        ]
    return column.to_pylist()
