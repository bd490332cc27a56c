"""File stream sources and a ``foreachBatch`` sink that runs warehouse jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.draft import Counts, Draft
from martwright.sources.tables import SCHEMAS
from martwright.sources.warehouse import Warehouse


def read_file_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, using the declared schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True
    ).parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    job: Callable[[Draft, DataFrame], Counts],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``job`` to every micro-batch, resuming from the checkpoint for ``name``.

    The query stops after processing all available data, unless a trigger ``interval`` such as ``"5 minutes"`` is
    given. The checkpoint is stored inside the warehouse to keep batch ids and tables in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.apply(job, batch_df, change_id=f"stream/{name}", sequence=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=warehouse.root.path(f"_streams/{name}"))
