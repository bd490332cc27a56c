"""Streaming ingestion of report files, using the same rules and staging tables as the batch load."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.epidemic.staging import LINES, stage_lines
from martwright.sources.draft import Counts, Draft, append
from martwright.sources.lines import number_lines, with_file_positions
from martwright.sources.warehouse import Warehouse
from martwright.streaming.arrivals import start_foreach_batch

append_lines = partial(stage_lines, write=append)


def start_lines_stream(
    lines_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that stages a stream of numbered lines."""
    return start_foreach_batch(
        lines_df, warehouse, "report_lines", append_lines, interval
    )


def start_folder_stream(
    path: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that stages the CSV files arriving under ``path``."""

    def append_files(draft: Draft, batch_df: DataFrame) -> Counts:
        return append_lines(draft, number_lines(batch_df))

    text_df = with_file_positions(
        warehouse.spark.readStream.text(path, recursiveFileLookup=True)
    )
    return start_foreach_batch(
        text_df, warehouse, "report_files", append_files, interval
    )


def line_account(warehouse: Warehouse) -> DataFrame:
    """Count the lines staged so far by file and outcome."""
    lines_df = warehouse.read(LINES, or_empty="file_name string, outcome string")
    return lines_df.groupBy("file_name", "outcome").agg(
        F.count("*").alias("line_count")
    )
