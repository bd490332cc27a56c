"""Read and write CSV files with headers, using options that round-trip values losslessly."""

import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Escape quotes by doubling them, preserve surrounding whitespace, and keep microsecond precision in timestamps.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so this limits the work of a single read task.
ROWS_PER_FILE = 1_000_000


class WrittenFiles(NamedTuple):
    row_count: int
    line_breaks: bool  # whether any value contains a line break


def write_csv(df: DataFrame, path: str) -> WrittenFiles:
    """Write CSV files to a new directory, with nulls as empty fields and empty strings as ``""``."""
    row_text = F.concat_ws(
        "",
        *[df[i] for i, (_, data_type) in enumerate(df.dtypes) if data_type == "string"],
    )
    has_line_breaks = F.count_if(row_text.contains("\n") | row_text.contains("\r")) > 0
    observation = Observation()
    writer = df.observe(
        observation,
        F.count("*").alias("row_count"),
        has_line_breaks.alias("line_breaks"),
    ).write
    writer.options(
        **_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    return WrittenFiles(**observation.get)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files by column position, skipping each header. A malformed row fails the load.

    Pass ``line_breaks=False`` if no value contains a line break, so that large files can be split across tasks.
    """
    # Spark reads both an empty field and "" as null, unless nullValue is a string that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=line_breaks,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
    return reader.schema(schema).csv(paths)


def read_csv_by_header(
    spark: SparkSession,
    paths: str | list[str],
    infer_types: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files that share a layout, deriving column names from the header. Empty strings become null."""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=line_breaks,
        enforceSchema=False,
        inferSchema=infer_types,
    )
    df = reader.csv(paths)
    return df.toDF(*[column_name(header) for header in df.columns])


def make_unique_column_names(names: Iterable[str]) -> list[str]:
    """Make column names unique by appending the 1-based position to any empty or duplicate name."""
    seen = {}
    for position, name in enumerate(names, 1):
        while not name or name in seen:
            name = f"{name}_{position}"
        seen[name] = position
    return list(seen)


def column_name(header: str) -> str:
    """Normalize a header to a column name.

    For example, ``'United States!!Estimate'`` becomes ``united_states__estimate`` and ``' Label '`` becomes ``label``.
    """
    return re.sub("[^A-Za-z0-9]", "_", header).strip("_").lower()
