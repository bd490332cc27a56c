"""Staged warehouse writes. Each write goes to a new directory and is visible only to its job until published."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.session import run_in_parallel
from martwright.sources.files import Folder

Counts = dict[str, int]

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Write:
    """A pending write to a table named ``namespace.table``."""

    table: str
    rows: DataFrame
    mode: Literal["replace", "append", "replace_partitions"]
    partition_by: str | None = None
    format: str = "parquet"


def replace(table: str, rows: DataFrame, partition_by: str | None = None) -> Write:
    """Create or replace a table, keeping its partitioning by default. ``rows`` may be read from the same table."""
    return Write(table, rows, "replace", partition_by)


def append(table: str, rows: DataFrame, partition_by: str | None = None) -> Write:
    """Append rows without rewriting existing data. Missing columns are filled with null."""
    return Write(table, rows, "append", partition_by)


def replace_partitions(table: str, rows: DataFrame) -> Write:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    return Write(table, rows, "replace_partitions")


def replace_as_json_lines(table: str, rows: DataFrame) -> Write:
    """Like ``replace``, but write JSON Lines, for manual inspection and tools that cannot read Parquet."""
    return Write(table, rows, "replace", format="json")


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and storage locations. ``base`` and ``folders`` are relative to the warehouse root."""

    schema_json: dict
    base: str
    folders: list[str]
    partition_by: str | None = None
    format: str = "parquet"

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)

    @property
    def loads(self) -> set[str]:
        """The top-level directory of each write that the table references."""
        return {
            "/".join(folder.split("/")[: self.base.count("/") + 2])
            for folder in self.folders
        }


class Draft:
    """A snapshot of the published tables, overlaid with the staged writes of one running job."""

    def __init__(
        self, spark: SparkSession, root: Folder, tables: Mapping[str, StoredTable]
    ):
        self.spark = spark
        self.tables = dict(tables)
        self._root = root

    def read(
        self,
        name: str,
        or_empty: StructType | str | None = None,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with schema ``or_empty`` if given, else raise.

        Pass ``partitions`` to prune a partitioned table to those values; other partitions are never listed.
        """
        if name not in self.tables:
            if or_empty is None:
                raise KeyError(f"No table {name} in {self._root.location}")
            return self.spark.read.schema(or_empty).parquet().limit(0)
        table = self.tables[name]
        folders = table.folders
        if table.partition_by and partitions is not None:
            partition_values = {
                NULL_PARTITION if value is None else str(value) for value in partitions
            }
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        reader = self.spark.read.format(table.format).schema(table.schema)
        paths = [self._root.path(folder) for folder in folders]
        if table.partition_by and paths:
            return reader.load(paths, basePath=self._root.path(table.base)).select(
                table.schema.names
            )
        return reader.load(paths)

    def declare(self, name: str, schema: str) -> None:
        """Create an empty table if it does not already exist."""
        self.tables.setdefault(
            name,
            StoredTable(
                StructType.fromDDL(schema).jsonValue(), _get_base_path(name), []
            ),
        )

    def write(self, *writes: Write) -> Counts:
        """Run writes to distinct tables concurrently and return the number of rows written to each."""
        if len({write.table for write in writes}) < len(writes):
            raise ValueError("Two writes to one table need two calls")
        results = dict(
            zip(
                [write.table for write in writes],
                run_in_parallel(self.spark, self._write, writes),
            )
        )
        self.tables |= {name: table for name, (table, _) in results.items()}
        return {name: row_count for name, (_, row_count) in results.items()}

    def name_partitions(
        self, name: str, source: str, values: Collection[str], columns: Sequence[str]
    ) -> None:
        """Register partitions of ``source`` as a separate table, so that one write can populate several tables."""
        table = self.tables[source]
        schema = table.schema
        self.tables[name] = StoredTable(
            StructType([schema[column] for column in columns]).jsonValue(),
            table.base,
            [
                folder
                for folder in table.folders
                if _parse_partition_value(folder) in values
            ],
            table.partition_by if table.partition_by in columns else None,
            table.format,
        )

    def _write(self, write: Write) -> tuple[StoredTable, int]:
        existing = self.tables.get(write.table)
        if write.mode == "replace_partitions" and not (
            existing and existing.partition_by
        ):
            raise ValueError(f"{write.table} is not a partitioned table")
        if existing and write.mode != "replace":
            target, rows = existing, _align_to_schema(write, existing.schema)
        else:
            target, rows = _make_empty_table(write, existing), write.rows

        load_dir = f"{target.base}/load={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.save(
            self._root.path(load_dir),
            target.format,
            partitionBy=target.partition_by,
            ignoreNullFields=False,
        )
        if not observation.get["rows"]:
            return target, 0

        new_folders = (
            self._root.matching(f"{load_dir}/{target.partition_by}=*")
            if target.partition_by
            else [load_dir]
        )
        overwritten = (
            set(map(_parse_partition_value, new_folders))
            if write.mode == "replace_partitions"
            else ()
        )
        folders = [
            folder
            for folder in target.folders
            if _parse_partition_value(folder) not in overwritten
        ] + new_folders
        table = StoredTable(
            target.schema_json, target.base, folders, target.partition_by, target.format
        )
        return table, observation.get["rows"]


def compact(draft: Draft, table: str) -> Counts:
    """Rewrite a table to compact the small files left by repeated appends."""
    partition_by = draft.tables[table].partition_by
    return draft.write(
        replace(
            table, draft.read(table).hint("rebalance", *filter(None, [partition_by]))
        )
    )


def _get_base_path(table: str) -> str:
    return table.replace(".", "/")


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _make_empty_table(write: Write, existing: StoredTable | None) -> StoredTable:
    inherited_partition_by = (
        existing.partition_by
        if existing and existing.partition_by in write.rows.columns
        else None
    )
    schema = write.rows.schema.toNullable()
    return StoredTable(
        schema.jsonValue(),
        _get_base_path(write.table),
        [],
        write.partition_by or inherited_partition_by,
        write.format,
    )


def _align_to_schema(write: Write, schema: StructType) -> DataFrame:
    input_columns = write.rows.columns
    if unknown_columns := [name for name in input_columns if name not in schema.names]:
        raise ValueError(f"{write.table} has no column {', '.join(unknown_columns)}")
    return write.rows.select(
        "*",
        *[
            F.lit(None).alias(name)
            for name in schema.names
            if name not in input_columns
        ],
    ).to(schema)
