"""Bulk-load the app store tables from CSV files."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from martwright.operators.profiling import profile_tables
from martwright.operators.quality import check_primary_key, enforce_checks
from martwright.operators.shaping import create_summary_df
from martwright.plans.appstore.tables import TABLE_SCHEMAS, stored
from martwright.sources.delimited import read_csv
from martwright.sources.draft import Counts, Draft, append
from martwright.sources.files import escape_glob_path
from martwright.sources.warehouse import Warehouse

LOADED_FILES = "audit.loaded_files"
_LOADED_FILES_SCHEMA = "table_name string, path string"
_TABLES_WITH_IDS = ("apps", "pricing_plans")


def load_files(
    draft: Draft, files: Mapping[str, str], single_line: Collection[str] = ()
) -> Counts:
    """Create the seven tables if missing and append each table's CSV files, mapping columns by position.

    Previously loaded files are skipped. A duplicate app or plan id fails the entire load. List tables with no
    multiline values in ``single_line`` so that Spark can split their files across tasks.
    """
    for name, schema in TABLE_SCHEMAS.items():
        draft.declare(stored(name), schema)
    draft.declare(LOADED_FILES, _LOADED_FILES_SCHEMA)

    def read_source(name: str, paths: str | list[str]) -> DataFrame:
        return read_csv(
            draft.spark, paths, TABLE_SCHEMAS[name], line_breaks=name not in single_line
        )

    input_files = [
        (name, path)
        for name, folder in files.items()
        for path in read_source(name, folder).inputFiles()
    ]
    new_files = (
        create_summary_df(draft.spark, input_files, _LOADED_FILES_SCHEMA)
        .subtract(draft.read(LOADED_FILES))
        .collect()
    )
    paths = {
        name: [
            escape_glob_path(file.path) for file in new_files if file.table_name == name
        ]
        for name in files
    }
    row_counts = draft.write(
        *[
            append(stored(name), read_source(name, paths[name]))
            for name in files
            if paths[name]
        ],
        append(
            LOADED_FILES,
            create_summary_df(draft.spark, new_files, _LOADED_FILES_SCHEMA),
        ),
    )
    enforce_checks(
        *[
            check_primary_key(f"{name}_id", draft.read(stored(name)), ["id"])
            for name in _TABLES_WITH_IDS
        ]
    )
    return row_counts


def profile_store(warehouse: Warehouse) -> DataFrame:
    """Return row, distinct row and null counts per table, for validating a load against its source."""
    tables = {name: warehouse.read(stored(name)) for name in TABLE_SCHEMAS}
    return profile_tables(tables, "row_count", "distinct_rows", "null_count")
