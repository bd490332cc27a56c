"""Export a set of related tables as CSV and restore them as a database."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.profiling import profile_tables
from martwright.operators.quality import reconcile_row_counts
from martwright.session import run_in_parallel
from martwright.sources.delimited import read_csv, write_csv
from martwright.sources.draft import Counts, Draft, replace
from martwright.sources.files import Folder
from martwright.sources.warehouse import Warehouse

TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")

# Lists each exported table's schema, row count and whether its values contain line breaks. It is written last, so it
# also serves as the export's success marker.
MANIFEST_FILE = "contents.json"


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each table as CSV to ``<folder>/<name>/``, then write the ``contents.json`` manifest."""
    export_dir = Folder(spark, folder)
    write_stats = run_in_parallel(
        spark, lambda name: write_csv(tables[name], export_dir.path(name)), tables
    )
    manifest = {
        name: {"schema": df.schema.toDDL(), **stats._asdict()}
        for (name, df), stats in zip(tables.items(), write_stats)
    }
    export_dir.create_text(MANIFEST_FILE, json.dumps(manifest, indent=2))


def import_tables(draft: Draft, folder: str, database: str) -> Counts:
    """Overwrite ``<database>.<name>`` for each exported table, failing if any row count differs from the manifest."""
    export_dir = Folder(draft.spark, folder)
    manifest = json.loads(export_dir.read_text(MANIFEST_FILE))
    tables = {
        name: read_csv(
            draft.spark,
            export_dir.path(name),
            entry["schema"],
            entry.get("line_breaks", True),
        )
        for name, entry in manifest.items()
    }
    write_counts = draft.write(
        *[replace(f"{database}.{name}", df) for name, df in tables.items()]
    )
    for name, entry in manifest.items():
        reconcile_row_counts(
            f"exported rows of {name}",
            entry["row_count"],
            imported=write_counts[f"{database}.{name}"],
        )
    return write_counts


def restore_database(
    warehouse: Warehouse, folder: str, database: str = "sales"
) -> DataFrame:
    """Import an export, register it in the catalog, and return each table's column, row, key and null counts."""
    tables = warehouse.apply(import_tables, folder, database)
    warehouse.expose(*tables)
    imported = {table.partition(".")[2]: warehouse.read(table) for table in tables}
    return profile_tables(
        imported, "column_count", "row_count", "key_count", "null_count"
    )
