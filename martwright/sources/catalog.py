"""Register stored tables and reports as views in the Spark SQL catalog."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from martwright.session import run_in_parallel
from martwright.sources.draft import StoredTable
from martwright.sources.files import Folder


def create_views(spark: SparkSession, root: Folder, views: Mapping[str, str]) -> None:
    """Create or replace views from a mapping of ``database.view`` to SQL, creating any missing databases."""
    for database in {name.partition(".")[0] for name in views}:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {root.path(f'_catalog/{database}')!r}"
        )
    run_in_parallel(
        spark,
        spark.sql,
        [f"CREATE OR REPLACE VIEW {name} AS {sql}" for name, sql in views.items()],
    )


def build_select_sql(
    root: Folder, table: StoredTable, derived_columns: Mapping[str, str]
) -> str:
    """Build a query for a table's current rows. A view defined on it can switch versions in a single statement."""
    missing_columns = [
        f"{sql} AS `{name}`"
        for name, sql in derived_columns.items()
        if name not in table.schema.names
    ]
    scan_sql = _build_scan_sql(root, table)
    return (
        f"SELECT *, {', '.join(missing_columns)} FROM ({scan_sql})"
        if missing_columns
        else scan_sql
    )


def _build_scan_sql(root: Folder, table: StoredTable) -> str:
    casts = []
    for field in table.schema:
        source = f"`{field.name}`" if table.folders else "NULL"
        casts.append(
            f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    if not table.folders:
        return f"SELECT {', '.join(casts)} WHERE false"
    options = (
        f"WITH (basePath = {root.path(table.base)!r})" if table.partition_by else ""
    )
    return f"SELECT {', '.join(casts)} FROM {table.format}.`{root.path(_get_scan_path(root, table))}` {options}"


def _get_scan_path(root: Folder, table: StoredTable) -> str:
    """Return the path to scan, avoiding a glob where possible because Spark logs a stack trace for each one."""
    if len(table.folders) == 1:
        return table.folders[0]
    load_dir = min(table.loads)
    if table.folders == root.matching(f"{load_dir}/*=*"):
        return load_dir
    return f"{table.base}/{{{','.join(folder.removeprefix(f'{table.base}/') for folder in table.folders)}}}"
