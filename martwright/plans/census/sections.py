"""Pivot census outlines into one wide table per section, with a row per area and a column per line."""

import hashlib
import json
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numerals import EXACT_DECIMAL, parse_decimal
from martwright.operators.joins import lookup
from martwright.operators.shaping import stack, create_summary_df
from martwright.plans.census.outline import add_ancestor_chains
from martwright.session import materialize, make_scratch_path
from martwright.sources.delimited import column_name, make_unique_column_names
from martwright.sources.draft import Counts, Draft, Write, replace
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

NAMESPACE = "sections"
SECTION_LAYOUT = "audit.section_layout"
LAYOUT_SCHEMA = "profile string, section string, table_name string, field string, column_name string"
# Fields become columns, so they must be collected to the driver. Exceeding this limit raises an error.
MAX_FIELDS = 100_000


def section_cells(lines: DataFrame) -> DataFrame:
    """Return the ``estimate`` per profile, section, area and field, using the first line for duplicate fields.

    An unindented line starts a section. A line's field is its label path relative to that section heading.
    """
    chains = add_ancestor_chains(lines).where(
        (F.size("chain") > 1) & (F.col("chain")[0].indent == 0)
    )
    section = F.col("chain")[0].label.alias("section")
    field = F.array_join(F.slice("chain.label", 2, F.size("chain")), " > ").alias(
        "field"
    )
    return (
        chains.join(lines, ["area", "profile", "line_no"])
        .groupBy("profile", section, "area", field)
        .agg(F.min_by(parse_decimal(F.col("estimate")), "line_no").alias("estimate"))
    )


def split_sections(draft: Draft, lines: DataFrame) -> Counts:
    """Replace all tables in the ``sections`` namespace. ``audit.section_layout`` maps fields to tables and columns."""
    spark = draft.spark
    cells = materialize(section_cells(lines), "section-cells")
    fields = cells.select("profile", "section", "field").distinct().take(MAX_FIELDS + 1)
    if len(fields) > MAX_FIELDS:
        raise ValueError(
            f"The outlines have over {MAX_FIELDS} different lines, too many to become columns"
        )
    layout = []
    for (profile, section), rows in groupby(sorted(fields), lambda row: row[:2]):
        field_names = [row.field for row in rows]
        columns = make_unique_column_names(["area", *map(column_name, field_names)])[1:]
        layout += [
            (profile, section, _make_table_name(profile, section), *pair)
            for pair in zip(field_names, columns)
        ]
    layout_df = materialize(
        create_summary_df(spark, layout, LAYOUT_SCHEMA).coalesce(1), "section-layout"
    )

    # Partition the rows by table name in a single pass, so that each table scans only its own partition.
    estimates = F.map_from_entries(
        F.collect_list(F.struct("column_name", "estimate"))
    ).alias("estimates")
    rows = (
        lookup(cells, layout_df, ["profile", "section", "field"])
        .groupBy("table_name", "area")
        .agg(estimates)
    )
    scratch_path = make_scratch_path(spark, "section-rows")
    rows.write.parquet(scratch_path, partitionBy="table_name")

    def pivot_section(table: str, columns: list[str]) -> Write:
        section_df = spark.read.schema(rows.drop("table_name").schema).parquet(
            f"{scratch_path}/table_name={table}"
        )
        return replace(
            table,
            section_df.selectExpr(
                "area", *[f"estimates['{name}'] AS `{name}`" for name in columns]
            ),
        )

    draft.tables = {
        name: table
        for name, table in draft.tables.items()
        if not name.startswith(f"{NAMESPACE}.")
    }
    writes = [
        pivot_section(table, [row[4] for row in group])
        for table, group in groupby(layout, lambda row: row[2])
    ]
    draft.write(replace(SECTION_LAYOUT, layout_df), *writes)
    return {"sections": len(writes), "fields": len(layout)}


def read_sections(warehouse: Warehouse) -> DataFrame:
    """Union all section tables into one row per section and area, with sorted ``fields`` and their ``estimates``."""
    snapshot = warehouse.snapshot()
    layout = snapshot.read(SECTION_LAYOUT)
    dfs = [
        create_summary_df(
            warehouse.spark,
            [],
            f"table_name string, area string, estimates array<{EXACT_DECIMAL}>",
        )
    ]
    for table, rows in groupby(sorted(layout.collect()), lambda row: row.table_name):
        estimate_cols = ", ".join(f"`{row.column_name}`" for row in rows)
        dfs.append(
            snapshot.read(table).selectExpr(
                f"'{table}' table_name", "area", f"array({estimate_cols}) estimates"
            )
        )
    fields = F.sort_array(F.collect_list("field")).alias("fields")
    section_metadata = F.broadcast(
        layout.groupBy("table_name", "profile", "section").agg(fields)
    )
    return (
        stack(dfs)
        .join(section_metadata, "table_name")
        .select("profile", "section", "area", "fields", "estimates")
    )


def split_profile_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each census section as a wide table and read back every area's estimates."""
    warehouse = Warehouse.scratch(spark, "sections")
    warehouse.apply(split_sections, read_table(spark, data_dir, "census_profiles"))
    return read_sections(warehouse)


def _make_table_name(profile: str, section: str) -> str:
    """Build a readable table name. A hash suffix disambiguates headings that differ only in case or punctuation."""
    digest = hashlib.sha256(json.dumps([profile, section]).encode()).hexdigest()[:8]
    return f"{NAMESPACE}.{column_name(f'{profile} {section}')[:80]}_{digest}"
