"""End-to-end warehouse refresh, from raw lines to the resolved mart and its report views."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.profiling import count_rows
from martwright.plans.census.profiles import ALL_PROFILES, build_profiles
from martwright.plans.census.staging import (
    to_profile_lines,
    stage_profiles,
    read_staged_profiles,
)
from martwright.plans.epidemic.mart import CASES, LOCATIONS, build_mart
from martwright.plans.epidemic.staging import (
    REJECTED_LINES,
    REPORTS,
    stage_folder,
    stage_lines,
)
from martwright.plans.reports.views import publish_views
from martwright.plans.resolution.merging import (
    RESOLVED_CASES,
    RESOLVED_LOCATIONS,
    merge_entities,
)
from martwright.sources.delimited import read_csv
from martwright.sources.tables import SCHEMAS, read_table
from martwright.sources.warehouse import Warehouse

STAGE_TABLES = {
    "staged": REPORTS,
    "rejected_lines": REJECTED_LINES,
    "locations": LOCATIONS,
    "cases": CASES,
    "resolved_locations": RESOLVED_LOCATIONS,
    "resolved_cases": RESOLVED_CASES,
    "profiles": ALL_PROFILES,
}


def refresh(
    warehouse: Warehouse,
    run_id: str,
    report_lines: DataFrame,
    profile_lines: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Rebuild every table, publish the views, and return the row count of each ``stage``.

    Each stage follows write-audit-publish, and a failed audit aborts the run. Rerunning with the same
    ``run_id`` resumes after the last completed stage; a new ID triggers a full rebuild.
    """
    warehouse.apply(stage_lines, report_lines, change_id=f"{run_id}/staging")
    return _build_from_staging(warehouse, run_id, profile_lines, rules)


def refresh_from_files(
    warehouse: Warehouse, run_id: str, reports: str, census: str, rules: str
) -> DataFrame:
    """Run the same pipeline as ``refresh``, reading the inputs from CSV files.

    ``reports`` and ``census`` are directories, and ``rules`` is a file with the ``profile_rules`` schema.
    """
    warehouse.apply(stage_folder, reports, change_id=f"{run_id}/staging")
    warehouse.apply(stage_profiles, census, change_id=f"{run_id}/census")
    rules_df = read_csv(warehouse.spark, rules, SCHEMAS["profile_rules"])
    return _build_from_staging(
        warehouse, run_id, to_profile_lines(read_staged_profiles(warehouse)), rules_df
    )


def _build_from_staging(
    warehouse: Warehouse, run_id: str, profile_lines: DataFrame, rules: DataFrame
) -> DataFrame:
    warehouse.apply(build_mart, warehouse.read(REPORTS), change_id=f"{run_id}/mart")
    warehouse.apply(merge_entities, change_id=f"{run_id}/resolution")
    locations = warehouse.read(RESOLVED_LOCATIONS)
    warehouse.apply(
        build_profiles, profile_lines, rules, locations, change_id=f"{run_id}/profiles"
    )
    publish_views(warehouse)
    row_counts = count_rows(
        {stage: warehouse.read(table) for stage, table in STAGE_TABLES.items()}
    )
    return row_counts.withColumnRenamed("table_name", "stage")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse from the input tables and return the row count of each stage."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("report_lines", "census_profiles", "profile_rules")
    ]
    return refresh(Warehouse.scratch(spark, "refresh"), "initial", *inputs)
