"""Publish reports as catalog views that stay current when the mart's tables are overwritten."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.shaping import stack
from martwright.plans.census.profiles import (
    ALL_PROFILES,
    select_profile_rows,
    read_classified_lines,
)
from martwright.plans.epidemic.mart import CASES, LOCATIONS, replace_by_month
from martwright.plans.reports import apportioning
from martwright.plans.reports.factors import month_sql
from martwright.plans.resolution.merging import (
    RESOLVED_CASES,
    RESOLVED_LOCATIONS,
    resolve_mart,
)
from martwright.session import run_in_parallel
from martwright.sources.draft import Counts, Draft, replace
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

VIEWS = {
    "affected_by_rent_burden": apportioning.AFFECTED_BY_RENT_BURDEN,
    "deaths_by_ancestry": apportioning.DEATHS_BY_ANCESTRY,
    "state_affected_by_rent": apportioning.STATE_AFFECTED_BY_RENT,
    "confirmed_by_education": apportioning.CONFIRMED_BY_EDUCATION,
    "deaths_by_age": apportioning.DEATHS_BY_AGE,
}
FACT_TABLES = (CASES, RESOLVED_CASES)


def store_report_tables(draft: Draft, tables: Mapping[str, DataFrame]) -> Counts:
    """Overwrite the given source tables of the views, partitioning fact tables by month."""
    return draft.write(
        *[
            (replace_by_month if name in FACT_TABLES else replace)(name, tables[name])
            for name in tables
        ]
    )


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the five views in the database ``<warehouse name>_reports``.

    Views read only the month partitions they need. Fact tables not partitioned by month also work, but are
    scanned in full.
    """
    derived_columns = {
        table: {"month": month_sql("last_update")} for table in FACT_TABLES
    }
    warehouse.expose(
        ALL_PROFILES,
        LOCATIONS,
        RESOLVED_LOCATIONS,
        *FACT_TABLES,
        derived=derived_columns,
    )
    warehouse.create_views(
        {
            f"reports.{name}": report.sql.format(
                profiles=warehouse.catalog_name(ALL_PROFILES),
                cases=warehouse.catalog_name(
                    RESOLVED_CASES if report.resolved else CASES
                ),
                locations=warehouse.catalog_name(
                    RESOLVED_LOCATIONS if report.resolved else LOCATIONS
                ),
            )
            for name, report in VIEWS.items()
        }
    )


def read_views(warehouse: Warehouse) -> DataFrame:
    """Return the union of all five views as ``view_name``, ``label`` and ``estimated_value``."""

    def read_view(name: str) -> DataFrame:
        return warehouse.spark.table(warehouse.catalog_name(f"reports.{name}")).select(
            F.lit(name).alias("view_name"),
            "label",
            F.col(VIEWS[name].column).alias("estimated_value"),
        )

    return stack(run_in_parallel(warehouse.spark, read_view, VIEWS))


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reports' source tables, publish the views and return their rows."""
    locations = read_table(spark, data_dir, "locations")
    cases = read_table(spark, data_dir, "cases")
    resolved_locations, resolved_cases = resolve_mart(locations, cases)
    warehouse = Warehouse.scratch(spark, "views")
    warehouse.apply(
        store_report_tables,
        {
            ALL_PROFILES: select_profile_rows(read_classified_lines(spark, data_dir)),
            CASES: cases,
            LOCATIONS: locations,
            RESOLVED_CASES: resolved_cases,
            RESOLVED_LOCATIONS: resolved_locations,
        },
    )
    publish_views(warehouse)
    return read_views(warehouse)
