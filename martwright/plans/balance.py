"""Row count reconciliation for each cleaning step. No tables are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.shaping import stack
from martwright.plans.epidemic.mart import (
    CASE_KEY,
    build_deduplicated_facts,
    remap_location_ids,
    union_seasons,
    find_rejected_reports,
)
from martwright.plans.resolution.merging import resolve_dimension
from martwright.sources.tables import read_table

ROW_OUTCOMES = ["kept", "merged", "quarantined"]


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.count("*").alias(alias))


def _count_kept_and_merged(keys: DataFrame, count_col: str) -> DataFrame:
    return keys.select(
        F.count("*").alias("kept"), F.sum(F.col(count_col) - 1).alias("merged")
    )


def reconcile_row_counts(
    reports: DataFrame, locations: DataFrame, cases: DataFrame
) -> DataFrame:
    """Count the kept, merged and quarantined rows per ``step`` and check that they sum to ``rows_in``."""
    unioned_reports = union_seasons(reports)
    survivors, crosswalk = resolve_dimension(locations)
    step_counts = {
        "build_facts": [
            _count(reports, "rows_in"),
            _count_kept_and_merged(
                build_deduplicated_facts(unioned_reports), "versions"
            ),
            _count(find_rejected_reports(unioned_reports), "quarantined"),
        ],
        "resolve_locations": [
            _count(locations, "rows_in"),
            _count(survivors, "kept"),
            _count(crosswalk, "merged"),
        ],
        "resolve_facts": [
            _count(cases, "rows_in"),
            _count_kept_and_merged(
                remap_location_ids(cases, crosswalk).groupBy(CASE_KEY).count(), "count"
            ),
        ],
    }
    return (
        stack(
            count_df.withColumn("step", F.lit(step))
            for step in step_counts
            for count_df in step_counts[step]
        )
        .fillna(0)
        .groupBy("step")
        .agg(*[F.sum(name).alias(name) for name in ["rows_in", *ROW_OUTCOMES]])
        .withColumn("passed", F.col("rows_in") == sum(map(F.col, ROW_OUTCOMES)))
    )


def audit_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the fact build and duplicate merges to detect lost rows."""
    return reconcile_row_counts(
        *[
            read_table(spark, data_dir, name)
            for name in ("daily_reports", "locations", "cases")
        ]
    )
