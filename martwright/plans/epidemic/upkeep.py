"""Idempotent maintenance operations on the stored mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.changes import delete_where
from martwright.operators.dedupe import keep_greatest
from martwright.operators.quality import (
    check_unique,
    count_key_references,
    enforce_checks,
)
from martwright.plans.epidemic.mart import (
    CASE_KEY,
    CASES,
    LOCATIONS,
    MEASURES,
    PLACEHOLDER_COUNTRY,
)
from martwright.sources.draft import Counts, Draft, append, replace
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse


def deduplicate_facts(cases: DataFrame) -> DataFrame:
    """Keep the row with the greatest ``MEASURES`` per location and timestamp. Null location IDs compare as equal."""
    return keep_greatest(cases, CASE_KEY, MEASURES)


def dedupe_facts(draft: Draft) -> Counts:
    """Remove duplicates and superseded revisions from the fact table."""
    row_counts = draft.write(replace(CASES, deduplicate_facts(draft.read(CASES))))
    enforce_checks(check_unique("cases_primary_key", draft.read(CASES), CASE_KEY))
    return {"kept": row_counts[CASES]}


def delete_impossible_facts(draft: Draft) -> Counts:
    """Delete facts with a negative active case count."""
    cases = draft.read(CASES)
    row_counts = draft.write(replace(CASES, delete_where(cases, F.col("active") < 0)))
    return {"deleted": cases.count() - row_counts[CASES]}


def add_placeholder_locations(draft: Draft, cases: DataFrame) -> Counts:
    """Insert a location with country ``Unknown`` for each orphaned ID in ``cases``, so that joins retain its facts."""
    orphaned_ids = (
        count_key_references(cases, "location_id", draft.read(LOCATIONS), "id")
        .where(~F.col("found"))
        .dropna()
    )
    placeholders = orphaned_ids.select(
        F.col("location_id").alias("id"), F.lit(PLACEHOLDER_COUNTRY).alias("country")
    )
    return {"inserted": draft.write(append(LOCATIONS, placeholders))[LOCATIONS]}


def dedupe_case_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scratch copy of the fact table, deduplicated to one row per location and timestamp."""
    warehouse = Warehouse.scratch(spark, "dedupe")
    warehouse.store({CASES: read_table(spark, data_dir, "cases")})
    warehouse.apply(dedupe_facts)
    return warehouse.read(CASES)


def delete_negative_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scratch copy of the fact table after deleting rows with a negative active case count."""
    warehouse = Warehouse.scratch(spark, "negative_active")
    warehouse.store({CASES: read_table(spark, data_dir, "cases")})
    warehouse.apply(delete_impossible_facts)
    return warehouse.read(CASES)


def insert_placeholder_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scratch copy of the location dimension with a placeholder for each orphaned location ID in the facts."""
    warehouse = Warehouse.scratch(spark, "placeholders")
    warehouse.store({LOCATIONS: read_table(spark, data_dir, "locations")})
    warehouse.apply(add_placeholder_locations, read_table(spark, data_dir, "cases"))
    return warehouse.read(LOCATIONS)
