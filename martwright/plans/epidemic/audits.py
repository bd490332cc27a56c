"""Data quality audits for the mart's keys. Violations are reported and never raise an error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import month_start
from martwright.operators.dedupe import keep_best_with_ties
from martwright.operators.joins import lookup
from martwright.operators.quality import check_foreign_key, check_not_null, check_unique
from martwright.operators.shaping import stack
from martwright.operators.skew import measured
from martwright.plans.epidemic.mart import CASE_KEY
from martwright.sources.draft import Counts, Draft, replace
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

DUPLICATE_KEYS = "audit.duplicate_case_keys"
DUPLICATE_ROWS = "audit.duplicate_case_rows"

# Sketches with 2^14 entries are exact up to that cardinality and have a standard error of 0.8% above it.
SKETCH_BITS = 14
SKETCH_MERGE_GROUPS = 256


def check_keys(locations: DataFrame, cases: DataFrame) -> DataFrame:
    """Check both tables for null and duplicate keys, and the facts for orphaned location ids."""
    return stack(
        [
            check_not_null("locations_id_not_null", locations, "id"),
            check_unique("locations_primary_key", locations, ["id"]),
            check_not_null("cases_location_not_null", cases, "location_id"),
            check_unique("cases_primary_key", cases, CASE_KEY),
            check_foreign_key(
                "cases_foreign_key", cases, "location_id", locations, "id"
            ),
        ]
    )


def summarize_case_keys(cases: DataFrame) -> DataFrame:
    """Summarize the rows per key. ``distinct_versions`` is 1 for exact duplicates and higher for revisions."""
    version_counts = cases.groupBy(cases.columns).count()
    return version_counts.groupBy(CASE_KEY).agg(
        F.sum("count").alias("duplicate_cases"),
        F.count("*").alias("distinct_versions"),
        F.min("confirmed").alias("min_confirmed"),
        F.max("confirmed").alias("max_confirmed"),
    )


def estimate_key_cardinality(cases: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and the estimates ``approx_locations`` and ``approx_keys`` per ``month``.

    Uses theta sketches because, unlike Spark's HLL sketches, they do not depend on input order.
    Partial sketches are merged in two stages so that a skewed month does not overload a single task.
    """
    month = month_start(F.col("last_update")).alias("month")
    partial_sketches = cases.groupBy(
        month, F.spark_partition_id() % SKETCH_MERGE_GROUPS
    ).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg("location_id", SKETCH_BITS).alias("locations"),
        F.theta_sketch_agg(F.xxhash64(*CASE_KEY), SKETCH_BITS).alias("keys"),
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(
            f"approx_{name}"
        )
        for name in ("locations", "keys")
    ]
    return partial_sketches.groupBy("month").agg(
        F.sum("rows").alias("row_count"), *estimates
    )


def report_duplicates(draft: Draft, cases: DataFrame) -> Counts:
    """Write all rows that have a duplicate key, plus a summary per duplicate key."""
    duplicate_keys = measured(
        cases.groupBy(CASE_KEY).count().where("count > 1").select(CASE_KEY)
    )
    row_counts = draft.write(
        replace(
            DUPLICATE_ROWS,
            lookup(cases, duplicate_keys, CASE_KEY, "semi", nulls_match=True),
        )
    )
    return row_counts | draft.write(
        replace(DUPLICATE_KEYS, summarize_case_keys(draft.read(DUPLICATE_ROWS)))
    )


def audit_mart_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the mart for null keys, duplicate keys and orphaned facts."""
    return check_keys(
        read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "cases")
    )


def duplicate_case_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate fact keys, ordered by row count descending."""
    warehouse = Warehouse.scratch(spark, "duplicates")
    warehouse.apply(report_duplicates, read_table(spark, data_dir, "cases"))
    return warehouse.read(DUPLICATE_KEYS).orderBy(F.desc("duplicate_cases"), *CASE_KEY)


def best_case_rows_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top facts per key by confirmed, deaths and recovered, keeping ties to show ambiguous rankings."""
    cases = read_table(spark, data_dir, "cases")
    return keep_best_with_ties(
        cases, CASE_KEY, ["confirmed", "deaths", "recovered"], "tied_rows"
    )


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact location ids (including null) missing from the dimension, and locations with no facts."""
    case_counts = (
        read_table(spark, data_dir, "cases")
        .groupBy("location_id")
        .agg(F.count("*").alias("case_rows"))
    )
    location_ids = read_table(spark, data_dir, "locations").select("id")
    problem = F.when(F.isnull("id"), "no_location").when(
        F.isnull("case_rows"), "no_cases"
    )
    return (
        case_counts.join(location_ids, F.col("location_id") == F.col("id"), "full")
        .select(
            F.coalesce("location_id", "id").alias("location_id"),
            problem.alias("problem"),
            "case_rows",
        )
        .where(F.col("problem").isNotNull())
        .fillna(0, ["case_rows"])
    )


def approx_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts and approximate distinct location and key counts, shuffling only sketches."""
    return estimate_key_cardinality(read_table(spark, data_dir, "cases"))
