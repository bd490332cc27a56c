"""Conservative entity resolution: change only duplicate candidates and known state codes, without trimming values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.changes import delete_by_keys, upsert
from martwright.operators.quality import (
    check_primary_key,
    enforce_checks,
    reconcile_row_counts,
)
from martwright.operators.shaping import conform_to_schema
from martwright.plans.epidemic.mart import CASES, LOCATIONS
from martwright.plans.resolution.merging import CROSSWALK, remap_and_store_facts
from martwright.plans.resolution.states import (
    EXPANDED,
    expand_codes,
    apply_state_corrections,
)
from martwright.plans.resolution.survivors import (
    select_best_per_point,
    build_crosswalk,
    find_duplicate_candidates,
)
from martwright.sources.draft import Counts, Draft, replace, replace_as_json_lines
from martwright.sources.tables import SCHEMAS, read_table
from martwright.sources.warehouse import Warehouse

CANDIDATE_SURVIVORS = "resolved.candidate_survivors"
SURVIVOR_SCHEMA = f"{SCHEMAS['locations']}, candidate_count bigint"


def choose_among_candidates(draft: Draft, locations: DataFrame) -> Counts:
    """Select one survivor per point from the duplicate candidates, and store them as a table and as JSON Lines."""
    survivors = select_best_per_point(
        find_duplicate_candidates(locations), trim=False, count_as="candidate_count"
    )
    row_counts = draft.write(
        replace(CANDIDATE_SURVIVORS, conform_to_schema(survivors, SURVIVOR_SCHEMA))
    )
    draft.write(
        replace_as_json_lines(
            "exports.candidate_survivors", draft.read(CANDIDATE_SURVIVORS)
        )
    )
    return {"survivors": row_counts[CANDIDATE_SURVIVORS]}


def merge_candidates(draft: Draft) -> Counts:
    """Delete non-surviving candidates from the stored mart, remap their facts and correct state names by id."""
    locations = conform_to_schema(draft.read(LOCATIONS), SCHEMAS["locations"])
    choose_among_candidates(draft, locations)
    # Any location that shares a point with a candidate is also a candidate, so there is no need to recompute them.
    crosswalk_counts = draft.write(
        replace(CROSSWALK, build_crosswalk(locations, draft.read(CANDIDATE_SURVIVORS)))
    )
    remaining = delete_by_keys(
        locations, draft.read(CROSSWALK).select(F.col("rid_id").alias("id")), ["id"]
    )

    state_code_counts = expand_codes(draft, remaining)
    location_counts = draft.write(
        replace(
            LOCATIONS,
            apply_state_corrections(upsert(remaining, draft.read(EXPANDED), ["id"])),
        )
    )
    counts = {
        "kept": location_counts[LOCATIONS],
        "removed": crosswalk_counts[CROSSWALK],
    }
    reconcile_row_counts("locations", locations.count(), **counts)
    enforce_checks(
        check_primary_key("locations_primary_key", draft.read(LOCATIONS), ["id"])
    )
    return (
        counts
        | state_code_counts
        | remap_and_store_facts(draft, locations, draft.read(LOCATIONS), into=CASES)
    )


def choose_candidate_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one survivor per point from the duplicate candidates, with the candidate count at that point."""
    warehouse = Warehouse.scratch(spark, "candidate_survivors")
    warehouse.apply(choose_among_candidates, read_table(spark, data_dir, "locations"))
    return warehouse.read(CANDIDATE_SURVIVORS)


def resolve_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the duplicate candidates in a stored copy of the mart, and return its locations with their fact counts."""
    warehouse = Warehouse.scratch(spark, "resolved_candidates")
    warehouse.store(
        {
            LOCATIONS: read_table(spark, data_dir, "locations"),
            CASES: read_table(spark, data_dir, "cases"),
        }
    )
    warehouse.apply(merge_candidates)
    case_counts = (
        warehouse.read(CASES)
        .groupBy(F.col("location_id").alias("id"))
        .agg(F.count("*").alias("case_count"))
    )
    return (
        warehouse.read(LOCATIONS)
        .join(case_counts, "id", "left")
        .fillna(0, ["case_count"])
    )
