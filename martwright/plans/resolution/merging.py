"""Entity resolution for the location dimension: deduplicate by coordinates and remap facts to the survivors."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.operators.changes import upsert
from martwright.operators.dedupe import keep_greatest
from martwright.operators.quality import (
    AuditError,
    check_foreign_key,
    check_primary_key,
    run_checks,
    enforce_checks,
    reconcile_row_counts,
)
from martwright.operators.shaping import conform_to_schema
from martwright.plans.epidemic.mart import (
    CASE_CHANGES,
    CASE_KEY,
    CASES,
    LOCATIONS,
    MEASURES,
    MERGED_IDS,
    rebalance_by_month,
    remap_location_ids,
    upsert_facts,
)
from martwright.plans.epidemic.upkeep import deduplicate_facts
from martwright.plans.resolution.states import (
    standardize_state_names,
    state_frequencies,
)
from martwright.plans.resolution.survivors import (
    select_best_per_point,
    build_crosswalk,
    choose_survivors,
    count_blocks,
)
from martwright.session import materialize
from martwright.sources.draft import Counts, Draft, replace, replace_as_json_lines
from martwright.sources.tables import SCHEMAS, read_table
from martwright.sources.warehouse import Warehouse

RESOLVED_LOCATIONS = "resolved.locations"
RESOLVED_CASES = "resolved.cases"
CROSSWALK = "resolved.crosswalk"


def resolve_dimension(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the resolved locations and the crosswalk without publishing them."""
    crosswalk = materialize(
        build_crosswalk(locations, select_best_per_point(locations)), "crosswalk"
    )
    return standardize_state_names(choose_survivors(locations)), crosswalk


def resolve_mart(locations: DataFrame, cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the resolved locations and facts without publishing or auditing them."""
    survivors, crosswalk = resolve_dimension(locations)
    return survivors, deduplicate_facts(remap_location_ids(cases, crosswalk))


def merge_locations(draft: Draft, locations: DataFrame) -> Counts:
    """Write the resolved locations and the crosswalk, and export the survivors as JSON Lines for inspection."""
    locations = conform_to_schema(locations, SCHEMAS["locations"])
    survivors = materialize(choose_survivors(locations), "survivors")
    standardized = standardize_state_names(survivors)
    write_counts = draft.write(
        replace(RESOLVED_LOCATIONS, standardized),
        replace(CROSSWALK, build_crosswalk(locations, survivors)),
        replace("audit.state_frequencies", state_frequencies(survivors)),
        replace_as_json_lines("exports.survivors", survivors),
        replace_as_json_lines("exports.standardized_survivors", standardized),
    )
    counts = {
        "kept": write_counts[RESOLVED_LOCATIONS],
        "removed": write_counts[CROSSWALK],
    }
    source_counts = count_blocks(locations).first()
    reconcile_row_counts("locations", source_counts.locations, **counts)
    reconcile_row_counts("blocks", source_counts.blocks, kept=counts["kept"])
    enforce_checks(
        check_primary_key(
            "locations_primary_key", draft.read(RESOLVED_LOCATIONS), ["id"]
        )
    )
    return counts


def remap_and_store_facts(
    draft: Draft, old_locations: DataFrame, new_locations: DataFrame, into: str
) -> Counts:
    """Remap the mart's facts using the stored crosswalk, deduplicate them, and write them to the table ``into``.

    The source facts are scanned once, and orphans are counted in the same pass. A second pass audits the output.
    """
    # Drop place_key, which would refer to the wrong location after remapping.
    cases = draft.read(CASES).drop("place_key")
    partition_by = draft.tables[CASES].partition_by
    old_ids = old_locations.select(F.col("id").alias("location_id"), "id").distinct()
    id_mapping = remap_location_ids(old_ids, draft.read(CROSSWALK)).toDF(
        "new_id", "location_id"
    )
    joined = cases.join(materialize(id_mapping, "new-ids"), "location_id", "left")
    remapped = joined.withColumns(
        {
            "location_id": F.coalesce("new_id", "location_id"),
            "orphan": F.isnull("new_id"),
        }
    )
    facts = keep_greatest(
        remapped.drop("new_id"), [*CASE_KEY, "orphan"], MEASURES, "versions"
    )
    # Observe in the write stage, because Spark would double-count rows that it recomputes before a shuffle.
    observation = Observation()
    old_orphan_count = F.sum(F.when(F.col("orphan"), F.col("versions"))).alias(
        "orphans"
    )
    observed = (rebalance_by_month(facts) if partition_by else facts).observe(
        observation, old_orphan_count
    )
    write_counts = draft.write(
        replace(into, observed.select(cases.columns), partition_by)
    )

    orphan_counts = {
        "orphans_before": observation.get["orphans"] or 0,
        "orphans_after": _audit_facts(
            draft.read(into), new_locations, draft.read(CROSSWALK)
        ),
    }
    if orphan_counts["orphans_after"] > orphan_counts["orphans_before"]:
        raise AuditError(f"Merging locations left facts without one: {orphan_counts}")
    if into == CASES:
        _update_merged_ids(draft)
    return {"cases": write_counts[into], **orphan_counts}


def merge_new_facts(
    draft: Draft, batch: DataFrame, table: str = RESOLVED_CASES
) -> Counts:
    """Remap a batch of new facts using the stored crosswalk and upsert it into the resolved facts.

    Survivors are not recomputed. Idempotent: replaying a batch changes nothing.
    """
    locations = draft.read(RESOLVED_LOCATIONS)
    crosswalk = draft.read(MERGED_IDS if table == CASES else CROSSWALK)
    old_facts = draft.read(table)
    counts, affected_facts = upsert_facts(draft, table, batch, crosswalk)
    _audit_facts(affected_facts, locations, crosswalk)
    inserted = draft.read(CASE_CHANGES).where("change = 'inserted'")
    orphan_counts = run_checks(
        check_foreign_key("stored", old_facts, "location_id", locations, "id"),
        check_foreign_key("inserted", inserted, "location_id", locations, "id"),
    )
    return {
        **counts,
        "orphans_before": orphan_counts["stored"],
        "orphans_after": sum(orphan_counts.values()),
    }


def _audit_facts(facts: DataFrame, locations: DataFrame, crosswalk: DataFrame) -> int:
    """Return the orphan count, raising on duplicate keys or references to merged location ids. Runs in one pass."""
    key_counts = facts.groupBy(CASE_KEY).count()
    location_counts = key_counts.groupBy("location_id").agg(
        F.sum("count").alias("facts"), F.count("*").alias("keys")
    )
    joined = location_counts.join(
        locations.select("id"), F.col("location_id") == F.col("id"), "left"
    ).join(crosswalk.select("rid_id"), F.col("location_id") == F.col("rid_id"), "left")
    stats = joined.select(
        F.sum(F.col("facts") - F.col("keys")).alias("repeated"),
        F.count("rid_id").alias("merged_away"),
        F.sum(F.when(F.isnull("id"), F.col("facts"))).alias("orphans"),
    ).first()
    if stats.repeated or stats.merged_away:
        raise AuditError(
            f"cases_primary_key: {stats.repeated} violations; {stats.merged_away} merged-away ids in use"
        )
    return stats.orphans or 0


def _update_merged_ids(draft: Draft) -> None:
    """Upsert the new crosswalk into ``mart.merged_ids``, remapping entries whose survivor has since been merged."""
    crosswalk = draft.read(CROSSWALK).select("rid_id", "kept_id")
    if MERGED_IDS not in draft.tables:
        draft.tables[MERGED_IDS] = draft.tables[CROSSWALK]
        return
    existing = draft.read(MERGED_IDS).select(
        F.col("rid_id").alias("id"), F.col("kept_id").alias("location_id")
    )
    remapped = (
        remap_location_ids(existing, crosswalk)
        .toDF("rid_id", "kept_id")
        .where("rid_id != kept_id")
    )
    draft.write(replace(MERGED_IDS, upsert(remapped, crosswalk, ["rid_id"])))


def merge_entities(draft: Draft, facts_into: str = RESOLVED_CASES) -> Counts:
    """Resolve the stored mart. Pass ``facts_into=CASES`` to overwrite its facts instead of writing a separate table."""
    locations = draft.read(LOCATIONS)
    counts = merge_locations(draft, locations)
    return counts | remap_and_store_facts(
        draft, locations, draft.read(RESOLVED_LOCATIONS), facts_into
    )


def location_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate location id to the surviving id at the same coordinates."""
    locations = read_table(spark, data_dir, "locations")
    return build_crosswalk(locations, select_best_per_point(locations))


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the locations, deduplicated by coordinates and with standardized state names."""
    warehouse = Warehouse.scratch(spark, "resolved_locations")
    warehouse.apply(merge_locations, read_table(spark, data_dir, "locations"))
    return warehouse.read(RESOLVED_LOCATIONS)


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a scratch copy of the mart and return its remapped, deduplicated facts."""
    warehouse = Warehouse.scratch(spark, "resolved_entities")
    warehouse.store(
        {
            LOCATIONS: read_table(spark, data_dir, "locations"),
            CASES: read_table(spark, data_dir, "cases"),
        }
    )
    warehouse.apply(merge_entities, facts_into=CASES)
    return warehouse.read(CASES)
