"""Build the case mart: a location dimension and a fact table with one row per location and timestamp."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.functions.keys import composite_key, surrogate_key
from martwright.functions.text import split_part
from martwright.functions.times import month_start, parse_mixed_time
from martwright.operators.changes import delete_by_keys, merge_by_key, upsert
from martwright.operators.dedupe import keep_greatest
from martwright.operators.joins import join_on_keys
from martwright.operators.quality import (
    check_foreign_key,
    check_primary_key,
    check_unique,
    enforce_checks,
    reconcile_row_counts,
)
from martwright.operators.shaping import conform_to_schema, stack
from martwright.session import materialize
from martwright.sources.draft import (
    Counts,
    Draft,
    Write,
    append,
    replace,
    replace_partitions,
)
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

LOCATIONS = "mart.locations"
CASES = "mart.cases"
# Cumulative crosswalk of all entity resolution runs applied to the fact table in place.
MERGED_IDS = "mart.merged_ids"
CASE_CHANGES = "audit.case_changes"
REJECTED_REPORTS = "quarantine.reports"

CASE_KEY = ["location_id", "last_update"]
PLACE_TIME_KEY = ["place_key", "last_update"]
# Deduplication keeps the fact with the greatest values in these columns, compared in order.
MEASURES = [
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "incident_rate",
    "case_fatality_ratio",
]
# The equivalent sort columns for deduplicating places. Names break any remaining ties.
PLACE_PRIORITY_COLUMNS = ["latitude", "longitude", "combined_key", "fips", "admin2"]
PLACEHOLDER_COUNTRY = "Unknown"

REPORT_SCHEMA = (
    "fips bigint, admin2 string, province_state string, country string, last_update string, "
    "last_update_ts timestamp_ntz, latitude double, longitude double, combined_key string, confirmed bigint, "
    "deaths bigint, recovered bigint, active bigint, incident_rate double, case_fatality_ratio double"
)
# Alternative column names used in some seasons' schemas.
COLUMN_ALIASES = {
    "country": ["country_region"],
    "latitude": ["lat"],
    "longitude": ["long_", "long"],
    "incident_rate": ["incidence_rate"],
}


def union_seasons(*seasons: DataFrame) -> DataFrame:
    """Union seasonal reports under a common schema and add a ``place_key`` for rows that have a country.

    County code and name are part of the key only within a US state; elsewhere they are unreliable.
    """
    in_us_state = (F.col("country") == "US") & F.col("province_state").isNotNull()
    county_cols = [F.when(in_us_state, F.col(name)) for name in ("fips", "admin2")]
    place_key = composite_key(*county_cols, F.col("province_state"), F.col("country"))
    reports = stack(
        conform_to_schema(season, REPORT_SCHEMA, COLUMN_ALIASES) for season in seasons
    )
    return reports.withColumn(
        "place_key", F.when(F.col("country").isNotNull(), place_key)
    )


def deduplicate_places(reports: DataFrame) -> DataFrame:
    """Return one row per place from the unioned ``reports``."""
    places = reports.where(F.col("country").isNotNull())
    columns = ["place_key", *PLACE_PRIORITY_COLUMNS, "province_state", "country"]
    return keep_greatest(places.select(columns), ["place_key"], PLACE_PRIORITY_COLUMNS)


def to_locations(places: DataFrame) -> DataFrame:
    """Add a surrogate ``id`` and split ``Town, ST`` into city and state. Entity resolution trims the state later."""
    province_state = F.col("province_state")
    return places.select(
        "place_key",
        surrogate_key(F.col("place_key")).alias("id"),
        "fips",
        "admin2",
        F.when(province_state.contains(","), split_part(province_state, ",", 0)).alias(
            "city"
        ),
        F.coalesce(split_part(province_state, ",", 1), province_state).alias("state"),
        "country",
        "latitude",
        "longitude",
        "combined_key",
    )


def _parse_report_time() -> Column:
    raw_timestamp = F.col("last_update")
    return F.when(raw_timestamp.isNull(), F.col("last_update_ts")).otherwise(
        parse_mixed_time(raw_timestamp)
    )


def _extract_report_facts(reports: DataFrame) -> DataFrame:
    location_id = surrogate_key(F.col("place_key")).alias("location_id")
    facts = reports.select(
        "place_key", _parse_report_time().alias("last_update"), location_id, *MEASURES
    )
    return facts.dropna(subset=PLACE_TIME_KEY)


def build_deduplicated_facts(reports: DataFrame) -> DataFrame:
    """Return one fact per place and timestamp in the unioned ``reports``, with its source row count in ``versions``."""
    return with_month(
        keep_greatest(
            _extract_report_facts(reports),
            [*PLACE_TIME_KEY, "location_id"],
            MEASURES,
            "versions",
        )
    )


def find_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the unioned ``reports`` that lack a country or a valid timestamp, with the rejection ``reason``."""
    reason = F.when(F.isnull("country"), "no_country").when(
        _parse_report_time().isNull(), "no_time"
    )
    return reports.withColumn("reason", reason).where(F.col("reason").isNotNull())


def build_locations(draft: Draft, *seasons: DataFrame) -> Counts:
    """Rebuild only the location dimension."""
    place_metrics = Observation()
    places = deduplicate_places(union_seasons(*seasons)).observe(
        place_metrics, F.count("*").alias("places")
    )
    row_counts = draft.write(replace(LOCATIONS, to_locations(places)))
    reconcile_row_counts(
        "places", place_metrics.get["places"], locations=row_counts[LOCATIONS]
    )
    enforce_checks(
        check_primary_key("locations_primary_key", draft.read(LOCATIONS), ["id"])
    )
    return {"locations": row_counts[LOCATIONS]}


def build_mart(draft: Draft, *seasons: DataFrame) -> Counts:
    """Rebuild the location dimension and fact table. Facts are partitioned by month to limit what merges rewrite."""
    reports = union_seasons(*seasons)
    dedupe_metrics = Observation()
    facts = rebalance_by_month(build_deduplicated_facts(reports)).observe(
        dedupe_metrics, F.sum(F.col("versions") - 1).alias("duplicates")
    )
    row_counts = draft.write(
        replace(CASES, facts.drop("versions"), partition_by="month"),
        replace(LOCATIONS, to_locations(deduplicate_places(reports))),
        replace(REJECTED_REPORTS, find_rejected_reports(reports)),
    )
    outcome_counts = {
        "cases": row_counts[CASES],
        "duplicates": dedupe_metrics.get["duplicates"] or 0,
        "quarantined": row_counts[REJECTED_REPORTS],
    }
    reconcile_row_counts("reports", reports.count(), **outcome_counts)
    _validate_keys(draft.read(LOCATIONS), draft.read(CASES))
    return {"locations": row_counts[LOCATIONS], **outcome_counts}


def store_mart(draft: Draft, locations: DataFrame, cases: DataFrame) -> Counts:
    """Overwrite the mart with prebuilt tables, partitioning the facts by month."""
    return draft.write(replace(LOCATIONS, locations), replace_by_month(CASES, cases))


def remap_location_ids(cases: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Replace merged location IDs with their canonical IDs. The result may contain duplicate keys.

    The crosswalk should be a stored table, so that adaptive query execution can split skewed join partitions.
    """
    joined = cases.join(
        crosswalk.select("rid_id", "kept_id"),
        F.col("location_id") == F.col("rid_id"),
        "left",
    )
    return joined.withColumn("location_id", F.coalesce("kept_id", "location_id")).drop(
        "rid_id", "kept_id"
    )


def upsert_facts(
    draft: Draft, table: str, batch: DataFrame, crosswalk: DataFrame
) -> tuple[Counts, DataFrame]:
    """Remap a batch's location IDs and upsert it into a fact table, keeping the greatest ``MEASURES`` per key.

    If the table is partitioned by month, only the batch's months are read and rewritten. ``audit.case_changes`` records
    the keys that were inserted, updated or remapped through the crosswalk. Returns the change counts and the facts in
    the affected months for validation.
    """
    remapped = remap_location_ids(
        batch.withColumn("given_id", F.col("location_id")), crosswalk
    )
    incoming = remapped.groupBy(CASE_KEY).agg(
        F.max(F.struct(*MEASURES)).alias("new"),
        F.count_if(F.col("given_id") != F.col("location_id")).alias("remapped_rows"),
        *[
            F.max(name).alias(name)
            for name in batch.columns
            if name not in (*CASE_KEY, *MEASURES, "month")
        ],
    )
    incoming = materialize(with_month(incoming), "new-facts")
    months = [month for [month] in incoming.select("month").distinct().collect()]
    existing = draft.read(table, partitions=months)

    # A small batch is broadcast in this semi-join, which avoids shuffling the existing facts.
    matched = join_on_keys(
        existing, incoming.select(CASE_KEY), CASE_KEY, "semi", nulls_match=True
    )
    compared = join_on_keys(
        incoming,
        matched.select(*CASE_KEY, F.struct(*MEASURES).alias("old")),
        CASE_KEY,
        "left",
        True,
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("new") > F.col("old"), "updated")
        .otherwise("kept")
    )
    changes = compared.select("*", "new.*", change_type.alias("change")).where(
        "change != 'kept' OR remapped_rows > 0"
    )
    change_metrics = Observation()
    count_exprs = [
        F.count_if(F.col("change") == kind).alias(kind)
        for kind in ("inserted", "updated")
    ]
    draft.write(
        replace(
            CASE_CHANGES,
            changes.drop("new", "old").observe(change_metrics, *count_exprs),
        )
    )

    if any(change_metrics.get.values()):
        upsert_rows = conform_to_schema(
            draft.read(CASE_CHANGES).where("change != 'kept'"), existing.schema.toDDL()
        )
        merged = upsert(existing, upsert_rows, CASE_KEY)
        partition_column = draft.tables[table].partition_by
        draft.write(
            replace_partitions(table, rebalance_by_month(merged))
            if partition_column
            else replace(table, merged)
        )
    return change_metrics.get, draft.read(table, partitions=months)


def merge_reports(draft: Draft, *seasons: DataFrame) -> Counts:
    """Merge new reports into a mart created by ``build_mart``, rewriting only the affected month partitions.

    The greatest version of each fact or place is kept, so the result is independent of merge order. If entity
    resolution has since run in place, reports for merged locations are remapped to their canonical IDs. Existing
    locations are never deleted.
    """
    reports = union_seasons(*seasons)
    crosswalk = draft.read(MERGED_IDS, or_empty="rid_id bigint, kept_id bigint")
    existing_locations = draft.read(LOCATIONS)
    new_locations = delete_by_keys(
        to_locations(deduplicate_places(reports)),
        crosswalk.select(F.col("rid_id").alias("id")),
        ["id"],
    )
    new_locations = materialize(new_locations, "new-locations")
    deduplicate = partial(
        keep_greatest,
        keys=["id"],
        order=[F.col("country") != PLACEHOLDER_COUNTRY, *PLACE_PRIORITY_COLUMNS],
    )
    row_counts = draft.write(
        replace(
            LOCATIONS,
            merge_by_key(
                existing_locations,
                new_locations.select(existing_locations.columns),
                "id",
                deduplicate,
            ),
        ),
        append(REJECTED_REPORTS, find_rejected_reports(reports)),
    )

    change_counts, affected_facts = upsert_facts(
        draft, CASES, _extract_report_facts(reports), crosswalk
    )
    id_place_pairs = (
        stack([new_locations, existing_locations])
        .select("id", "place_key")
        .dropna()
        .distinct()
    )
    _validate_keys(
        draft.read(LOCATIONS),
        affected_facts,
        check_unique("one_place_per_id", id_place_pairs, ["id"]),
        check_foreign_key(
            "stored_locations_remain",
            existing_locations,
            "id",
            draft.read(LOCATIONS),
            "id",
        ),
    )
    return {**change_counts, "quarantined": row_counts[REJECTED_REPORTS]}


def read_facts_with_changes(warehouse: Warehouse, table: str = CASES) -> DataFrame:
    """Read all facts with their ``change`` type and ``remapped_rows`` count from the latest merge."""
    changes = warehouse.read(CASE_CHANGES).select(*CASE_KEY, "change", "remapped_rows")
    facts = join_on_keys(
        warehouse.read(table).drop("month"), changes, CASE_KEY, "left", nulls_match=True
    )
    return facts.fillna({"change": "kept", "remapped_rows": 0})


def with_month(facts: DataFrame) -> DataFrame:
    """Add the ``month`` partition column if it is missing."""
    return (
        facts
        if "month" in facts.columns
        else facts.withColumn("month", month_start(F.col("last_update")))
    )


def replace_by_month(table: str, facts: DataFrame) -> Write:
    """Return a write that overwrites a fact table, partitioned by month so reports and merges can prune partitions."""
    return replace(table, rebalance_by_month(with_month(facts)), partition_by="month")


def rebalance_by_month(facts: DataFrame) -> DataFrame:
    """Rebalance by month into evenly sized partitions, so that tasks do not each write a small file for every month."""
    return facts.hint("rebalance", "month")


def _validate_keys(
    locations: DataFrame, cases: DataFrame, *extra_checks: DataFrame
) -> None:
    enforce_checks(
        check_primary_key("locations_primary_key", locations, ["id"]),
        check_primary_key("cases_primary_key", cases, CASE_KEY),
        check_foreign_key("cases_foreign_key", cases, "location_id", locations, "id"),
        *extra_checks,
    )


def build_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the location dimension from the daily reports, with one row and surrogate key per place."""
    warehouse = Warehouse.scratch(spark, "locations")
    warehouse.apply(build_locations, read_table(spark, data_dir, "daily_reports"))
    return warehouse.read(LOCATIONS)


def build_case_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the mart from the daily reports, and return the fact table."""
    warehouse = Warehouse.scratch(spark, "case_mart")
    warehouse.apply(build_mart, read_table(spark, data_dir, "daily_reports"))
    return warehouse.read(CASES).drop("month")


def merge_new_season(
    spark: SparkSession, data_dir: str, season: str = "spring2021"
) -> DataFrame:
    """Merge one season into a mart built from the other seasons, and return all facts with their change type."""
    reports = read_table(spark, data_dir, "daily_reports")
    warehouse = Warehouse.scratch(spark, "season_merge")
    warehouse.apply(build_mart, reports.where(F.col("season") != season))
    warehouse.apply(
        merge_reports,
        reports.where(F.col("season") == season),
        change_id=f"merge/{season}",
    )
    return read_facts_with_changes(warehouse).select(
        "place_key", "last_update", *MEASURES, "change"
    )
