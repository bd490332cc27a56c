"""Daily totals per country, using each location's latest fact of the day, with ties broken by greatest measures.

The history is append-only and partitioned by day. Each batch reads only the partitions for its own days, appends the
facts that supersede their location's previous fact for that day, and adjusts the totals by the delta between the two.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.shaping import stack
from martwright.operators.skew import get_shuffle_partitions
from martwright.session import materialize
from martwright.sources.draft import Counts, Draft, append, replace
from martwright.sources.warehouse import Warehouse
from martwright.streaming.arrivals import start_foreach_batch

TOTALS = "live.country_day_totals"
DAILY_BEST_FACTS = "live.daily_best_facts"

SUM_COLUMNS = ["confirmed", "deaths"]
_LOCATION_DAY_KEY = ["location_id", "day"]
_TOTALS_SCHEMA = (
    "country string, day date, reporting_locations bigint, confirmed bigint, deaths bigint, "
    "confirmed_known bigint, deaths_known bigint"
)


def _compute_deltas(revisions_df: DataFrame, fact_col: str, sign: int) -> DataFrame:
    """Return signed deltas for ``fact_col``. Non-null values are counted because an all-null sum must be null."""
    return revisions_df.where(F.col(fact_col).isNotNull()).select(
        f"{fact_col}.country",
        "day",
        F.lit(sign).cast("bigint").alias("reporting_locations"),
        *[
            (sign * F.coalesce(f"{fact_col}.{name}", F.lit(0))).alias(name)
            for name in SUM_COLUMNS
        ],
        *[
            (sign * F.col(f"{fact_col}.{name}").isNotNull().cast("bigint")).alias(
                f"{name}_known"
            )
            for name in SUM_COLUMNS
        ],
    )


def update_totals(draft: Draft, facts: DataFrame, locations: DataFrame) -> Counts:
    """Merge a batch of facts into the totals. Facts with no matching location are dropped."""
    facts = facts.withColumn("day", F.col("last_update").cast("date"))
    incoming_df = (
        facts.groupBy(_LOCATION_DAY_KEY)
        .agg(F.max(F.struct("last_update", *SUM_COLUMNS)).alias("best"))
        .join(
            locations.select(F.col("id").alias("location_id"), "country"), "location_id"
        )
        .select(
            *_LOCATION_DAY_KEY,
            F.col("best").withField("country", F.col("country")).alias("best"),
        )
    )

    affected_days = [day for [day] in facts.select("day").distinct().collect()]
    existing_df = (
        draft.read(
            DAILY_BEST_FACTS, or_empty=incoming_df.schema, partitions=affected_days
        )
        .join(facts.select(_LOCATION_DAY_KEY).distinct(), _LOCATION_DAY_KEY, "semi")
        .groupBy(_LOCATION_DAY_KEY)
        .agg(F.max("best").alias("beaten"))
    )
    revisions_df = incoming_df.join(existing_df, _LOCATION_DAY_KEY, "left").where(
        "beaten IS NULL OR best > beaten"
    )
    revisions_df = materialize(revisions_df, "revisions")

    additions_df = _compute_deltas(revisions_df, "best", 1)
    retractions_df = _compute_deltas(revisions_df, "beaten", -1)
    totals_df = (
        stack(
            [draft.read(TOTALS, or_empty=_TOTALS_SCHEMA), additions_df, retractions_df]
        )
        .groupBy("country", "day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in additions_df.columns
                if name not in ("country", "day")
            ]
        )
    )
    new_facts_df = revisions_df.drop("beaten").repartitionByRange(
        get_shuffle_partitions(revisions_df), "day", "location_id"
    )
    return draft.write(
        replace(TOTALS, totals_df.where("reporting_locations > 0")),
        append(DAILY_BEST_FACTS, new_facts_df, partition_by="day"),
    )


def start_totals_stream(
    facts: DataFrame,
    locations: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the totals from a stream of facts."""
    return start_foreach_batch(
        facts,
        warehouse,
        "day_totals",
        partial(update_totals, locations=locations),
        interval,
    )


def current_totals(warehouse: Warehouse) -> DataFrame:
    """Return the number of reporting locations, confirmed cases and deaths per country and day."""
    sums = [
        F.when(F.col(f"{name}_known") > 0, F.col(name)).alias(name)
        for name in SUM_COLUMNS
    ]
    totals_df = warehouse.read(TOTALS, or_empty=_TOTALS_SCHEMA)
    return totals_df.select("country", "day", "reporting_locations", *sums)
