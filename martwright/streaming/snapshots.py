"""Streaming upserts of the latest counts per location."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.dedupe import keep_greatest
from martwright.plans.epidemic.mart import MEASURES
from martwright.sources.draft import Counts, Draft, append
from martwright.sources.tables import SCHEMAS
from martwright.sources.warehouse import Warehouse
from martwright.streaming.arrivals import start_foreach_batch
from martwright.streaming.state import merge_into_state, read_state

LATEST_SNAPSHOTS = "live.latest_snapshots"
UNLOCATED_FACTS = "quarantine.unlocated_facts"


def current_snapshots(tables: Warehouse | Draft) -> DataFrame:
    """Return the latest fact for each location that has reported so far."""
    return read_state(tables, LATEST_SNAPSHOTS, SCHEMAS["cases"])


def upsert_snapshots(
    draft: Draft, facts: DataFrame, buckets: int | None = None
) -> Counts:
    """Upsert the latest fact per location, breaking ties by greatest measures. Older facts never replace it."""
    has_location = F.col("location_id").isNotNull()
    keep_latest = partial(
        keep_greatest, keys=["location_id"], order=["last_update", *MEASURES]
    )
    return draft.write(
        merge_into_state(
            draft,
            LATEST_SNAPSHOTS,
            facts.where(has_location),
            "location_id",
            keep_latest,
            buckets,
        ),
        append(UNLOCATED_FACTS, facts.where(~has_location)),
    )


def start_snapshots_stream(
    facts: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that updates ``live.latest_snapshots`` from a stream of facts."""
    return start_foreach_batch(
        facts,
        warehouse,
        "latest_snapshots",
        partial(upsert_snapshots, buckets=buckets),
        interval,
    )
