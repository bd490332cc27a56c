"""Streaming aggregation of review count and mean rating per app."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.appstore.changes import REJECTED_REVIEWS, validate_reviews
from martwright.sources.draft import Counts, Draft, append
from martwright.sources.warehouse import Warehouse
from martwright.streaming.arrivals import start_foreach_batch
from martwright.streaming.state import merge_into_state, read_state

RATINGS = "live.app_ratings"
_RATINGS_SCHEMA = (
    "app_id string, reviews_count bigint, rating_sum bigint, last_posted_at date"
)


def _aggregate_ratings(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("app_id").agg(
        F.sum("reviews_count").alias("reviews_count"),
        F.sum("rating_sum").alias("rating_sum"),
        F.max("last_posted_at").alias("last_posted_at"),
    )


def update_ratings(
    draft: Draft, reviews: DataFrame, apps: DataFrame, buckets: int | None = None
) -> Counts:
    """Merge a batch of reviews. The table stores exact sums, so means do not depend on batch boundaries."""
    validated_df = validate_reviews(reviews, apps)
    increments_df = validated_df.where(F.isnull("reason")).select(
        "app_id",
        F.lit(1).cast("bigint").alias("reviews_count"),
        F.col("rating").alias("rating_sum"),
        F.col("posted_at").alias("last_posted_at"),
    )
    ratings_write = merge_into_state(
        draft, RATINGS, increments_df, "app_id", _aggregate_ratings, buckets
    )
    return draft.write(
        ratings_write, append(REJECTED_REVIEWS, validated_df.dropna(subset=["reason"]))
    )


def start_ratings_stream(
    reviews: DataFrame,
    apps: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that updates the ratings from a stream of reviews."""
    job = partial(update_ratings, apps=apps, buckets=buckets)
    return start_foreach_batch(reviews, warehouse, "app_ratings", job, interval)


def current_ratings(warehouse: Warehouse) -> DataFrame:
    """Return the review count, mean rating and latest review date for each reviewed app."""
    mean_rating = F.col("rating_sum") / F.col("reviews_count")
    ratings_df = read_state(warehouse, RATINGS, _RATINGS_SCHEMA)
    return ratings_df.select(
        "app_id", "reviews_count", mean_rating.alias("rating"), "last_posted_at"
    )
