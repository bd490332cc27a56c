"""Queries over the relational app store tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.changes import cluster_by
from martwright.operators.joins import (
    lookup,
    left_join_children,
    find_childless_parents,
)
from martwright.operators.ranking import top_k
from martwright.operators.shaping import stack
from martwright.plans.appstore.tables import read_appstore_tables
from martwright.sources.draft import Counts, Draft, replace
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

REVIEWS_BY_AUTHOR = "lookup.reviews_by_author"
APPS_BY_RATING = "lookup.apps_by_rating"


def build_lookup_tables(draft: Draft, apps: DataFrame, reviews: DataFrame) -> Counts:
    """Write reviews clustered by author and apps clustered by rating to enable data skipping on those columns."""
    return draft.write(
        replace(REVIEWS_BY_AUTHOR, cluster_by(reviews, "author")),
        replace(APPS_BY_RATING, cluster_by(apps, "rating")),
    )


def reviews_by_author(
    warehouse: Warehouse, author: str, min_app_rating: float
) -> DataFrame:
    """Query the lookup tables for an author's reviews of apps rated at least ``min_app_rating``."""
    reviews = warehouse.read(REVIEWS_BY_AUTHOR).where(F.col("author") == author)
    apps = warehouse.read(APPS_BY_RATING).where(F.col("rating") >= min_app_rating)
    apps = apps.select(
        F.col("id").alias("app_id"),
        "title",
        "developer",
        F.col("rating").alias("app_rating"),
    )
    return lookup(reviews, apps, "app_id").select(
        *apps.columns, "author", F.col("rating").alias("review_rating"), "posted_at"
    )


def author_review_lookup(
    spark: SparkSession, data_dir: str, author: str = "Quenimoor Vinyl Barn"
) -> DataFrame:
    """Build the lookup tables and return an author's reviews of apps rated 5."""
    warehouse = Warehouse.scratch(spark, "lookup")
    warehouse.apply(
        build_lookup_tables,
        read_table(spark, data_dir, "apps"),
        read_table(spark, data_dir, "app_reviews"),
    )
    return reviews_by_author(warehouse, author, min_app_rating=5)


def most_reviewed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 apps with the most reviews, by the store's own count."""
    apps = read_table(spark, data_dir, "apps").select(
        "id", "title", "developer", "rating", "reviews_count"
    )
    return top_k(apps, [F.desc_nulls_last("reviews_count"), "id"], 10)


def apps_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join apps to their reviews. An app without reviews gets one row with ``reviewed`` set to false."""
    apps = read_table(spark, data_dir, "apps").select(
        F.col("id").alias("app_id"), "title"
    )
    reviews = read_table(spark, data_dir, "app_reviews").withColumn(
        "reviewed", F.lit(True)
    )
    return (
        left_join_children(apps, reviews, "app_id")
        .select(
            "app_id",
            "title",
            "reviewed",
            "author",
            F.col("rating").alias("review_rating"),
            "posted_at",
        )
        .fillna(False, ["reviewed"])
    )


def apps_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join apps to their categories, keeping uncategorized apps and links to unknown categories."""
    tables = read_appstore_tables(spark, data_dir)
    apps = tables["apps"].select(
        F.col("id").alias("app_id"), F.col("title").alias("app_title")
    )
    categories = tables["categories"].select(
        "category_id", F.col("title").alias("category_title")
    )
    links = tables["apps_categories"].withColumnRenamed("detail_no", "link_no")
    return left_join_children(
        apps, lookup(links, categories, "category_id", "left"), "app_id"
    ).select("app_id", "app_title", "link_no", "category_id", "category_title")


def reconcile_apps_and_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join apps and pricing plans, labelling each row with its match ``status``.

    Implemented as a left join unioned with the unmatched apps, because Spark cannot split a skewed key in a full join.
    """
    apps = read_table(spark, data_dir, "apps").select(
        F.col("id").alias("plan_app_id"),
        F.col("id").alias("app_id"),
        F.col("title").alias("app_title"),
    )
    plans = read_table(spark, data_dir, "pricing_plans").select(
        F.col("id").alias("plan_id"), F.col("app_id").alias("plan_app_id"), "price"
    )
    apps_without_plans = find_childless_parents(apps, plans, "plan_app_id").drop(
        "plan_app_id"
    )
    joined = stack([lookup(plans, apps, "plan_app_id", "left"), apps_without_plans])
    status = (
        F.when(F.isnull("plan_id"), "app_only")
        .when(F.isnull("app_id"), "plan_only")
        .otherwise("matched")
    )
    return joined.select(
        "app_id", "plan_id", status.alias("status"), "app_title", "plan_app_id", "price"
    )
