"""App store data modeled as document collections.

An app can have any number of plans, features, benefits and reviews, and a category any number of apps. These are
therefore stored as sub-collections, with one row per document keyed by ``doc_path``. Nested arrays are built only
when a full app document is requested.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.keys import content_hash_id
from martwright.operators.changes import delete_by_keys, upsert
from martwright.operators.dedupe import number_copies
from martwright.operators.joins import lookup
from martwright.operators.nesting import document_path, nest_children
from martwright.operators.profiling import count_rows
from martwright.operators.skew import measured
from martwright.plans.appstore.tables import Store, select_app_ids, read_appstore_tables
from martwright.sources.draft import Counts, Draft, Write, replace
from martwright.sources.warehouse import Warehouse

APPS = "documents.apps"
APP_PLANS = "documents.app_plans"
PLAN_FEATURES = "documents.plan_features"
APP_BENEFITS = "documents.app_benefits"
APP_REVIEWS = "documents.app_reviews"
CATEGORIES = "documents.categories"
CATEGORY_APPS = "documents.category_apps"


def app_documents(
    source: Warehouse | Draft, condition: Column | None = None
) -> DataFrame:
    """Return the stored apps, optionally filtered by ``condition``, with their page content as nested arrays.

    The arrays are ``pricing_plans`` (sorted by id, each with its ``features``) and ``key_benefits`` (in file order).
    """
    apps, child_dfs = source.read(APPS), map(
        source.read, (APP_PLANS, PLAN_FEATURES, APP_BENEFITS)
    )
    if condition is not None:
        apps = measured(apps.where(condition))
        child_dfs = [
            lookup(df, select_app_ids(apps), "app_id", "semi") for df in child_dfs
        ]
    plans, features, benefits = child_dfs

    features = features.withColumnRenamed("pricing_plan_id", "id")
    plans = nest_children(
        plans, features, ["id"], "detail_no", F.col("feature"), "features"
    )
    apps = apps.withColumnRenamed("id", "app_id")
    apps = nest_children(
        apps,
        plans,
        ["app_id"],
        "id",
        F.struct("id", "title", "price", "features"),
        "pricing_plans",
    )
    apps = nest_children(
        apps,
        benefits,
        ["app_id"],
        "detail_no",
        F.struct("benefit_id", "title", "description"),
        "key_benefits",
    )
    return apps.withColumnRenamed("app_id", "id")


def build_page_documents(store: Store) -> dict[str, DataFrame]:
    """Build the plan, feature and benefit sub-collections of known apps. A feature must match its plan's ``app_id``."""
    plans, features, benefits = (
        lookup(store[name], select_app_ids(store["apps"]), "app_id", "semi")
        for name in ("pricing_plans", "pricing_plan_features", "key_benefits")
    )
    plan_keys_df = store["pricing_plans"].select(
        F.col("id").alias("pricing_plan_id"), "app_id"
    )
    features = lookup(
        features,
        plan_keys_df,
        plan_keys_df.columns,
        "semi",
        skewed_like=store["pricing_plan_features"],
    )
    feature_path = F.concat_ws(
        "/",
        document_path("apps", "app_id", "pricing_plans", "pricing_plan_id"),
        F.lit("features"),
        "detail_no",
    )
    benefits = benefits.withColumn("benefit_id", content_hash_id("app_id", "detail_no"))
    return {
        APP_PLANS: plans.withColumn(
            "doc_path", document_path("apps", "app_id", "pricing_plans", "id")
        ),
        PLAN_FEATURES: features.withColumn("doc_path", feature_path),
        APP_BENEFITS: benefits.withColumn(
            "doc_path", document_path("apps", "app_id", "key_benefits", "benefit_id")
        ),
    }


def review_documents(store: Store) -> DataFrame:
    """Build review documents for known apps. Duplicates are numbered in ``copy_no`` to keep ``review_id`` unique."""
    reviews = number_copies(
        lookup(store["reviews"], select_app_ids(store["apps"]), "app_id", "semi"),
        "copy_no",
    )
    return reviews.withColumn(
        "review_id", content_hash_id(*reviews.columns)
    ).withColumn("doc_path", document_path("apps", "app_id", "reviews", "review_id"))


def category_documents(store: Store) -> DataFrame:
    """Return one row per category with its latest title."""
    return (
        store["categories"]
        .groupBy("category_id")
        .agg(F.max_by("title", "detail_no").alias("category_title"))
    )


def build_category_app_documents(store: Store) -> DataFrame:
    """Build a denormalized copy of each app for every known category it is linked to."""
    links_df = store["apps_categories"].select("category_id", "app_id")
    valid_links_df = lookup(
        links_df, category_documents(store).select("category_id"), "category_id", "semi"
    ).distinct()
    doc_paths_df = valid_links_df.withColumn(
        "doc_path", document_path("categories", "category_id", "apps", "app_id")
    )
    return lookup(
        doc_paths_df,
        store["apps"].withColumnRenamed("id", "app_id"),
        "app_id",
        skewed_like=links_df,
    )


def _upsert_documents(
    draft: Draft, collection: str, documents_df: DataFrame, key: str
) -> Write:
    return replace(
        collection,
        upsert(
            draft.read(collection, or_empty=documents_df.schema), documents_df, [key]
        ),
    )


def _write_subcollection(
    draft: Draft, store: Store, collection: str, documents_df: DataFrame
) -> Write:
    if collection in draft.tables:
        documents_df = delete_by_keys(
            draft.read(collection), select_app_ids(store["apps"]), ["app_id"]
        ).unionByName(documents_df)
    return replace(collection, documents_df)


def store_reviews(draft: Draft, store: Store) -> Counts:
    """Overwrite the review documents of the apps in ``store``, leaving other apps' reviews unchanged."""
    return draft.write(
        _write_subcollection(draft, store, APP_REVIEWS, review_documents(store))
    )


def store_apps(draft: Draft, store: Store) -> Counts:
    """Upsert the apps in ``store`` with their sub-collections. An existing id has its whole document replaced."""
    subcollections = build_page_documents(store) | {
        APP_REVIEWS: review_documents(store)
    }
    return draft.write(
        _upsert_documents(draft, APPS, store["apps"], "id"),
        *[_write_subcollection(draft, store, *item) for item in subcollections.items()]
    )


def store_categories(draft: Draft, store: Store) -> Counts:
    """Upsert the non-empty categories by ``category_id`` and their app documents by ``doc_path``."""
    write_counts = draft.write(
        _upsert_documents(
            draft, CATEGORY_APPS, build_category_app_documents(store), "doc_path"
        )
    )
    non_empty_ids_df = draft.read(CATEGORY_APPS).select("category_id").distinct()
    categories = category_documents(store).join(non_empty_ids_df, "category_id", "semi")
    return write_counts | draft.write(
        _upsert_documents(draft, CATEGORIES, categories, "category_id")
    )


def count_documents(warehouse: Warehouse) -> DataFrame:
    """Return the ``doc_count`` of each stored ``collection``. ``all_apps`` counts app documents at any depth."""
    apps = warehouse.read(APPS)
    category_apps = warehouse.read(CATEGORY_APPS)
    collections = {
        "apps": apps,
        "apps/pricing_plans": warehouse.read(APP_PLANS),
        "apps/key_benefits": warehouse.read(APP_BENEFITS),
        "apps/reviews": warehouse.read(APP_REVIEWS),
        "categories": warehouse.read(CATEGORIES),
        "categories/apps": category_apps,
        "all_apps": select_app_ids(apps).union(category_apps.select("app_id")),
    }
    return count_rows(collections).toDF("collection", "doc_count")


def nest_app_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per app and return each with its review document count."""
    warehouse = Warehouse.scratch(spark, "app_documents")
    warehouse.apply(store_apps, read_appstore_tables(spark, data_dir))
    review_counts_df = (
        warehouse.read(APP_REVIEWS)
        .groupBy(F.col("app_id").alias("id"))
        .agg(F.count("*").alias("review_docs"))
    )
    return (
        app_documents(warehouse)
        .withColumn(
            "key_benefits",
            F.transform(
                "key_benefits", lambda benefit: benefit.dropFields("benefit_id")
            ),
        )
        .join(review_counts_df, "id", "left")
        .fillna(0, ["review_docs"])
    )


def nest_category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category collection and return the app documents in each category."""
    warehouse = Warehouse.scratch(spark, "category_documents")
    warehouse.apply(store_categories, read_appstore_tables(spark, data_dir))
    category_apps = warehouse.read(CATEGORY_APPS)
    leading_cols = ["category_id", "app_id", "category_title"]
    joined_df = lookup(category_apps, warehouse.read(CATEGORIES), "category_id")
    return joined_df.select(
        *leading_cols,
        *[name for name in category_apps.columns if name not in leading_cols]
    )


def scan_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each app's review sub-collection and read the reviews of all apps back as one collection."""
    warehouse = Warehouse.scratch(spark, "review_documents")
    warehouse.apply(store_reviews, read_appstore_tables(spark, data_dir))
    return warehouse.read(APP_REVIEWS).drop("doc_path")


def count_collection_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the app and category collections, and count the documents in each collection and sub-collection."""
    warehouse = Warehouse.scratch(spark, "document_counts")
    store = read_appstore_tables(spark, data_dir)
    warehouse.apply(store_apps, store)
    warehouse.apply(store_categories, store)
    return count_documents(warehouse)
