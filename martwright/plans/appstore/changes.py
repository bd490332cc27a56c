"""Insert, update and delete jobs for the app store tables. Each job publishes its tables atomically.

Run ``halve_prices``, ``insert_apps`` and ``add_reviews`` with a ``change_id`` to make them idempotent on restart.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.operators.changes import (
    delete_by_keys,
    delete_where,
    update_running_mean,
    update_where,
)
from martwright.operators.joins import lookup
from martwright.operators.profiling import count_rows
from martwright.operators.quality import (
    count_key_references,
    orphans,
    find_key_conflicts,
)
from martwright.operators.shaping import stack, create_summary_df
from martwright.operators.skew import measured
from martwright.plans.appstore.tables import (
    APP_CHILD_TABLES,
    Store,
    select_app_ids,
    read_appstore_tables,
    stored,
)
from martwright.sources.draft import Counts, Draft, append, replace
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

PRICE_CHANGES = "audit.price_changes"
ADDED_REVIEWS = "audit.added_reviews"
REJECTED_APPS = "quarantine.refused_apps"
REJECTED_ROWS = "quarantine.refused_app_rows"
REJECTED_REVIEWS = "quarantine.reviews"

APP_TABLES = ("apps", *APP_CHILD_TABLES)


def halve_prices(draft: Draft) -> Counts:
    """Halve every positive plan price and record the affected plans' old prices in ``audit.price_changes``."""
    plans_df = draft.read(stored("pricing_plans"))
    is_paid = F.col("price") > 0
    write_counts = draft.write(
        replace(
            stored("pricing_plans"),
            update_where(plans_df, is_paid, {"price": F.col("price") / 2}),
        ),
        replace(
            PRICE_CHANGES,
            plans_df.where(is_paid).select("id", F.col("price").alias("old_price")),
        ),
    )
    return {"updated": write_counts[PRICE_CHANGES]}


def delete_apps(
    draft: Draft, condition: Column, children: Sequence[str] = APP_CHILD_TABLES
) -> Counts:
    """Delete the apps matching ``condition``, cascading to ``children``. Return the remaining row counts."""
    apps = draft.read(stored("apps"))
    deleted_ids_df = measured(select_app_ids(apps.where(condition)))
    return draft.write(
        replace(stored("apps"), delete_where(apps, condition)),
        *[
            replace(
                stored(name),
                delete_by_keys(draft.read(stored(name)), deleted_ids_df, ["app_id"]),
            )
            for name in children
        ],
    )


def find_rejected_apps(batch: Store, store: Store) -> DataFrame:
    """Return each ``app_id`` in the batch that would violate a primary or foreign key, with the ``reasons``."""
    batch_plan_keys_df = batch["pricing_plans"].select(
        F.col("id").alias("pricing_plan_id"), "app_id"
    )
    unmatched_features_df = orphans(
        batch["pricing_plan_features"], "pricing_plan_id", store["pricing_plans"], "id"
    )
    referenced_app_ids_df = stack(
        batch[name].select("app_id") for name in APP_CHILD_TABLES
    ).distinct()
    violations_by_reason = {
        "app_id_taken": select_app_ids(
            find_key_conflicts(batch["apps"], store["apps"], "id")
        ),
        "plan_id_taken": find_key_conflicts(
            batch["pricing_plans"], store["pricing_plans"], "id"
        ),
        "app_not_in_batch": referenced_app_ids_df.join(
            select_app_ids(batch["apps"]), "app_id", "anti"
        ),
        "unknown_category": orphans(
            batch["apps_categories"], "category_id", store["categories"], "category_id"
        ),
        "unknown_plan": delete_by_keys(
            unmatched_features_df, batch_plan_keys_df, batch_plan_keys_df.columns
        ),
    }
    violations_df = stack(
        df.select("app_id", F.lit(reason).alias("reason"))
        for reason, df in violations_by_reason.items()
    )
    return violations_df.groupBy("app_id").agg(
        F.sort_array(F.collect_set("reason")).alias("reasons")
    )


def insert_apps(draft: Draft, batch: Store) -> Counts:
    """Insert new apps and their rows in the four child tables. Quarantine each invalid app with all its child rows.

    Returns the counts ``<table>.before``, ``<table>.inserted`` and ``<table>.refused``.
    """
    store = {name: draft.read(stored(name)) for name in (*APP_TABLES, "categories")}
    counts_before = count_rows(
        {f"{name}.before": store[name] for name in APP_TABLES}
    ).collect()
    draft.write(replace(REJECTED_APPS, find_rejected_apps(batch, store)))

    rejected_apps_df = draft.read(REJECTED_APPS)
    inserts = []
    rejected_dfs = []
    for name in APP_TABLES:
        batch_df = batch[name]
        join_key = "id" if name == "apps" else "app_id"
        rejected_keys_df = rejected_apps_df.withColumnRenamed("app_id", join_key)
        inserts.append(
            append(
                stored(name),
                lookup(batch_df, rejected_keys_df, join_key, "anti", nulls_match=True),
            )
        )
        rejected_dfs.append(
            lookup(batch_df, rejected_keys_df, join_key, nulls_match=True).select(
                F.lit(name).alias("table_name"),
                "reasons",
                F.to_json(F.struct(*batch_df.columns)).alias("row"),
            )
        )
    observation = Observation()
    rejection_metrics = [
        F.count_if(F.col("table_name") == name).alias(f"{name}.refused")
        for name in APP_TABLES
    ]
    write_counts = draft.write(
        *inserts,
        append(
            REJECTED_ROWS, stack(rejected_dfs).observe(observation, *rejection_metrics)
        ),
    )
    return (
        dict(counts_before)
        | {f"{name}.inserted": write_counts[stored(name)] for name in APP_TABLES}
        | observation.get
    )


def insert_and_report(warehouse: Warehouse, batch: Store, change_id: str) -> DataFrame:
    """Apply ``insert_apps`` idempotently and return its counts per table, with the current size in ``rows_after``."""
    counts = warehouse.apply(insert_apps, batch, change_id=change_id)
    summary_df = create_summary_df(
        warehouse.spark,
        [
            (
                name,
                *[
                    counts[f"{name}.{metric}"]
                    for metric in ("before", "inserted", "refused")
                ],
            )
            for name in APP_TABLES
        ],
        "table_name string, rows_before bigint, inserted bigint, refused bigint",
    )
    row_counts_df = count_rows(
        {name: warehouse.read(stored(name)) for name in APP_TABLES}
    )
    return summary_df.join(
        row_counts_df.withColumnRenamed("row_count", "rows_after"), "table_name"
    )


def validate_reviews(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why a review cannot count towards a rating; null for valid reviews."""
    joined_df = lookup(
        reviews, select_app_ids(apps).withColumn("known", F.lit(True)), "app_id", "left"
    )
    reason = F.when(F.isnull("known"), "unknown_app").when(
        F.isnull("rating"), "no_rating"
    )
    return joined_df.withColumn("reason", reason).drop("known")


def add_reviews(draft: Draft, batch: DataFrame) -> Counts:
    """Append valid reviews and incrementally update their apps' ``rating`` and ``reviews_count``.

    ``audit.added_reviews`` records how many reviews this batch added to each reviewed app.
    """
    apps = draft.read(stored("apps"))
    validated_df = validate_reviews(batch, apps)
    valid_df = validated_df.where(F.isnull("reason")).drop("reason")
    ratings_df = valid_df.select(F.col("app_id").alias("id"), "rating")
    updated_apps_df = update_running_mean(
        apps,
        ratings_df,
        key="id",
        value="rating",
        mean="rating",
        count="reviews_count",
        added="added_reviews",
    )
    write_counts = draft.write(
        replace(stored("apps"), updated_apps_df.drop("added_reviews")),
        replace(
            ADDED_REVIEWS,
            ratings_df.groupBy("id").agg(F.count("*").alias("added_reviews")),
        ),
        append(stored("reviews"), valid_df),
        append(REJECTED_REVIEWS, validated_df.where(F.col("reason").isNotNull())),
    )
    return {
        "appended": write_counts[stored("reviews")],
        "quarantined": write_counts[REJECTED_REVIEWS],
    }


def get_ratings_with_added_counts(warehouse: Warehouse) -> DataFrame:
    """Return each app's rating and review count, with the number of reviews added by the latest batch."""
    apps = warehouse.read(stored("apps")).select("id", "rating", "reviews_count")
    return apps.join(warehouse.read(ADDED_REVIEWS), "id", "left").fillna(
        0, ["added_reviews"]
    )


def halve_plan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve the positive prices in a scratch copy of the pricing plans and return the resulting table."""
    warehouse = Warehouse.scratch(spark, "price_cut")
    warehouse.store(
        {stored("pricing_plans"): read_table(spark, data_dir, "pricing_plans")}
    )
    warehouse.apply(halve_prices, change_id="halve-prices")
    plans_df = warehouse.read(stored("pricing_plans")).join(
        warehouse.read(PRICE_CHANGES), "id", "left"
    )
    return plans_df.withColumn("updated", F.isnotnull("old_price")).drop("old_price")


def delete_apps_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete apps with no reviews from a scratch copy, and report deleted and orphaned row counts per table."""
    store = read_appstore_tables(spark, data_dir)
    table_names = (*APP_TABLES, "reviews")
    warehouse = Warehouse.scratch(spark, "cascade")
    counts_before = warehouse.store({stored(name): store[name] for name in table_names})
    warehouse.apply(delete_apps, F.col("reviews_count") == 0)

    apps = warehouse.read(stored("apps"))

    def summarize_deletes(name: str) -> DataFrame:
        join_key = "id" if name == "apps" else "app_id"
        rows_after = F.coalesce(F.sum("child_rows"), F.lit(0))
        orphan_count = F.when(
            F.col(join_key).isNotNull() & ~F.col("found"), F.col("child_rows")
        )
        return count_key_references(
            warehouse.read(stored(name)), join_key, apps, "id"
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(counts_before[stored(name)]).cast("bigint").alias("rows_before"),
            (counts_before[stored(name)] - rows_after).alias("deleted"),
            rows_after.alias("rows_after"),
            F.coalesce(F.sum(orphan_count), F.lit(0)).alias("orphans_after"),
        )

    return stack(map(summarize_deletes, table_names))
