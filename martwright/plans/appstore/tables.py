"""Schemas and foreign keys for the seven app store tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.tables import SCHEMAS, read_table

Store = Mapping[str, DataFrame]

# These four tables arrive unioned in ``app_details``. All their columns are strings.
DETAIL_COLUMNS = {
    "categories": ["category_id", "title"],
    "apps_categories": ["app_id", "category_id"],
    "key_benefits": ["app_id", "title", "description"],
    "pricing_plan_features": ["pricing_plan_id", "app_id", "feature"],
}
TABLE_SCHEMAS = {
    "apps": SCHEMAS["apps"],
    "pricing_plans": SCHEMAS["pricing_plans"],
    "reviews": SCHEMAS["app_reviews"],
    **{
        name: ", ".join(f"{column} string" for column in columns)
        for name, columns in DETAIL_COLUMNS.items()
    },
}
# Inserts and deletes of an app cascade to these tables. Reviews are retained when their app is deleted.
APP_CHILD_TABLES = (
    "pricing_plans",
    "apps_categories",
    "key_benefits",
    "pricing_plan_features",
)


class ForeignKey(NamedTuple):
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("apps_categories", "app_id", "apps", "id"),
    ForeignKey("apps_categories", "category_id", "categories", "category_id"),
    ForeignKey("key_benefits", "app_id", "apps", "id"),
    ForeignKey("pricing_plan_features", "app_id", "apps", "id"),
    ForeignKey("pricing_plan_features", "pricing_plan_id", "pricing_plans", "id"),
    ForeignKey("reviews", "app_id", "apps", "id"),
)


def stored(name: str) -> str:
    """Return the table's qualified name in the warehouse."""
    return f"store.{name}"


def read_appstore_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the seven tables, keyed by name. Tables from ``app_details`` keep their file order in ``detail_no``."""
    details = read_table(spark, data_dir, "app_details")
    return {
        "apps": read_table(spark, data_dir, "apps"),
        "pricing_plans": read_table(spark, data_dir, "pricing_plans"),
        "reviews": read_table(spark, data_dir, "app_reviews"),
        **{
            name: details.where(F.col("source_table") == name).select(
                "detail_no", *columns
            )
            for name, columns in DETAIL_COLUMNS.items()
        },
    }


def select_app_ids(apps: DataFrame) -> DataFrame:
    """Select ``id`` as ``app_id``, the join key used by the child tables."""
    return apps.select(F.col("id").alias("app_id"))
