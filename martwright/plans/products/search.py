"""Query product documents. A field matches a value if it equals that string or is an array containing it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.documents import (
    field_matches,
    may_contain_string,
    number_field,
    string_field,
    strings_field,
)
from martwright.operators.parsing import parse_json_objects
from martwright.operators.ranking import number_rows, top_k
from martwright.session import materialize
from martwright.sources.tables import read_table

CHEWS_CATEGORY = "Snacks, Sweet snacks, Confectioneries, Candies, Chews"
# Fields that hold a string in some documents and an array of strings in others.
LIST_FIELDS = ("brands", "countries")


def filter_products(products: DataFrame, **filters: str | Sequence[str]) -> DataFrame:
    """Return valid documents, with their parsed ``body``, where each field in ``filters`` matches any of its values.

    A prefilter on the raw text avoids parsing documents that cannot match.
    """
    values_by_field = {
        name: [value] if isinstance(value, str) else value
        for name, value in filters.items()
    }
    for values in values_by_field.values():
        products = products.where(may_contain_string(F.col("doc"), *values))
    matches = parse_json_objects(products, "doc", "body").where(
        F.col("body").isNotNull()
    )
    for name, values in values_by_field.items():
        matches = matches.where(field_matches(F.col("body"), name, *values))
    return matches


def extract_text_fields(*names: str) -> list[Column]:
    """Extract fields from ``body`` as string columns, or as string array columns for ``LIST_FIELDS``."""
    return [
        (strings_field if name in LIST_FIELDS else string_field)(
            F.col("body"), name
        ).alias(name)
        for name in names
    ]


def count_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all products, those with plastic packaging, and those in the chews category."""
    return filter_products(read_table(spark, data_dir, "food_products")).select(
        F.count("*").alias("all_products"),
        F.count_if(field_matches(F.col("body"), "packaging", "Plastic")).alias(
            "plastic_products"
        ),
        F.count_if(field_matches(F.col("body"), "categories", CHEWS_CATEGORY)).alias(
            "chew_products"
        ),
    )


def find_products_in_category(
    spark: SparkSession, data_dir: str, category: str = CHEWS_CATEGORY
) -> DataFrame:
    """Return the IDs and names of products that match ``category`` exactly."""
    matches = filter_products(
        read_table(spark, data_dir, "food_products"), categories=category
    )
    return matches.select("product_id", *extract_text_fields("product_name"))


def find_products_by_origin_and_store(
    spark: SparkSession,
    data_dir: str,
    origin: str = "Veskadale, TX",
    store: str = "Pelvane Market",
) -> DataFrame:
    """Return products manufactured in ``origin`` and sold by ``store``."""
    matches = filter_products(
        read_table(spark, data_dir, "food_products"),
        manufacturing_places=origin,
        stores=store,
    )
    return matches.select(
        "product_id", *extract_text_fields("code", "creator", "product_name", "brands")
    )


def find_products_modified_since(
    spark: SparkSession, data_dir: str, since: int = 1_601_856_000
) -> DataFrame:
    """Return products modified at or after ``since``, in epoch seconds (default: 5 October 2020)."""
    products = filter_products(read_table(spark, data_dir, "food_products"))
    modified = products.where(number_field(F.col("body"), "last_modified_t") >= since)
    return modified.select("product_id", *extract_text_fields("code", "product_name"))


def list_brand_products(
    spark: SparkSession, data_dir: str, brand: str = "Harvelo Pantry"
) -> DataFrame:
    """Return a brand's products that have a non-null name, sorted and numbered by name."""
    matches = filter_products(
        read_table(spark, data_dir, "food_products"), brands=brand
    )
    output_fields = ["product_name", "creator", "brands"]
    named_products = materialize(
        matches.select("product_id", *extract_text_fields(*output_fields)).dropna(
            subset=["product_name"]
        ),
        "brand",
    )
    ranked = number_rows(named_products, [], ["product_name", "product_id"], "rank_no")
    return ranked.select("product_id", "rank_no", *output_fields).orderBy("rank_no")


def first_products_of_brands(
    spark: SparkSession,
    data_dir: str,
    brands: Sequence[str] = ("z&z's", "korvo", "Korvo", "olvio", "glimburst"),
) -> DataFrame:
    """Return the first five products by name (nulls first) that match any of the given brand spellings."""
    matches = filter_products(
        read_table(spark, data_dir, "food_products"), brands=brands
    )
    return top_k(
        matches.select("product_id", *extract_text_fields("product_name", "brands")),
        ["product_name", "product_id"],
        5,
    )
