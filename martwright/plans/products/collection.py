"""Load and update the product collection. Documents are stored as raw JSON text to preserve unknown fields."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.functions.documents import field_names, integer_field, set_json_fields
from martwright.functions.keys import content_hash_id
from martwright.operators.changes import cluster_by, delete_by_keys, merge_by_key
from martwright.operators.joins import lookup
from martwright.operators.parsing import parse_json_objects
from martwright.operators.quality import (
    check_primary_key,
    enforce_checks,
    reconcile_row_counts,
)
from martwright.operators.shaping import stack, create_summary_df
from martwright.operators.skew import measured
from martwright.plans.products.search import filter_products, extract_text_fields
from martwright.session import materialize, materialize_with_count
from martwright.sources.documents import read_documents
from martwright.sources.draft import Counts, Draft, append, replace
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

STAGED_PRODUCTS = "staging.products"
PRODUCTS = "products.documents"
INVALID_DOCUMENTS = "quarantine.product_documents"
EDITS = "audit.product_edits"
LATEST_BY_CODE = "products.latest_by_code"
SEEN_VERSIONS = "products.seen_versions"

DOCUMENT_COLUMNS = ["product_id", "doc"]


def restore(draft: Draft, products: DataFrame) -> Counts:
    """Overwrite the collection with the ``products`` that are valid JSON objects, and quarantine the rest.

    ``staging.products`` holds both valid and invalid documents, with common fields extracted as typed columns.
    """
    is_valid = F.col("body").isNotNull()
    parsed = parse_json_objects(products, "doc", "body").select(
        *DOCUMENT_COLUMNS,
        is_valid.alias("valid"),
        F.when(is_valid, F.size(field_names(F.col("doc")))).alias("field_count"),
        *extract_text_fields(
            "code", "product_name", "creator", "categories", "brands", "countries"
        ),
        integer_field(F.col("body"), "last_modified_t").alias("last_modified_t"),
    )
    metrics = Observation()
    observed = parsed.observe(
        metrics,
        F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid")).alias("broken"),
    )
    draft.write(replace(STAGED_PRODUCTS, observed, partition_by="valid"))
    draft.name_partitions(PRODUCTS, STAGED_PRODUCTS, ["true"], DOCUMENT_COLUMNS)
    draft.name_partitions(
        INVALID_DOCUMENTS, STAGED_PRODUCTS, ["false"], DOCUMENT_COLUMNS
    )
    enforce_checks(
        check_primary_key("products_primary_key", draft.read(PRODUCTS), ["product_id"])
    )
    return metrics.get


def restore_files(draft: Draft, path: str) -> Counts:
    """Restore the collection from JSON Lines files.

    Each non-blank line is counted under ``valid``, ``broken`` or ``repeats`` (duplicates of an earlier line with the
    same ID and text). Duplicates are detected by content hash to avoid shuffling the document text.
    """
    lines = read_documents(draft.spark, path, "product_id")
    position_cols = ["file_name", "line_no"]
    digests = lines.select(
        content_hash_id(*DOCUMENT_COLUMNS).alias("digest"),
        F.struct(*position_cols).alias("at"),
    )
    digests, line_count = materialize_with_count(digests, "line-digests")
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("at").alias("first"), F.count("*").alias("lines"))
        .where("lines > 1")
    )
    duplicate_positions = (
        lookup(digests, measured(duplicate_groups), "digest")
        .where("at != first")
        .select("at.*")
    )
    duplicates, duplicate_count = materialize_with_count(
        duplicate_positions, "repeated-lines"
    )
    counts = restore(
        draft, lines.join(duplicates, position_cols, "anti").select(DOCUMENT_COLUMNS)
    ) | {"repeats": duplicate_count}
    reconcile_row_counts("lines", line_count, **counts)
    return counts


def store_by_id(draft: Draft, products: DataFrame) -> Counts:
    """Overwrite the collection with the ``products`` that are valid JSON objects, range-partitioned and sorted by ID.

    Pass the stored collection itself to recluster it after edits.
    """
    valid_products = materialize(
        filter_products(products).select(DOCUMENT_COLUMNS), "objects"
    )
    return draft.write(replace(PRODUCTS, cluster_by(valid_products, "product_id")))


def fetch_by_ids(collection: DataFrame, ids: Collection[str]) -> DataFrame:
    """Return each distinct ID with a ``found`` flag and, if found, its ``field_names`` and full ``doc``.

    The ID filter is pushed down to the scan, which skips most of a collection written by ``store_by_id``.
    """
    ids = list(dict.fromkeys(ids))
    requested = create_summary_df(
        collection.sparkSession, [[value] for value in ids], "product_id string"
    )
    joined = requested.join(
        collection.where(F.col("product_id").isin(ids)), "product_id", "left"
    )
    return joined.select(
        "product_id",
        F.isnotnull("doc").alias("found"),
        field_names(F.col("doc")).alias("field_names"),
        "doc",
    )


def edit(
    draft: Draft,
    remove: Column,
    update: Column,
    changes: Mapping[str, object],
    new: DataFrame,
) -> Counts:
    """Delete documents matching ``remove``, apply ``changes`` to others matching ``update``, and insert ``new`` ones.

    The conditions may reference ``product_id`` and ``body``. A new document's ID is a hash of its ``doc`` text, so
    inserts are idempotent. ``audit.product_edits`` records the deleted and updated IDs.
    """
    products = draft.read(PRODUCTS)
    action = F.when(remove, "removed").when(update, "updated")
    metrics = Observation()
    edits = (
        filter_products(products)
        .select("product_id", action.alias("action"))
        .dropna()
        .observe(
            metrics,
            *[
                F.count_if(F.col("action") == kind).alias(kind)
                for kind in ("removed", "updated")
            ],
        )
    )
    draft.write(replace(EDITS, edits))

    edits = draft.read(EDITS)
    to_update = lookup(
        products, edits.where("action = 'updated'"), "product_id", "semi"
    )
    to_insert = (
        filter_products(new)
        .select(F.substring(content_hash_id("doc"), 1, 24).alias("product_id"), "doc")
        .distinct()
    )
    remaining_ids = delete_by_keys(
        products.select("product_id"), edits.where("action = 'removed'"), ["product_id"]
    )
    result = stack(
        [
            delete_by_keys(products, edits, ["product_id"]),
            to_update.withColumn("doc", set_json_fields(F.col("doc"), changes)),
            to_insert.join(remaining_ids, "product_id", "anti"),
        ]
    )
    row_counts = draft.write(replace(PRODUCTS, result))
    return {
        **metrics.get,
        "inserted": row_counts[PRODUCTS] - products.count() + metrics.get["removed"],
    }


def describe_documents(products: DataFrame) -> DataFrame:
    """Return each valid document with its product name, creator and field names."""
    return filter_products(products).select(
        "product_id",
        *extract_text_fields("product_name", "creator"),
        field_names(F.col("doc")).alias("field_names"),
        "doc",
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("code")
        .agg(
            F.max(F.struct("last_modified_t", *DOCUMENT_COLUMNS)).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        .select(
            "code",
            "latest.product_id",
            "latest.last_modified_t",
            "latest.doc",
            "versions",
        )
    )


def upsert_by_code(draft: Draft, batch: DataFrame) -> Counts:
    """Upsert a batch, keeping the most recently modified document and a count of ``versions`` per barcode.

    Previously processed versions are skipped, so batches may overlap, be replayed or arrive out of order.
    """
    seen_versions = draft.read(SEEN_VERSIONS, or_empty="version_id string")
    deduplicated = batch.withColumn(
        "version_id", content_hash_id(*DOCUMENT_COLUMNS)
    ).dropDuplicates(["version_id"])
    new_versions = filter_products(
        deduplicated.join(seen_versions, "version_id", "anti")
    ).select(
        "version_id",
        *extract_text_fields("code"),
        "product_id",
        integer_field(F.col("body"), "last_modified_t").alias("last_modified_t"),
        "doc",
        F.lit(1).cast("bigint").alias("versions"),
    )
    new_versions = materialize(new_versions.dropna(subset=["code"]), "versions")

    incoming = new_versions.drop("version_id")
    latest = merge_by_key(
        draft.read(LATEST_BY_CODE, or_empty=incoming.schema),
        incoming,
        "code",
        _get_latest_versions,
    )
    row_counts = draft.write(
        replace(LATEST_BY_CODE, latest),
        append(SEEN_VERSIONS, new_versions.select("version_id")),
    )
    return {
        "new_versions": row_counts[SEEN_VERSIONS],
        "codes": row_counts[LATEST_BY_CODE],
    }


def load_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the exported collection and return each document's validity flag and typed fields."""
    warehouse = Warehouse.scratch(spark, "products")
    warehouse.apply(restore, read_table(spark, data_dir, "food_products"))
    return warehouse.read(STAGED_PRODUCTS).drop("doc")
