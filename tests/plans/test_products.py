import json

import pytest
from pyspark.sql import functions as F

from martwright.functions.documents import field_matches, string_field
from martwright.plans.products import collection
from martwright.plans.products.collection import PRODUCTS
from martwright.plans.products.search import filter_products
from tests.support import assert_rows_equal, frame, count_scanned_rows


def products(spark, **docs):
    return frame(
        spark, "food_products", [(id_, json.dumps(doc)) for id_, doc in docs.items()]
    )


def test_filter_requires_all_fields_to_match_at_top_level(spark):
    products_df = products(
        spark,
        both={"brands": ["x", "Café"], "stores": "Corner"},
        other_spelling={"brands": "Cafe", "stores": ["Corner"]},
        one_field={"brands": "Café"},
        nested={"inner": {"brands": "Café"}, "stores": "Corner"},
        not_an_object=[{"brands": "Café", "stores": "Corner"}],
    )
    matched_df = filter_products(products_df, brands=["Café", "Cafe"], stores="Corner")
    assert_rows_equal(matched_df.select("product_id"), [("both",), ("other_spelling",)])


def test_restore_preserves_documents_and_quarantines_malformed_lines(
    warehouse, tmp_path
):
    # Synthetic dump whose last line is intentionally truncated.
    valid_line = (
        '{"_id": {"$oid": "5a"}, "code": 7, "unheard_of": [1.0], "brands": "A"}'
    )
    truncated_line = '{"_id": "5b", "co'
    (tmp_path / "dump.jsonl").write_text(
        f"{valid_line}\n{valid_line}\n{truncated_line}\n"
    )
    for _ in range(2):
        counts = warehouse.apply(collection.restore_files, str(tmp_path / "dump.jsonl"))
        assert counts == {"valid": 1, "broken": 1, "repeats": 1}
    assert_rows_equal(warehouse.read(PRODUCTS), [("5a", valid_line)])
    assert_rows_equal(
        warehouse.read(collection.INVALID_DOCUMENTS).select("doc"), [(truncated_line,)]
    )
    assert_rows_equal(
        warehouse.read(collection.STAGED_PRODUCTS).select(
            "valid", "field_count", "code", "brands"
        ),
        [(True, 4, None, ["A"]), (False, None, None, None)],
    )


def test_identical_lines_without_id_are_not_deduplicated(warehouse, tmp_path):
    # Synthetic dump with two intentionally malformed lines.
    (tmp_path / "dump.jsonl").write_text('{"a": 1}\n{"a": 1}\n{"a\n{"a\n')
    counts = warehouse.apply(collection.restore_files, str(tmp_path / "dump.jsonl"))
    assert counts == {"valid": 2, "broken": 2, "repeats": 0}


def test_lookup_by_id_avoids_full_scan(as_if_large, spark, warehouse):
    docs = {f"{n * 37 % 800:03}": {"b": None, "a": n} for n in range(800)} | {
        "list": [1]
    }
    warehouse.apply(collection.store_by_id, products(spark, **docs))
    result_df = collection.fetch_by_ids(
        warehouse.read(PRODUCTS), ["037", "037", "list", "none"]
    )
    missing_rows = [(id_, False, None, None) for id_ in ("list", "none")]
    expected = [("037", True, ["a", "b"], '{"b": null, "a": 1}'), *missing_rows]
    assert_rows_equal(result_df, expected)
    assert count_scanned_rows(result_df) < 200
    assert_rows_equal(collection.fetch_by_ids(warehouse.read(PRODUCTS), []), [])


def test_edit_preserves_other_fields_and_is_idempotent(spark, warehouse):
    packaged_doc = {
        "name": "Chew",
        "packaging": ["Plastic"],
        "facts": {"creator": "lab", "sugar": 12.0},
        "none": None,
    }
    products_df = products(
        spark,
        nameless={"packaging": "Plastic"},
        wrapped=packaged_doc,
        plain={"name": "Nut"},
    )
    warehouse.store({PRODUCTS: products_df})
    edits = dict(
        remove=string_field(F.col("body"), "name").isNull(),
        update=field_matches(F.col("body"), "packaging", "Plastic"),
        changes={"creator": "curator"},
        new=frame(spark, "doc string", [('{"name": "New"}',)]),
    )
    assert warehouse.apply(collection.edit, **edits) == {
        "removed": 1,
        "updated": 1,
        "inserted": 1,
    }
    assert warehouse.apply(collection.edit, **edits) == {
        "removed": 0,
        "updated": 1,
        "inserted": 0,
    }

    docs = dict(warehouse.read(PRODUCTS).collect())
    assert json.dumps(json.loads(docs.pop("wrapped"))) == json.dumps(
        packaged_doc | {"creator": "curator"}
    )
    assert docs.pop("plain") == '{"name": "Nut"}'
    assert list(docs.values()) == ['{"name": "New"}']


@pytest.mark.parametrize("batches", [["abcdef"], ["cd", "abef", "ac"]])
def test_upsert_keeps_latest_version_regardless_of_batching(spark, warehouse, batches):
    docs = {
        "a": {"code": "1", "last_modified_t": 5, "only_here": True},
        "b": {"code": "1", "last_modified_t": 5},
        "c": {"code": "1", "last_modified_t": "9"},
        "d": {"code": "2"},
        "e": {"code": 2, "last_modified_t": 9},
        "f": {"code": "1", "last_modified_t": 4},
    }
    for batch in batches:
        warehouse.apply(
            collection.upsert_by_code,
            products(spark, **{id_: docs[id_] for id_ in batch}),
        )
    assert_rows_equal(
        warehouse.read(collection.LATEST_BY_CODE),
        [
            ("1", "b", 5, json.dumps(docs["b"]), 4),
            ("2", "d", None, json.dumps(docs["d"]), 1),
        ],
    )
