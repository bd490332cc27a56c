import pytest
from pyspark.sql import functions as F

from martwright.operators.quality import AuditError
from martwright.plans.appstore import changes, documents, integrity, loading
from martwright.plans.appstore.tables import DETAIL_COLUMNS, TABLE_SCHEMAS, stored
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    frame,
    stopping_at_publication,
)


def make_appstore_tables(spark, **rows_by_table):
    """Build all seven tables, empty unless rows are provided. Detail rows are numbered in input order."""
    tables = {
        name: frame(spark, TABLE_SCHEMAS[name], rows_by_table.get(name, []))
        for name in TABLE_SCHEMAS
    }
    for name in DETAIL_COLUMNS:
        numbered_rows = [
            (detail_no, *row)
            for detail_no, row in enumerate(rows_by_table.get(name, []))
        ]
        tables[name] = frame(
            spark, f"detail_no bigint, {TABLE_SCHEMAS[name]}", numbered_rows
        )
    return tables


@pytest.fixture
def store(spark):
    return make_appstore_tables(
        spark,
        apps=[
            dict(id="a", rating=4.0, reviews_count=8),
            dict(id="b", reviews_count=0),
            dict(id="c"),
        ],
        pricing_plans=[
            ("p2", "a", "Pro", 9.0),
            ("p1", "a", "Free", 0.0),
            ("p3", "b", None, None),
        ],
        reviews=[
            ("a", "Kit", 5, None),
            ("a", "Kit", 5, None),
            ("b", None, None, None),
            ("gone", "Lee", 1, None),
        ],
        categories=[("tools", "Old title"), ("tools", "Tools"), ("empty", "Empty")],
        apps_categories=[("a", "tools"), ("a", "tools"), ("b", "tools"), (None, None)],
        key_benefits=[("a", "Quick", None), ("a", "Quick", None)],
        pricing_plan_features=[
            ("p2", "a", "z"),
            ("p2", "a", None),
            ("p2", "b", "misfiled"),
            ("p2", "a", "a"),
        ],
    )


@pytest.fixture
def stocked(warehouse, store):
    warehouse.store({stored(name): df for name, df in store.items()})
    return warehouse


def apply_with_restarts(warehouse, job, *args):
    """Simulate a crash before the job publishes, then rerun it twice with the same change ID."""
    with stopping_at_publication(), pytest.raises(SimulatedCrash):
        warehouse.apply(job, *args, change_id="change")
    warehouse.apply(job, *args, change_id="change")
    return warehouse.apply(job, *args, change_id="change")


def test_halve_prices_applies_exactly_once(stocked):
    assert apply_with_restarts(stocked, changes.halve_prices) == {"updated": 1}
    assert_rows_equal(
        stocked.read(stored("pricing_plans")).select("price"), [(4.5,), (0.0,), (None,)]
    )
    assert stocked.read(stored("pricing_plans")).columns == [
        "id",
        "app_id",
        "title",
        "price",
    ]
    assert_rows_equal(stocked.read(changes.PRICE_CHANGES), [("p2", 9.0)])


def test_add_reviews_updates_reviews_and_apps_exactly_once(spark, stocked):
    ratings = [("a", 5), ("a", 4), ("a", None), (None, 3), ("gone", 3)]
    batch_df = frame(
        spark,
        "app_reviews",
        [dict(app_id=app_id, rating=rating) for app_id, rating in ratings],
    )
    assert apply_with_restarts(stocked, changes.add_reviews, batch_df) == {
        "appended": 2,
        "quarantined": 3,
    }
    assert stocked.read(stored("reviews")).count() == 6
    assert_rows_equal(
        stocked.read(stored("apps")).select("id", "rating", "reviews_count"),
        [("a", 4.1, 10), ("b", None, 0), ("c", None, None)],
    )
    assert_rows_equal(
        stocked.read(changes.REJECTED_REVIEWS).select("reason"),
        [("no_rating",)] + [("unknown_app",)] * 2,
    )


def test_insert_apps_is_atomic_per_app(spark, stocked):
    batch_tables = make_appstore_tables(
        spark,
        apps=[dict(id=id_) for id_ in ("good", "lost", "borrower", "copier", "a")],
        pricing_plans=[
            ("own", "good", None, 1.0),
            ("p9", "lost", None, 1.0),
            ("p1", "copier", None, 1.0),
        ],
        apps_categories=[
            ("good", "tools"),
            ("good", None),
            ("lost", "tools"),
            ("lost", "nowhere"),
        ],
        key_benefits=[("good", "Quick", None), ("stray", "Quick", None)],
        pricing_plan_features=[(plan, "good", "x") for plan in ("own", "p1", None)]
        + [("own", "borrower", "x")],
    )
    counts = apply_with_restarts(stocked, changes.insert_apps, batch_tables)
    assert_rows_equal(
        stocked.read(changes.REJECTED_APPS),
        [
            ("lost", ["unknown_category"]),
            ("borrower", ["unknown_plan"]),
            ("copier", ["plan_id_taken"]),
            ("a", ["app_id_taken"]),
            ("stray", ["app_not_in_batch"]),
        ],
    )
    assert (counts["apps_categories.inserted"], counts["apps_categories.refused"]) == (
        2,
        2,
    )
    assert_rows_equal(
        stocked.read(stored("apps")).select("id"), [("a",), ("b",), ("c",), ("good",)]
    )
    assert_rows_equal(
        stocked.read(stored("pricing_plans")).select("id"),
        [("p1",), ("p2",), ("p3",), ("own",)],
    )
    assert stocked.read(changes.REJECTED_ROWS).count() == 10


def test_delete_apps_cascades_by_app_id_and_preserves_reviews(stocked):
    apply_with_restarts(stocked, changes.delete_apps, F.col("reviews_count") == 0)
    assert_rows_equal(stocked.read(stored("apps")).select("id"), [("a",), ("c",)])
    assert_rows_equal(
        stocked.read(stored("apps_categories")).select("app_id"),
        [("a",), ("a",), (None,)],
    )
    assert_rows_equal(
        stocked.read(stored("pricing_plan_features")).select("app_id"), [("a",)] * 3
    )
    assert stocked.read(stored("reviews")).count() == 4


def test_table_with_orphans_is_reported_and_not_published(warehouse, store):
    warehouse.apply(integrity.publish_sound_tables, store)
    assert {name for name in store if stored(name) not in warehouse.tables()} == {
        "reviews"
    }
    assert_rows_equal(
        warehouse.read(integrity.REPORT_TABLE).where("NOT passed"),
        [("reviews", "app_id", "apps", 4, 1, 1, False)],
    )
    assert_rows_equal(
        warehouse.read(integrity.VIOLATIONS_TABLE).select(
            F.get_json_object("row", "$.author")
        ),
        [("Lee",)],
    )


def test_load_files_is_incremental_maps_columns_by_position_and_rejects_duplicate_ids(
    warehouse, tmp_path
):
    input_dir = tmp_path / "plan files"
    input_dir.mkdir()

    def write_and_load(filename, line):
        (input_dir / filename).write_text(f"any,four,header,names\n{line}\n")
        warehouse.apply(loading.load_files, {"pricing_plans": str(input_dir)})

    write_and_load("first.csv", 'p1,a,"",1.5')
    write_and_load("second [2].csv", "p2,a,,")
    with pytest.raises(AuditError, match="pricing_plans_id"):
        write_and_load("third.csv", "p1,b,Again,2")
    assert_rows_equal(
        warehouse.read(stored("pricing_plans")),
        [("p1", "a", "", 1.5), ("p2", "a", None, None)],
    )
    assert_rows_equal(
        loading.profile_store(warehouse).drop("table_name"),
        [(2, 2, 2)] + [(0, 0, 0)] * 6,
    )


def test_app_documents_are_nested_on_read_and_upserted_by_id(spark, warehouse, store):
    warehouse.apply(documents.store_apps, store)
    assert not [
        table
        for table in warehouse.tables().values()
        if "array" in table.schema.simpleString()
    ]
    apps_df = documents.app_documents(warehouse)
    assert_rows_equal(
        documents.app_documents(warehouse, F.col("id") == "a"),
        apps_df.where("id = 'a'"),
    )
    assert_rows_equal(
        apps_df.select(
            "id", "pricing_plans", F.size(F.array_distinct("key_benefits.benefit_id"))
        ),
        [
            ("a", [("p1", "Free", 0.0, []), ("p2", "Pro", 9.0, ["z", None, "a"])], 2),
            ("b", [("p3", None, None, [])], 0),
            ("c", [], 0),
        ],
    )
    assert_rows_equal(
        warehouse.read(documents.APP_REVIEWS).select("app_id", "copy_no"),
        [("a", 1), ("a", 2), ("b", 1)],
    )

    warehouse.apply(
        documents.store_apps,
        make_appstore_tables(spark, apps=[dict(id="a", title="Rewritten")]),
    )
    apps_df = documents.app_documents(warehouse).select(
        "id", "title", F.size("pricing_plans")
    )
    assert_rows_equal(apps_df, [("a", "Rewritten", 0), ("b", None, 1), ("c", None, 0)])
    assert_rows_equal(warehouse.read(documents.APP_REVIEWS).select("app_id"), [("b",)])


def test_review_ids_are_unique_and_independent_of_row_order(store):
    reviews = documents.review_documents(store).collect()
    assert len({review.review_id for review in reviews}) == 3
    assert_rows_equal(
        documents.review_documents(
            store | {"reviews": store["reviews"].repartition(3)}
        ),
        reviews,
    )


def test_store_categories_deduplicates_apps_and_keeps_latest_title(warehouse, store):
    for _ in range(2):
        warehouse.apply(documents.store_categories, store)
    assert_rows_equal(warehouse.read(documents.CATEGORIES), [("tools", "Tools")])
    paths_df = warehouse.read(documents.CATEGORY_APPS).select("doc_path")
    assert_rows_equal(
        paths_df, [("categories/tools/apps/a",), ("categories/tools/apps/b",)]
    )
