import math
import random

import pytest
from pyspark.sql import functions as F

from martwright.operators.graph import PropertyGraph
from martwright.operators.quality import AuditError
from martwright.plans.rentals import anchors, patterns, prices
from martwright.plans.rentals.graph import (
    delete_nodes,
    derive_listing_graph,
    store_graph,
    read_stored_graph,
)
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    frame,
    get_physical_plan,
    run_duckdb_sql,
)


def reviews(*entries):
    return [
        entry and dict(zip(("review_id", "user_id", "user_name"), entry))
        for entry in entries
    ]


@pytest.fixture
def listings(spark):
    first_listing_reviews = reviews(
        (1, 1, "Zed"),
        (1, 1, "Zed"),
        (2, 1, "Kit"),
        (3, None, "Nobody"),
        (None, 1, "Abe"),
        None,
    )
    rows = [
        dict(
            listing_id=1,
            host_id=1,
            amenities=["Washer", "Dryer", "Dryer", None],
            reviews=first_listing_reviews,
        ),
        dict(
            listing_id=2,
            host_id=1,
            amenities=["Washer", "Washer", "dryer"],
            reviews=reviews((4, 2, None)),
        ),
        dict(listing_id=3, reviews=reviews((4, 2, None), (4, 3, "Lee"))),
        dict(
            listing_id=4,
            host_id=2,
            amenities=["Washer"],
            reviews=reviews((None, 1, None)),
        ),
    ]
    return frame(spark, "listings", rows)


def test_node_ids_are_namespaced_by_label_and_null_ids_are_skipped(listings):
    counts_df = derive_listing_graph(listings).label_counts()
    assert_rows_equal(
        counts_df,
        [("Listing", 4), ("Host", 2), ("Amenity", 3), ("Review", 4), ("User", 3)],
    )


def test_patterns_return_one_row_per_path_on_stored_graph(warehouse, listings):
    assert warehouse.apply(store_graph, derive_listing_graph(listings)) == {
        "nodes": 16,
        "edges": 17,
    }
    graph = read_stored_graph(warehouse)
    shared_review_rows = [
        (listing_id, *path)
        for listing_id in (2, 3)
        for path in [(1, 3, "Lee", 4), (2, 2, None, 4)]
    ]
    assert_rows_equal(
        patterns.first_reviewers(graph, 5),
        [(1, 1, 1, "Kit", 1), (1, 2, 1, "Kit", 2), *shared_review_rows],
    )
    both_amenities_df = patterns.first_reviewers_with_amenities(
        graph, ["Washer", "Dryer"], 5
    )
    assert_rows_equal(both_amenities_df, [(1, 1, "Kit", 1, 1), (2, 1, "Kit", 2, 1)])


def test_patterns_support_anchor_node_and_any_edge_type(listings):
    graph = derive_listing_graph(listings)
    host_listings_df = patterns.cheapest_per_host(
        graph.anchored_at("HOSTS", "Host:1"), 10
    )
    assert_rows_equal(
        host_listings_df.select("host_id", "rank_no", "listing_id"),
        [(1, 1, 1), (1, 2, 2)],
    )
    assert_rows_equal(
        patterns.first_reviewers(graph.anchored_at("REVIEWS", "Listing:3"), 1),
        [(3, 1, 3, "Lee", 4)],
    )
    incoming_edges_df = graph.edges_of(
        dst=graph.nodes_of("Listing").where("node_id = 'Listing:2'")
    )
    assert_rows_equal(incoming_edges_df.select("src"), [("Host:1",), ("Review:4",)])


def test_delete_nodes_cascades_only_to_incident_edges(warehouse, listings):
    warehouse.apply(store_graph, derive_listing_graph(listings))
    assert warehouse.apply(delete_nodes, F.col("listing_id") == 1) == {
        "deleted_nodes": 1,
        "deleted_edges": 6,
    }
    assert_rows_equal(
        read_stored_graph(warehouse)
        .degrees()
        .where("label = 'Amenity'")
        .select("node_id", "in_degree"),
        [("Amenity:Washer", 2), ("Amenity:Dryer", 0), ("Amenity:dryer", 1)],
    )
    assert warehouse.apply(delete_nodes, F.lit(True)) == {
        "deleted_nodes": 15,
        "deleted_edges": 11,
    }
    assert_rows_equal(read_stored_graph(warehouse).label_counts(), [])


def test_store_graph_rejects_dangling_edges(warehouse, listings):
    graph = derive_listing_graph(listings)
    with pytest.raises(AuditError, match="3 violations"):
        warehouse.apply(
            store_graph,
            PropertyGraph(graph.nodes.where("label != 'Host'"), graph.edges),
        )


def test_components_link_listings_by_host_or_user_without_id_collisions(listings):
    assert_rows_equal(
        patterns.find_listing_components(listings),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    )


def test_components_match_brute_force_on_sample_data(spark, data_dir, at_any_size):
    rows = run_duckdb_sql(
        "SELECT listing_id, host_id, reviews FROM listings", data_dir
    )[1]
    edges = [
        (listing_id, ("host", host_id))
        for listing_id, host_id, _ in rows
        if host_id is not None
    ]
    for listing_id, _, entries in rows:
        valid_reviews = [
            entry
            for entry in entries or []
            if entry and None not in (entry["review_id"], entry["user_id"])
        ]
        edges += [(listing_id, ("user", entry["user_id"])) for entry in valid_reviews]
    expected = brute_force.components([row[0] for row in rows], edges)
    assert_rows_equal(patterns.listing_graph_components(spark, data_dir), expected)


def test_price_estimates_beat_median_baseline_on_holdout(spark, at_any_size):
    estimates_df = prices.estimate_listing_prices(spark, get_data_dir("sf0.01"))
    errors = prices.price_errors(estimates_df).first()
    assert (
        errors.examples >= 400 and errors.held_out_error <= 0.7 * errors.constant_error
    )


def test_price_estimates_avoid_target_leakage_and_handle_edge_cases(spark):
    rng = random.Random(2)
    typical_rows = [
        dict(
            listing_id=n,
            bedrooms=n % 3,
            neighborhood_id=str(n % 4),
            price=2 ** (n % 3) * rng.uniform(45, 55),
        )
        for n in range(1, 90)
    ]
    edge_case_rows = [
        dict(listing_id=-n, price=price)
        for n, price in enumerate([None, 0.0, -5.0, math.inf, math.nan], start=1)
    ]
    edge_case_rows.append(
        dict(
            listing_id=-9,
            property_type="Igloo",
            neighborhood_id="unseen",
            amenities=[None, "Sauna"],
        )
    )

    def collect_estimates(target_price):
        rows = [
            dict(listing_id=0, bedrooms=2, neighborhood_id="1", price=target_price),
            *typical_rows,
            *edge_case_rows,
        ]
        return dict(
            prices.estimate_prices(frame(spark, "listings", rows))
            .drop("price")
            .collect()
        )

    low_price_estimates = collect_estimates(1.0)
    high_price_estimates = collect_estimates(1e6)
    assert (
        low_price_estimates[0]
        == high_price_estimates[0]
        == pytest.approx(200, rel=0.15)
    )
    assert len(low_price_estimates) == 96 and all(
        0 < estimate < math.inf for estimate in low_price_estimates.values()
    )


def test_estimates_are_null_for_too_few_examples_and_constant_for_constant_prices(
    spark,
):
    rows = [dict(listing_id=n, price=80.0) for n in range(12)]
    assert_rows_equal(
        prices.estimate_prices(frame(spark, "listings", rows[:9])),
        [(n, 80.0, None) for n in range(9)],
    )
    estimates = prices.estimate_prices(frame(spark, "listings", rows)).collect()
    assert [row.estimated_price for row in estimates] == pytest.approx([80.0] * 12)


@pytest.mark.parametrize("amenities", [1500, 4000])
def test_price_model_handles_high_cardinality_amenities(spark, amenities):
    amenity_prices = [math.exp(random.Random(n).gauss(4, 1)) for n in range(amenities)]
    rows = [
        dict(listing_id=id_, amenities=[str(n)], price=amenity_prices[n])
        for id_, n in enumerate([*range(amenities)] * 10)
    ]
    errors = prices.price_errors(
        prices.estimate_prices(frame(spark, "listings", rows))
    ).first()
    assert errors.held_out_error <= 0.02 * errors.constant_error


def test_reassigns_folds_when_all_examples_hash_to_one_fold(spark):
    first_fold_rows = (
        spark.range(500)
        .where(F.pmod(F.xxhash64(F.lit(0), "id"), F.lit(prices.NUM_FOLDS)) == 0)
        .take(12)
    )
    rows = [dict(listing_id=id_, price=50.0 + id_) for [id_] in first_fold_rows]
    estimates = prices.estimate_prices(frame(spark, "listings", rows)).collect()
    assert len(estimates) == 12 and all(
        50 < row.estimated_price < 550 for row in estimates
    )


def test_anchored_traversal_uses_predicate_pushdown(spark, warehouse, monkeypatch):
    entries = reviews((1, 7, "Zed"), (2, None, None))
    rows = [
        dict(
            listing_id=1,
            host_id=5,
            neighborhood_id="a",
            neighborhood_name="Old Town",
            reviews=entries * 2,
        ),
        dict(listing_id=2, host_id=5),
        dict(listing_id=3, neighborhood_id="b", neighborhood_name="Old Town"),
        dict(listing_id=4, reviews=reviews((3, 7, "Ash"))),
    ]
    warehouse.apply(store_graph, derive_listing_graph(frame(spark, "listings", rows)))
    plans = []
    monkeypatch.setattr(
        anchors,
        "measured",
        lambda hop_df: plans.append(get_physical_plan(hop_df)) or hop_df,
    )

    def traverse(**anchor_kwargs):
        return anchors.traverse_from_anchors(
            read_stored_graph(warehouse), **anchor_kwargs
        ).select("listing_id", "review_id", "user_name")

    first_listing_rows = [(1, 1, "Ash"), (1, 2, None)]
    assert_rows_equal(traverse(host_id=5), [*first_listing_rows, (2, None, None)])
    assert_rows_equal(traverse(listing_id=4), [(4, 3, "Ash")])
    assert_rows_equal(
        traverse(neighborhood="Old Town", host_id=99),
        [*first_listing_rows, (3, None, None)],
    )
    for pushed_filter in (
        "EqualTo(src,Host:5)",
        "EqualTo(node_id,Listing:4)",
        "EqualTo(name,Old Town)",
    ):
        assert pushed_filter in "".join(plans)
