"""Run the queries on the test datasets, compare results with their SQL definitions and check their physical plans."""

import pytest

from martwright.definitions import has_sql_definition, load_sql_definition
from martwright.discovery import find_queries
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    get_physical_plan,
    run_duckdb_sql,
)

QUERIES = find_queries()

# Maps each query with generated IDs to (SQL definition of the remaining columns, ID column).
QUERIES_WITH_GENERATED_IDS = {
    "build_location_dimension": ("mart_locations", "id"),
    "build_case_mart": ("mart_facts", "location_id"),
    "scan_review_documents": ("numbered_reviews", "review_id"),
}
# Queries that cannot be expressed in SQL. They are tested with the other jobs in their domain.
QUERIES_WITHOUT_SQL = {
    "approx_key_audit",
    "approx_rate_quantiles",
    "cluster_linked_locations",
    "estimate_listing_prices",
    "listing_graph_components",
    "match_similar_locations",
    "preview_seasons",
}


def test_every_query_has_sql_definition_or_is_listed_as_exception():
    assert {name for name in QUERIES if not has_sql_definition(name)} == {
        *QUERIES_WITH_GENERATED_IDS,
        *QUERIES_WITHOUT_SQL,
    }


@pytest.mark.parametrize("name", sorted(set(QUERIES) - QUERIES_WITHOUT_SQL))
def test_query_matches_sql_definition(spark, data_dir, name, each_size_path):
    definition_name, *generated_columns = QUERIES_WITH_GENERATED_IDS.get(name, [name])
    # Fall back to the clean dataset if the query returns no rows on the dirty one.
    input_dir = (
        data_dir
        if run_duckdb_sql(load_sql_definition(definition_name), data_dir)[1]
        else get_data_dir("sf0.01")
    )
    for _ in each_size_path:
        result_df = QUERIES[name](spark, input_dir)
        plan = get_physical_plan(result_df)
        assert not [
            operator
            for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
            if operator in plan
        ]
        assert_matches_sql(
            result_df.drop(*generated_columns),
            load_sql_definition(definition_name),
            input_dir,
        )


@pytest.mark.parametrize(
    ("name", "filters", "column_count"),
    [
        (
            "highest_fatality",
            ["EqualTo(season,summer2020)", "GreaterThanOrEqual(incidence_rate,25.0)"],
            4,
        ),
        ("deaths_by_ancestry", ["EqualTo(area,US)", "EqualTo(profile,social)"], 7),
        ("largest_payments", ["GreaterThan(o_totalprice,2.0)"], 4),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, name, filters, column_count
):
    plan = QUERIES[name](spark, data_dir)._jdf.queryExecution().sparkPlan()
    scan_metadata = plan.collectLeaves().head().metadata()
    assert [
        predicate
        for predicate in filters
        if predicate in scan_metadata.apply("PushedFilters")
    ] == filters
    assert scan_metadata.apply("ReadSchema").count(":") == column_count


def test_graph_query_scans_only_referenced_labels(spark, data_dir):
    plan = get_physical_plan(QUERIES["count_hosts_by_location"](spark, data_dir))
    assert plan.count("FileScan") == 1 and "reviews" not in plan


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("customer_payment_history", lambda row: (row.customer_id, row.payment_no)),
        ("duplicate_case_report", lambda row: -row.duplicate_cases),
        ("confirmed_by_income", lambda row: -(row.estimated_confirmed or 0)),
    ],
)
def test_ordered_queries_return_sorted_rows(spark, data_dir, name, order):
    sort_keys = [order(row) for row in QUERIES[name](spark, data_dir).collect()]
    assert sort_keys and sort_keys == sorted(sort_keys)
