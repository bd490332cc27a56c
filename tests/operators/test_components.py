import random

import pytest

from martwright.operators import components
from martwright.operators.components import connected_components, build_star_edges
from tests import brute_force
from tests.support import assert_rows_equal, frame


def assert_components(spark, nodes, edges):
    actual_df = connected_components(
        frame(spark, "id bigint", [(node,) for node in nodes]),
        frame(spark, "a bigint, b bigint", edges),
    )
    assert_rows_equal(
        actual_df,
        brute_force.components(
            nodes, [(node, edge) for edge in edges for node in edge]
        ),
    )


@pytest.fixture
def passes(monkeypatch):
    """Simulate a large graph by limiting the edges per task, and return a list recording each pass's edge count."""
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 50)
    edge_counts = []
    original_local_leaders = components._local_leaders

    def local_leaders_spy(edges, edge_count, pass_no):
        edge_counts.append(edge_count)
        return original_local_leaders(edges.repartition(8), edge_count, pass_no)

    monkeypatch.setattr(components, "_local_leaders", local_leaders_spy)
    return edge_counts


def test_handles_self_loops_duplicate_edges_and_extreme_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    assert_components(
        spark,
        [min_id, max_id, 0, 1, 2, 3],
        [(max_id, min_id), (1, 1), (2, 3), (3, 2), (2, 3)],
    )


def test_isolated_nodes_form_singleton_components(spark):
    assert_components(spark, [1, 2], [])


def test_long_sorted_chain_converges_in_few_passes(spark, passes):
    assert_components(spark, range(2000), [(node, node + 1) for node in range(1999)])
    assert 1 < len(passes) <= 8


def test_random_graph_with_hub_matches_reference(spark, passes):
    rng = random.Random(1)
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(400)]
    assert_components(
        spark, range(900), edges + [(450, node) for node in range(0, 900, 5)]
    )
    assert len(passes) > 1


def test_star_edges_link_members_to_min_id_in_group(spark):
    members_df = frame(
        spark,
        "id bigint, club string",
        [(4, "a"), (2, "a"), (9, "a"), (5, "b"), (6, None), (7, None)],
    )
    assert_rows_equal(build_star_edges(members_df, "id"), [(4, 2), (9, 2)])
