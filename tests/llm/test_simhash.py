"""Tests for SimHash near-duplicate grouping, validated against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.brute_force import (
    cluster_fingerprints,
    plain_simhash,
    find_component_ids,
)
from tests.llm.corpus import collect_by_id, prose, texts
from tests.support import frame


def test_fingerprints_match_reference_implementation(spark):
    samples = [
        None,
        "",
        " \t\r\n",
        "One",
        "one\x0bTWO three",
        "Ä ä\xa0b c d",
        "a b c d e",
        "x " * 9,
        prose(0, 70_000),
    ]
    fingerprints = collect_by_id(
        texts(spark, enumerate(samples)).select(
            "doc_id", simhash("text").alias("value")
        )
    )
    assert [fingerprints[i].value % 2**64 for i in range(len(samples))] == list(
        map(plain_simhash, samples)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5])
def test_connected_components_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = dict(enumerate(set(fingerprints)))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = frame(
        spark,
        "fingerprint bigint, first_id bigint",
        zip(signed_fingerprints, fingerprints),
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, 40 * len(fingerprints), max_distance
    ).collect()
    assert find_component_ids(fingerprints, edges) == cluster_fingerprints(
        fingerprints, max_distance
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_case_rows(spark, at_any_size):
    rows = [(i, prose("copied", 50)) for i in range(600)]
    rows += [(1000 + i, f"{prose(i % 5, 600)} {i}") for i in range(60)]
    rows += [(-1, None), (-2, ""), (-3, " "), (2000, prose("alone", 40))]
    documents_df = texts(spark, [*rows, rows[-1], (None, "no id")]).withColumn(
        "fingerprint", F.lit("mine")
    )
    expected = cluster_fingerprints(
        {doc_id: plain_simhash(text) for doc_id, text in rows}, 4
    )
    assert 8 <= len(set(expected.values())) < 20
    assert {
        doc_id: row.component_id
        for doc_id, row in collect_by_id(
            find_near_duplicate_groups(documents_df)
        ).items()
    } == expected

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns and set(
        collect_by_id(deduplicated_df)
    ) == set(expected.values())


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(texts(spark, [])).isEmpty()
