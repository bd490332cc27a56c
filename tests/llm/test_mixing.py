"""Tests that source mixes meet their targets and packed blocks match the source texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    pack_blocks,
    permute,
    sample_shard_counts,
    add_span_texts,
)
from tests.support import assert_rows_equal, frame

SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = {"big": 1, "small": 5, None: 2, "unwanted": 0, "absent": 3}
OPTIONS = {"total_share": 1.2, "max_epochs": 2, "block_words": 16, "shard_blocks": 8}


def make_traceable_documents(spark):
    """Build documents whose words encode their document ID and position, so blocks can be traced to their source."""
    sources = ["big"] * 60 + ["small"] * 6 + [None] * 30 + ["unwanted", "unlisted"] * 2
    rows = [
        (i, source, "\t".join(f"{i}:{pos}" for pos in range(i * 7 % 41)))
        for i, source in enumerate(sources)
    ]
    return rows, frame(spark, SCHEMA, rows)


def test_redistributes_excess_until_all_targets_are_within_caps():
    weights = np.array([5.0, 2, 1, 0])
    assert allocate_capped_targets(
        100, weights, np.array([10, 50, 900, 900])
    ).tolist() == [10, 50, 40, 0]
    assert allocate_capped_targets(100, weights, np.array([1, 2, 0, 900])).tolist() == [
        1,
        2,
        0,
        0,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_a_key_dependent_permutation(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or permutations[0] != permutations[1] != sorted(permutations[1])


def test_shard_counts_fill_shards_and_sum_to_quotas_with_multinomial_variance():
    quotas = np.array([30_000, 0, 9_000, 1_050])
    offsets, counts = np.array(
        [sample_shard_counts(quotas, shard, 100, 0) for shard in range(401)]
    ).transpose(1, 0, 2)
    assert (
        counts.sum(axis=1).tolist() == [100] * 400 + [50]
        and (counts.sum(axis=0) == quotas).all()
    )
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 3 < counts[:400, 0].std() < 8


def test_packed_blocks_meet_source_targets(spark, at_any_size):
    rows, documents_df = make_traceable_documents(spark)
    mix = mix_sources(documents_df, WEIGHTS, **OPTIONS)
    blocks = pack_blocks(add_span_texts(documents_df, mix.spans)).collect()
    targets = {row.source: row.target for row in mix.documents.collect()}
    source_sizes = {
        source: sum(
            len(text.split()) for _, doc_source, text in rows if doc_source == source
        )
        for source in targets
    }
    assert sum(targets.values()) == pytest.approx(1.2 * sum(source_sizes.values()))
    assert (
        targets["small"] == 2 * source_sizes["small"]
        and targets["unwanted"] == targets["unlisted"] == 0
    )

    word_counts = Counter(word for block in blocks for word in block.text.split())
    for source, target in targets.items():
        occurrences = [
            word_counts[word]
            for _, doc_source, text in rows
            if doc_source == source
            for word in text.split()
        ]
        assert sum(occurrences) == round(target) and max(occurrences) <= min(
            min(occurrences) + 1, 2
        )
        assert sum(block.words < 16 for block in blocks if block.source == source) <= 2
    assert all(len(block.text.split()) == block.words <= 16 for block in blocks)
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 8) for i in range(len(blocks))
    ]


def test_mix_depends_on_seed_but_not_partitioning(spark):
    _, documents_df = make_traceable_documents(spark)
    spans = mix_sources(documents_df, WEIGHTS, **OPTIONS).spans.collect()
    assert_rows_equal(
        mix_sources(documents_df.repartition(5), WEIGHTS, **OPTIONS).spans, spans
    )
    assert set(
        mix_sources(documents_df, WEIGHTS, **OPTIONS, seed=1).spans.collect()
    ) != set(spans)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " "),
        (3, "a", "x y"),
        (3, "a", "x y"),
        (None, "a", "z"),
        (4, "b", "w " * 200_000),
    ]
    documents_df = frame(spark, SCHEMA, rows).withColumns(
        {"size": F.lit(-1), "shard": F.lit(-1)}
    )
    mix = mix_sources(documents_df, {"a": 1, "b": 1})
    assert_rows_equal(
        mix.documents.select("doc_id", "size"), [(1, 0), (2, 0), (3, 2), (4, 200_000)]
    )
    word_counts_df = (
        add_span_texts(documents_df, mix.spans)
        .groupBy("doc_id")
        .agg(F.sum(F.size(F.split("text", " "))))
    )
    assert_rows_equal(word_counts_df, [(3, 2), (4, 200_000)])


def test_handles_empty_input_and_rejects_negative_weights(spark):
    _, documents_df = make_traceable_documents(spark)
    assert mix_sources(documents_df, {}).spans.isEmpty()
    assert all(df.isEmpty() for df in mix_sources(documents_df.limit(0), WEIGHTS))
    with pytest.raises(ValueError):
        mix_sources(documents_df, {"big": -1})
