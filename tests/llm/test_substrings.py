"""Tests for compact windows and substring deduplication, validated against brute-force subsequence and n-gram enumeration."""

import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm import substrings
from martwright.llm.compact_windows import build_compact_windows, find_overlaps
from martwright.llm.substrings import RepeatRule, remove_repeats
from martwright.llm.words import split_words
from tests.llm.brute_force import (
    find_near_duplicate_positions,
    find_exact_duplicate_positions,
)
from tests.llm.corpus import collect_by_id, prose, texts, words
from tests.support import frame

PASSAGE = words("passage", 120)


def get_removed_positions(
    spark, documents: dict, rule: RepeatRule = RepeatRule()
) -> dict[int, set[int]]:
    rows_by_id = collect_by_id(remove_repeats(texts(spark, documents.items()), rule))
    return {
        doc_id: {pos for span in row.repeats for pos in range(*span)}
        for doc_id, row in rows_by_id.items()
    }


def embed_passage(doc_id: int, passage: list[str]) -> str:
    return " ".join(words(doc_id, 30) + passage + words(-doc_id, 30))


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=4), st.integers(1, 9)
)
def test_each_long_subsequence_is_in_exactly_one_window_rooted_at_its_minimum(
    batch, min_length
):
    values = [value for text in batch for value in text]
    text_indices = np.array(
        [text_idx for text_idx, text in enumerate(batch) for _ in text], int
    )
    windows = zip(
        *build_compact_windows(
            np.array(values, np.uint64) << 40, text_indices, min_length
        )
    )
    subsequences = [
        (start, end, root)
        for first, root, last in windows
        for start in range(first, root + 1)
        for end in range(max(root, start + min_length - 1), last + 1)
    ]
    assert sorted(subsequences) == [
        (start, end, min(range(start, end + 1), key=values.__getitem__))
        for start in range(len(values))
        for end in range(start + min_length - 1, len(values))
        if text_indices[start] == text_indices[end]
    ]


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 8))), st.integers(1, 3))
def test_find_overlaps_returns_maximal_ranges_meeting_min_coverage(
    starts_and_sizes, min_coverage
):
    intervals = [(start, start + size) for start, size in starts_and_sizes]
    overlaps = find_overlaps(intervals, min_coverage)
    expected_positions = [
        pos
        for pos in range(30)
        if sum(start <= pos < end for start, end in intervals) >= min_coverage
    ]
    assert [
        pos for overlap in overlaps for pos in range(*overlap)
    ] == expected_positions
    assert all(end not in expected_positions for _, end in overlaps)


def test_removes_near_duplicate_passages_and_preserves_surrounding_text(spark):
    variants = {
        1: PASSAGE,
        2: [word.upper() for word in PASSAGE],
        3: [*PASSAGE[:40], "changed", *PASSAGE[41:90]],
        4: [*PASSAGE[:45], "inserted", *PASSAGE[45:90]],
        5: PASSAGE[:45] + PASSAGE[46:90],
        6: PASSAGE[10:60],
        7: PASSAGE[10:59],
        8: [word if pos % 12 else "changed" for pos, word in enumerate(PASSAGE)],
        9: sorted(PASSAGE),
    }
    documents = {
        doc_id: embed_passage(doc_id, passage) for doc_id, passage in variants.items()
    }
    rows_by_id = collect_by_id(remove_repeats(texts(spark, documents.items())))
    expected = documents | {doc_id: embed_passage(doc_id, []) for doc_id in range(2, 7)}
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == expected
    assert all(
        rows_by_id[doc_id].removed_words == len(variants[doc_id])
        for doc_id in range(2, 7)
    )


def test_detects_duplicates_when_earlier_documents_share_every_shingle(spark):
    distractors = {
        pos + 1: embed_passage(pos + 1, PASSAGE[pos : pos + 8]) for pos in range(60)
    }
    documents = distractors | {
        doc_id: embed_passage(doc_id, PASSAGE[:55]) for doc_id in (100, 101, 102)
    }
    removed_positions = {
        doc_id: positions
        for doc_id, positions in get_removed_positions(spark, documents).items()
        if positions
    }
    assert removed_positions == {101: set(range(30, 85)), 102: set(range(30, 85))}


def test_near_duplicates_with_distractors_match_brute_force(spark):
    distractors = {
        pos + 1: embed_passage(pos + 1, PASSAGE[pos : pos + 8]) for pos in range(60)
    }
    documents = distractors | {
        100: embed_passage(100, PASSAGE[:60]),
        101: embed_passage(101, [*PASSAGE[:30], "x", *PASSAGE[31:60]]),
    }
    expected = find_near_duplicate_positions(documents)
    assert expected[101] == set(range(30, 90))
    assert get_removed_positions(spark, documents) == expected


def test_chained_revisions_match_brute_force_with_small_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(substrings, "PASSAGES_PER_ROW", 16)
    monkeypatch.setattr(substrings, "EXCERPTS_PER_PART", 3)
    rng, revisions = random.Random(6), [PASSAGE[:80]]
    for revision_idx in range(50):
        revision = list(rng.choice(revisions))
        for pos in rng.sample(range(75), rng.randint(1, 3)):
            revision[pos : pos + rng.randint(0, 1)] = words(
                (revision_idx, pos), rng.randint(0, 1)
            )
        revisions.append(revision)
    documents = dict(enumerate(map(" ".join, revisions)))
    assert get_removed_positions(spark, documents) == find_near_duplicate_positions(
        documents
    )


def test_near_duplicates_differing_only_in_unique_words_collapse_to_one_source(spark):
    documents = {
        i: " ".join(
            [*PASSAGE[: 20 + i % 3 * 10], f"x{i}", *PASSAGE[21 + i % 3 * 10 : 60]]
        )
        for i in range(60)
    }
    with mock.patch.object(
        substrings, "_paired_parts", wraps=substrings._paired_parts
    ) as paired_parts_spy:
        assert get_removed_positions(spark, documents) == find_near_duplicate_positions(
            documents
        )
    [members_df] = paired_parts_spy.call_args.args
    assert {row.doc_id for row in members_df.where("is_source").collect()} == {0, 1, 2}


@pytest.mark.parametrize("min_words, similarity", [(20, 0.8), (30, 0.5)])
def test_segment_search_matches_brute_force_on_reordered_and_repeated_lines(
    spark, min_words, similarity
):
    rng = random.Random(7)
    lines = [words(("line", i), 1 + 2 * i) for i in range(6)]
    documents = {
        i - 9: " ".join(word for line in rng.choices(lines, k=i % 13) for word in line)
        for i in range(60)
    }
    expected = find_near_duplicate_positions(documents, min_words, similarity)
    assert expected != find_exact_duplicate_positions(documents, min_words)

    hashes_by_id = {
        doc_id: split_words([text]).hashes.astype(substrings.WORD_DTYPE)
        for doc_id, text in documents.items()
    }
    rows = [
        (doc_id, 0, hashes.tobytes(), "0" * len(hashes))
        for doc_id, hashes in hashes_by_id.items()
        if len(hashes) >= min_words
    ]
    segments_df = frame(
        spark, "doc_id bigint, start int, hashes binary, covered string", rows
    )
    matched_spans = substrings._search_segments(
        segments_df, RepeatRule(min_words, min_similarity=similarity)
    ).collect()
    for doc_id, positions in expected.items():
        merged_spans = find_overlaps(
            (span.start, span.end) for span in matched_spans if span.doc_id == doc_id
        )
        assert {
            pos
            for start, end in merged_spans
            if end - start >= min_words
            for pos in range(start, end)
        } == positions


def test_exact_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    lines = [words(("line", i), 2 + i % 5) for i in range(9)]
    documents = {
        i: " ".join(word for line in rng.choices(lines, k=i % 25) for word in line)
        for i in range(300)
    }
    expected = find_exact_duplicate_positions(documents, 16)
    assert 50 < sum(map(bool, expected.values())) < 280
    # At similarity 1, passages with the same shingles in a different order also count as duplicates.
    allowed_positions = find_exact_duplicate_positions(
        documents,
        16,
        lambda ngram: tuple(sorted(zip(*(ngram[offset:] for offset in range(5))))),
    )
    removed_positions = get_removed_positions(
        spark, documents, RepeatRule(min_words=16, min_similarity=1)
    )
    assert all(
        expected[doc_id] <= removed_positions[doc_id] <= allowed_positions[doc_id]
        for doc_id in documents
    )


def test_keeps_first_occurrence_of_high_frequency_passage(spark, at_any_size):
    documents = {
        doc_id: " ".join(words(doc_id, 2) + PASSAGE[:52])
        for doc_id in range(3000, 0, -1)
    }
    assert get_removed_positions(spark, documents) == find_exact_duplicate_positions(
        documents
    )


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 100_000)
    repetitive_text = "la " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (None, long_text),
        (4, f" {long_text}\n"),
        (5, repetitive_text),
        (6, repetitive_text),
    ]
    rows.append(
        (7, f"kept  as\nit is {long_text[:2000].rsplit(' ', 1)[0]}\n\nand\tthis")
    )
    documents_df = texts(spark, rows).withColumns(
        {"repeats": F.lit("old"), "cut": F.lit(1), "row": F.lit(2)}
    )
    deduplicated_df = remove_repeats(documents_df)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "cut",
        "row",
        "removed_words",
        "repeats",
    ]
    expected = {
        1: None,
        2: "",
        3: long_text,
        4: "",
        5: repetitive_text,
        6: "",
        7: "kept  as\nit is and\tthis",
    }
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()
    } == expected
    assert remove_repeats(documents_df.limit(0)).isEmpty()
