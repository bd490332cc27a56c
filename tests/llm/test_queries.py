"""Tests for the corpus queries on the supplied tables, validated against SQL, brute force or held-out labels."""

import re
import zlib
from collections import Counter

import pytest

from martwright.definitions import load_sql_definition
from martwright.llm import queries
from martwright.llm.tables import read_corpus
from tests.llm.brute_force import (
    cluster_fingerprints,
    plain_simhash,
    split_on_whitespace,
    find_exact_duplicate_positions,
)
from tests.llm.corpus import collect_by_id
from tests.support import assert_matches_sql, get_data_dir


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return dict(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("query", [queries.judge_page_urls, queries.archive_pages])
def test_query_matches_sql_definition(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), load_sql_definition(query.__name__), data_dir
    )


@pytest.mark.parametrize(
    ("query", "label", "holdout", "min_recalls"),
    [
        (queries.score_document_toxicity, "toxic", (3, 1), {0: 0.99, 1: 0.8}),
        (queries.score_document_quality, "quality", (5, 0), {0: 0.9, 1: 0.99}),
    ],
)
def test_classifiers_are_accurate_and_calibrated_on_held_out_labels(
    spark, query, label, holdout, min_recalls
):
    dataset_dir = get_data_dir("sf0.1")
    rows_by_id = collect_by_id(query(spark, dataset_dir))
    assert len(rows_by_id) == read_corpus(spark, dataset_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % holdout[0] == holdout[1])
        for row in rows_by_id.values()
    )
    label_rows = (
        read_corpus(spark, dataset_dir, "labels").select("doc_id", label).collect()
    )
    held_out = [
        (rows_by_id[doc_id], true_label)
        for doc_id, true_label in label_rows
        if rows_by_id[doc_id].held_out
    ]
    for class_label, min_recall in min_recalls.items():
        is_correct = [
            row.predicted == class_label
            for row, true_label in held_out
            if true_label == class_label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
    assert abs(
        sum(row.score - true_label for row, true_label in held_out)
    ) < 0.02 * len(held_out)


def test_mix_meets_source_targets(spark, data_dir, documents):
    rows_by_id = collect_by_id(queries.mix_document_sources(spark, data_dir))
    assert {doc_id: row.size for doc_id, row in rows_by_id.items()} == {
        i: len(split_on_whitespace(t)) for i, t in documents.items()
    }
    assert all(0 <= row.taken <= 2 * row.size for row in rows_by_id.values())
    rows_by_source = {row.source: row for row in rows_by_id.values()}
    sampled_word_counts = Counter()
    for row in rows_by_id.values():
        sampled_word_counts[row.source] += row.taken
    assert all(
        abs(sampled_word_counts[name] - row.target) <= 0.5
        for name, row in rows_by_source.items()
    )
    assert sum(row.target for row in rows_by_source.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows_by_id.values())
    )

    sorted_sources = [
        rows_by_source[name]
        for name in sorted(rows_by_source, key=lambda name: (name is None, name))
    ]
    target_per_weight = max(
        row.target / (5, 2, 1)[i % 3] for i, row in enumerate(sorted_sources)
    )
    for i, row in enumerate(sorted_sources):
        assert row.target == pytest.approx(
            min(target_per_weight * (5, 2, 1)[i % 3], 2 * row.source_size)
        )


def test_near_duplicate_groups_match_brute_force(spark, data_dir, documents):
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in documents.items()}
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in cluster_fingerprints(fingerprints, 4).items()
    }
    assert collect_by_id(queries.group_near_duplicates(spark, data_dir)) == expected


def test_detects_license_notices(spark, data_dir, documents):
    rows_by_id = collect_by_id(queries.scan_document_licenses(spark, data_dir))
    for name, notice in {
        "MIT": "under the MIT License",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
    }.items():
        expected_ids = {
            doc_id for doc_id, text in documents.items() if notice in (text or "")
        }
        matched_ids = {
            doc_id
            for doc_id, row in rows_by_id.items()
            for match in row.matches
            if match.license == name
        }
        assert expected_ids and matched_ids == expected_ids


def test_flags_documents_sharing_a_13_gram_with_benchmark(spark, data_dir, documents):
    def extract_ngrams(text: str | None) -> set[tuple]:
        words = re.findall(r"\w+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item.text)
            for item in read_corpus(spark, data_dir, "benchmark").collect()
        )
    )
    actual = {
        doc_id: row.contaminated
        for doc_id, row in collect_by_id(
            queries.find_benchmark_leaks(spark, data_dir)
        ).items()
    }
    assert any(actual.values()) and actual == {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in documents.items()
    }


def test_removes_all_exact_duplicates_and_only_previously_seen_passages(
    spark, data_dir, documents
):
    expected = find_exact_duplicate_positions(documents)
    seen_shingles = set()
    assert any(expected.values())
    for doc_id, row in sorted(
        collect_by_id(queries.cut_repeated_passages(spark, data_dir)).items()
    ):
        words, removed_positions = split_on_whitespace(documents[doc_id]), {
            pos for span in row.repeats for pos in range(*span)
        }
        assert (
            expected[doc_id] <= removed_positions
            and len(removed_positions) == row.removed_words
        )
        assert split_on_whitespace(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]

        shingles = [
            " ".join(words[pos : pos + 5]).lower() for pos in range(len(words) - 4)
        ]
        for start, end in row.repeats:
            is_seen = [
                shingle in seen_shingles for shingle in shingles[start : end - 4]
            ]
            assert end - start >= 50 and sum(is_seen) >= 0.8 * len(is_seen)
        seen_shingles.update(shingles)
