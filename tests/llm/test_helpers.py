"""Tests for the shared tokenization, batching, sampling and calibration helpers."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm import tables
from martwright.llm.batches import CHUNK_BYTES, iter_chunks, per_text
from martwright.llm.calibration import fit_calibration
from martwright.llm.examples import sample_examples
from martwright.llm.ranges import range_index
from martwright.llm.tables import (
    join_by_id,
    deduplicate_by_id,
    split_by_ids,
    expand_struct_fields,
)
from martwright.llm.words import (
    WORD_PATTERN,
    find_known_hashes,
    is_not_blank,
    shingles,
    split_words,
)
from tests.llm.corpus import prose, texts
from tests.support import assert_rows_equal, frame


@given(st.lists(st.text(" \t\n\x0b\xa0abAB.é😀")))
def test_word_offsets_and_hashes_match_regex_tokenization(batch):
    tokens = split_words(batch, is_not_blank)
    expected = [
        (text_idx, *match.span())
        for text_idx, text in enumerate(batch)
        for match in re.finditer(WORD_PATTERN, text)
    ]
    assert list(zip(tokens.text_no, tokens.start, tokens.end)) == expected
    lowercase_words = [
        batch[text_idx][start:end].lower() for text_idx, start, end in expected
    ]
    assert (
        len(set(zip(lowercase_words, tokens.hashes)))
        == len(set(lowercase_words))
        == len(set(tokens.hashes))
    )


def test_split_words_handles_unicode_letters_marks_and_digits():
    text = "Größe: 12,5 किताब!"
    tokens = split_words([text])
    assert [text[start:end] for start, end in zip(tokens.start, tokens.end)] == [
        "Größe",
        "12",
        "5",
        "किताब",
    ]


def test_shingles_respect_text_boundaries_and_word_order():
    tokens = split_words(["a b c", "x", "b a b c"])
    starts, hashes = shingles(tokens.hashes, 2, tokens.text_no)
    assert starts.tolist() == [0, 1, 4, 5, 6]
    assert hashes[:2].tolist() == hashes[3:].tolist() and len(set(hashes)) == 3


@given(st.lists(st.integers(0, 2**64 - 1)), st.data())
def test_find_known_hashes_returns_matching_indices(values, data):
    known_hashes = sorted(
        {*data.draw(st.lists(st.integers(0, 2**64 - 1))), *values[::2]}
    )
    value_indices, known_indices = find_known_hashes(
        np.array(values, np.uint64), np.array(known_hashes, np.uint64)
    )
    assert [
        (i, known_hashes.index(value))
        for i, value in enumerate(values)
        if value in known_hashes
    ] == list(zip(value_indices, known_indices))


def test_iter_chunks_limits_chunk_size_without_splitting_rows():
    column = ["x" * 1000] * 1000 + [None, "y" * 3 * CHUNK_BYTES, ""]
    chunks = list(iter_chunks([pa.array(range(len(column))), pa.array(column)]))
    assert [row for ids, chunk in chunks for row in zip(ids, chunk)] == [
        (i, text or "") for i, text in enumerate(column)
    ]
    assert all(sum(map(len, chunk[:-1])) <= CHUNK_BYTES for _, chunk in chunks)


def test_handles_invalid_utf8_and_dotted_or_conflicting_column_names(spark):
    input_df = spark.sql(
        "SELECT string(unhex('61FF62')) AS text, 1 AS `a.b`, 2 AS row, 3 AS added, 4 AS SIZE"
    )
    result_df = expand_struct_fields(
        input_df,
        per_text(lambda chunk: [(len(text),) for text in chunk], "size int", "text"),
    )
    assert result_df.drop("text").first().asDict() == {
        "a.b": 1,
        "row": 2,
        "added": 3,
        "size": 3,
    }


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    rows = [
        (1, "a", 9),
        (1, "b", 1),
        (1, "b", 2),
        (2, None, 0),
        (2, None, 0),
        (None, "c", 0),
    ]
    assert_rows_equal(
        deduplicate_by_id(frame(spark, "doc_id bigint, text string, row int", rows)),
        [(1, "b", 2), (2, None, 0)],
    )


@pytest.mark.parametrize(
    ("cells", "shuffled"),
    [(1 << 20, range(100, 110)), (8, range(110, 1000)), (1, [2000])],
)
def test_join_by_id_is_exact_at_any_bitmap_saturation(
    spark, as_if_large, monkeypatch, cells, shuffled
):
    monkeypatch.setattr(tables, "BITMAP_CELLS", cells)
    documents_df = spark.range(-1000, 1000).select((F.col("id") * 3).alias("doc_id"))
    matches_df = documents_df.where("doc_id % 20 = 0").withColumn("found", F.lit(True))
    expected = [(doc_id, doc_id % 20 == 0 or None) for doc_id in range(-3000, 3000, 3)]
    assert_rows_equal(join_by_id(documents_df, matches_df).drop("row"), expected)
    assert split_by_ids(documents_df, matches_df)[0].count() in shuffled


def test_range_index_counts_bounds_below_key(spark):
    bounds = [2, 3, 5, 8, 13]
    rows = spark.range(16).select(range_index(F.col("id"), bounds)).collect()
    assert [index for [index] in rows] == [
        sum(bound < key for bound in bounds) for key in range(16)
    ]


def test_sampled_examples_are_bounded_distinct_and_independent_of_ids(spark):
    def sample(id_offset: int, **limits) -> list[tuple]:
        documents_df = texts(
            spark,
            [(id_offset + i, prose(i % 40, 10)) for i in range(120)]
            + [(None, "x"), (id_offset - 1, "y")],
        )
        label_rows = [(id_offset + i, int(i % 2 and i < 80)) for i in range(120)] + [
            (None, 1),
            (id_offset - 1, None),
        ]
        labels_df = frame(spark, "doc_id bigint, flag int", label_rows)
        return [
            example[1:]
            for example in sample_examples(documents_df, labels_df, "flag", **limits)
        ]

    all_examples = sample(0)
    assert sorted(all_examples) == sorted(
        (prose(i, 10), bool(i % 2)) for i in range(40)
    )
    assert sample(5000, max_examples=7) == all_examples[:7]
    size_limited_examples = sample(0, max_bytes=1000)
    assert size_limited_examples == all_examples[: len(size_limited_examples)]
    assert 900 < sum(len(text.encode()) for text, _ in size_limited_examples) <= 1000


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    raw_scores = rng.random(50_000)
    curve = fit_calibration(raw_scores, rng.random(50_000) < raw_scores**3)
    grid = np.linspace(0.05, 0.95, 19)
    assert (
        np.abs(curve(grid) - grid**3).max() < 0.05 and (np.diff(curve(grid)) >= 0).all()
    )


def test_calibration_never_returns_zero_or_one():
    assert fit_calibration([], [])([0, 1]).tolist() == [0.5, 0.5]
    low, high = fit_calibration([0, 0, 1, 1], [0, 0, 1, 1])([-9, 9])
    assert 0 < low < 0.5 < high < 1
