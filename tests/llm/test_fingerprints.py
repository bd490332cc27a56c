"""Tests that compare fingerprint estimates with the exact Jaccard similarity of phrase sets."""

import pytest
from pyspark.sql import functions as F

from martwright.llm.fingerprints import (
    SIGNATURE_SIZE,
    estimate_jaccard,
    parse_phrases,
    add_fingerprints,
)
from tests.llm.corpus import prose, texts
from tests.support import frame


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = frame(
        spark,
        "no int, one string, other string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    fingerprinted_df = add_fingerprints(pairs_df, {"a": "one", "b": "other"})
    return [
        value
        for _, value in sorted(
            fingerprinted_df.select("no", estimate_jaccard("a", "b")).collect()
        )
    ]


def jaccard(left: str, right: str) -> float:
    (left_phrases, _), (right_phrases, _) = parse_phrases(left), parse_phrases(right)
    return len(left_phrases & right_phrases) / len(left_phrases | right_phrases)


def test_parse_phrases_follows_lz78():
    assert parse_phrases("abababab😀a") == ({"a", "b", "ab", "aba", "b😀"}, "a")


def test_jaccard_estimate_is_exact_for_short_texts_and_approximate_for_long_texts(
    spark,
):
    short_pairs = [(prose(i, 10), prose(i, 6) + prose(-i, 4)) for i in range(1, 9)]
    long_pairs = [
        (prose(i, 3000), prose(i, 300 * i) + prose(-i, 3000 - 300 * i).upper())
        for i in range(1, 10)
    ]
    estimates = compute_similarities(spark, short_pairs + long_pairs)
    assert estimates[:8] == pytest.approx([jaccard(*pair) for pair in short_pairs])
    assert estimates[8:] == pytest.approx(
        [jaccard(*pair) for pair in long_pairs], abs=0.15
    )


def test_similarity_of_empty_identical_and_very_long_texts(spark):
    long_text = prose("long", 100_000)
    pairs = [
        (None, ""),
        ("", "a"),
        ("abc", "xyz"),
        (long_text, long_text),
        (long_text, long_text + long_text.upper()),
    ]
    *exact_scores, shared_prefix_score = compute_similarities(spark, pairs)
    assert exact_scores == [1, 0, 0, 1] and 0.3 < shared_prefix_score < 0.7


def test_add_fingerprints_preserves_rows_and_other_columns(spark):
    rows = [(1, prose(1, 500)), (1, prose(1, 500)), (None, prose(1, 500)), (2, None)]
    documents_df = texts(spark, rows).withColumns(
        {"fingerprint": F.lit(0), "row": F.lit(1)}
    )
    fingerprinted_df = add_fingerprints(documents_df)
    assert fingerprinted_df.columns == ["doc_id", "text", "row", "fingerprint"]
    empty, *duplicates = sorted(row.fingerprint for row in fingerprinted_df.collect())
    assert (
        empty == ""
        and duplicates == [duplicates[0]] * 3
        and len(duplicates[0]) == 8 * SIGNATURE_SIZE
    )
    assert add_fingerprints(documents_df.limit(0)).isEmpty()
