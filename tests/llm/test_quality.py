"""Tests for the compression-based quality classifier on held-out texts. The low-quality text is synthetic."""

from pyspark.sql import functions as F

from martwright.llm.examples import Example
from martwright.llm.quality import fit_quality, score_quality
from tests.llm.corpus import collect_by_id, prose, texts, words


def junk(seed: object, count: int) -> str:
    return " ".join(f"{word.upper()}!!$$" for word in words(seed, count))


def make_labelled_examples(count: int) -> list[Example]:
    return [
        Example(i, (prose if i % 3 else junk)(i, 150), bool(i % 3))
        for i in range(count)
    ]


def test_classifies_held_out_texts_of_any_length(spark):
    lengths = [30, 100, 1000, 200_000]
    rows = [
        (2 * length + label, (junk, prose)[label](("new", length), length))
        for length in lengths
        for label in (0, 1)
    ]
    rows_by_id = collect_by_id(
        score_quality(
            texts(spark, rows), fit_quality(make_labelled_examples(600))
        ).drop("text")
    )
    assert {doc_id: row.score >= 0.3 for doc_id, row in rows_by_id.items()} == {
        doc_id: doc_id % 2 for doc_id, _ in rows
    }


def test_junk_at_end_of_long_text_lowers_gain():
    prefix = prose("start", 5000)
    (_, clean_gain), (_, noisy_gain) = fit_quality(make_labelled_examples(600)).judge(
        [prefix, prefix + junk("end", 500)]
    )
    assert noisy_gain < clean_gain


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, prose("x", 80)),
        (3, prose("x", 80)),
        (None, prose("x", 80)),
    ]
    documents_df = texts(spark, rows).withColumns(
        {"gain": F.lit("old"), "added": F.lit(1)}
    )
    scored_df = score_quality(documents_df, fit_quality(make_labelled_examples(30)))
    assert scored_df.columns == ["doc_id", "text", "added", "score", "gain"]
    scores = sorted(row.score for row in scored_df.collect())
    assert scores[:2] == [0, 0] and 0.5 < scores[2] == scores[3] == scores[4] < 1
    assert score_quality(
        documents_df.limit(0), fit_quality(make_labelled_examples(30))
    ).isEmpty()


def test_handles_insufficient_training_data():
    assert fit_quality([]).judge(["text"])[0][0] == 0.5
    assert (
        fit_quality([Example(1, "", True), Example(2, "a", False)]).judge(["text"])[0][
            0
        ]
        == 0.5
    )
    assert (
        fit_quality([Example(i, "a" * 50_000 + str(i), False) for i in range(9)]).judge(
            ["text"]
        )[0][0]
        < 0.3
    )
