"""Tests for the corpus pipeline, using injected test cases. All texts and insults are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm.tables import read_corpus
from martwright.session import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, collect_by_id, prose
from tests.support import frame

SHARED = prose("shared", 70)
ITEM = prose("item", 25)
TOXIC_IDS = set(range(0, 120, 4))
INJECTED_DOCUMENTS = {
    200: prose(1, 80),
    201: prose("long", 50_000),
    202: prose("long", 50_000) + " more",
    203: f"{prose(203, 90)} {SHARED}",
    204: f"{SHARED} {prose(204, 90)}",
    205: f"{prose(205, 90)} {ITEM}",
    206: None,
    207: "",
    208: SHARED,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    texts_by_id = {
        i: prose(i, 80) + " grubwit snarfle" * (i in TOXIC_IDS) for i in range(120)
    } | INJECTED_DOCUMENTS
    rows = [
        (i, text, None, [None, "a", "b"][i % 3], len(text or ""))
        for i, text in texts_by_id.items()
    ]
    tables = {
        "documents": frame(
            spark, DOCUMENT_SCHEMA, [*rows, rows[1], (None, "no id", None, None, None)]
        ),
        "labels": frame(
            spark,
            "doc_id bigint, toxic int",
            [(i, int(i in TOXIC_IDS)) for i in range(100)],
        ),
        "benchmark": frame(spark, "item_id bigint, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, folder):
    extra_columns = {
        name: F.lit(name)
        for name in (
            "score",
            "others",
            "row",
            "repeats",
            "removed_words",
            "component_id",
        )
    }
    documents_df = read_corpus(spark, folder, "documents").withColumns(extra_columns)
    for (name, stage), expected_removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_IDS, {None, 200, 202, 207}, {208}, {205}]
    ):
        filtered_df = materialize(stage(spark, documents_df, folder), name)
        assert filtered_df.dtypes == documents_df.dtypes
        assert {
            doc_id
            for [doc_id] in documents_df.select("doc_id")
            .subtract(filtered_df.select("doc_id"))
            .collect()
        } == expected_removed_ids
        documents_df = filtered_df

    rows_by_id = collect_by_id(documents_df)
    assert (rows_by_id[203].text, rows_by_id[204].text, rows_by_id[206].text) == (
        INJECTED_DOCUMENTS[203],
        prose(204, 90),
        None,
    )
    assert all(
        row.n_chars == len(row.text)
        for row in rows_by_id.values()
        if row.text is not None
    )
    assert all(
        row[name] == name for row in rows_by_id.values() for name in extra_columns
    )


def test_mix_contains_only_documents_that_pass_filters(spark, folder):
    spans = corpus_pipeline.run(spark, folder).collect()
    sampled_ids = {span.doc_id for span in spans}
    assert {1, 201, 203} <= sampled_ids and not sampled_ids & {
        *TOXIC_IDS,
        200,
        202,
        205,
        208,
    }
    assert all(len(span.text.split()) == span.words for span in spans)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_handles_empty_input(spark, folder, stage):
    assert stage(spark, frame(spark, DOCUMENT_SCHEMA, []), folder).isEmpty()
