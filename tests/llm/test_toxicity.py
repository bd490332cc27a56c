"""Tests for the k-NN toxicity classifier, validated against dense cosine similarity. All insults are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import block_max
from martwright.llm.examples import Example
from martwright.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import collect_by_id, prose, texts, words

INSULTS = ["grubwit", "snarfle", "blockpate", "dullard"]


def make_labelled_examples(count: int) -> list[Example]:
    rng = random.Random(0)
    insults = [rng.choices(INSULTS, k=3 * (i % 4 == 0)) for i in range(count)]
    return [
        Example(i, " ".join(words(i, 40) + insults[i]), bool(insults[i]))
        for i in range(count)
    ]


def test_block_max_index_returns_exact_top_k_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    sparse = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.1)
    dense = np.floor(sparse * np.geomspace(8, 1, 3000)[:, None])
    index = block_max.BlockMaxIndex(*dense.nonzero(), dense[dense.nonzero()], 40)
    original_expand = block_max._expand
    postings_read = []
    total_postings = 0

    def expand_spy(bounds, lists, values):
        postings_read.append(
            len(original_expand(bounds, lists, values)[0])
            * (bounds is index.posting_bounds)
        )
        return original_expand(bounds, lists, values)

    monkeypatch.setattr(block_max, "_expand", expand_spy)
    for _ in range(50):
        terms = rng.choice(40, 3, replace=False)
        weights = rng.integers(1, 3, 3).astype(float)
        dot_products = dense[:, terms] @ weights
        expected = np.argsort(-dot_products, kind="stable")[:10]
        actual, scores = index.nearest(terms, weights, 10)
        assert (
            actual.tolist() == expected.tolist()
            and scores.tolist() == dot_products[expected].tolist()
        )
        total_postings += np.count_nonzero(dense[:, terms])
    assert sum(postings_read) < total_postings / 2


def test_neighbours_match_brute_force_using_corpus_wide_tf_idf(spark):
    rng = random.Random(2)
    vocabulary = words("vocabulary", 60)
    corpus = [
        " ".join(rng.choices(vocabulary, range(60, 0, -1), k=rng.randint(1, 12)))
        for _ in range(300)
    ]
    examples = [Example(i, corpus[i], i % 3 == 0) for i in range(150)]
    documents_df = texts(spark, enumerate(corpus))
    model = fit_toxicity(
        documents_df, examples, neighbours=5, evidence_levels=[0], min_toxic_share=0
    )

    document_frequency = Counter(word for text in corpus for word in set(text.split()))
    idf = {
        word: 1 + math.log(301 / (1 + count))
        for word, count in document_frequency.items()
    }
    tf_idf = np.array(
        [[text.split().count(word) * idf[word] for word in idf] for text in corpus]
    )
    tf_idf /= np.linalg.norm(tf_idf, axis=1, keepdims=True)
    for doc_id, row in collect_by_id(score_toxicity(documents_df, model)).items():
        cosines = tf_idf[:150] @ tf_idf[doc_id]
        assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
            sorted(cosines[cosines > 0])[::-1][:5]
        )
        assert all(
            neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
            for neighbour in row.neighbours
        )
        assert all(
            neighbour.toxic == (neighbour.doc_id % 3 == 0)
            for neighbour in row.neighbours
        )


def test_handles_unseen_texts_and_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, prose("clean", 300)),
        (4, f"{prose('long', 150_000)} GRUBWIT, snarfle!"),
        (5, "dullard"),
        (5, "dullard"),
        (None, "dullard"),
    ]
    documents_df = texts(spark, rows).withColumns(
        {"score": F.lit("old"), "row": F.lit(7)}
    )
    scored_df = score_toxicity(
        documents_df, fit_toxicity(documents_df, make_labelled_examples(400))
    )
    assert scored_df.columns == ["doc_id", "text", "row", "score", "neighbours"]
    results = scored_df.drop("text").collect()
    assert Counter(
        (row.doc_id, row.score >= 0.7, bool(row.neighbours)) for row in results
    ) == Counter(
        (doc_id, doc_id not in (1, 2, 3), doc_id not in (1, 2, 3)) for doc_id, _ in rows
    )
    assert (
        len(
            {
                (row.score, tuple(row.neighbours))
                for row in results
                if row.doc_id in (5, None)
            }
        )
        == 1
    )


def test_handles_insufficient_training_data(spark):
    documents_df = texts(spark, [(1, "dullard")])
    assert (
        score_toxicity(documents_df, fit_toxicity(documents_df, [])).first().score
        == 0.5
    )
    non_toxic_examples = [
        example for example in make_labelled_examples(40) if not example.label
    ]
    assert (
        score_toxicity(documents_df, fit_toxicity(documents_df, non_toxic_examples))
        .first()
        .score
        < 0.1
    )
    assert score_toxicity(
        documents_df.limit(0),
        fit_toxicity(documents_df.limit(0), make_labelled_examples(40)),
    ).isEmpty()
