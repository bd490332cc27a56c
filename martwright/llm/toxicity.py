"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

An insult is often a word or two among hundreds, so with the full vocabulary the nearest examples merely share a topic
or language. The features are therefore restricted to words that the labels associate with toxicity, with no cap on
their number. Inverse document frequencies are computed over the whole corpus.

Model size is bounded by the sample of examples. Scoring ships the model to the executors and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.batches import (
    iter_chunk_slices,
    iter_chunks,
    set_default_batch_limit,
    per_text,
)
from martwright.llm.block_max import BlockMaxIndex
from martwright.llm.calibration import Calibration, fit_calibration
from martwright.llm.examples import Example
from martwright.llm.tables import expand_struct_fields
from martwright.llm.words import find_known_hashes, split_words
from martwright.operators.skew import repartition_small_input

NUM_FOLDS = 5
# Critical values of the G statistic at p = 1e-2, 1e-4 and 1e-6.
EVIDENCE_THRESHOLDS = (6.63, 15.14, 23.93)
RESULT_SCHEMA = "score double, neighbours array<struct<doc_id: bigint, toxic: boolean, cosine: double>>"


class TermCounts(NamedTuple):
    """Sparse term counts with one entry per (text, term) pair, ordered by text."""

    text_no: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def where(self, mask: np.ndarray) -> "TermCounts":
        return TermCounts(*(column[mask] for column in self))

    def of_terms(self, term_mask: np.ndarray) -> "TermCounts":
        """Return the entries for the selected terms, with the terms reindexed consecutively."""
        selected = self.where(term_mask[self.term])
        return selected._replace(term=(np.cumsum(term_mask) - 1)[selected.term])

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        weights = self.count * idf[self.term]
        return weights / np.sqrt(np.bincount(self.text_no, weights**2))[self.text_no]


class KnnVoter:
    """Index of labelled examples that scores texts by k-nearest-neighbour voting."""

    def __init__(
        self, counts: TermCounts, idf: np.ndarray, toxic: np.ndarray, neighbours: int
    ):
        self.idf = idf
        self.toxic = toxic
        self.neighbours = neighbours
        weights = counts.unit_weights(idf)

        # Sort the examples by their highest-weighted term to keep the block-max bounds tight.
        by_weight = np.argsort(-weights, kind="stable")
        examples, top_term_idx = np.unique(counts.text_no[by_weight], return_index=True)
        order = np.argsort(counts.term[by_weight[top_term_idx]], kind="stable")
        self.example_no = examples[order]
        vector_idx = np.argsort(order)[np.searchsorted(examples, counts.text_no)]
        self.index = BlockMaxIndex(vector_idx, counts.term, weights, len(idf))

    def votes(
        self, counts: TermCounts
    ) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
        """Yield the index, toxicity vote, nearest examples and cosine similarities of each text that has any terms.

        Each toxic neighbour contributes its similarity, so non-toxic, distant and missing neighbours all lower the mean.
        """
        weights = counts.unit_weights(self.idf)
        text_nos, starts = np.unique(counts.text_no, return_index=True)
        for text_no, text_slice in zip(
            text_nos, map(slice, starts, [*starts[1:], None])
        ):
            nearest, cosines = self.index.nearest(
                counts.term[text_slice], weights[text_slice], self.neighbours
            )
            examples = self.example_no[nearest]
            yield text_no, cosines[
                self.toxic[examples]
            ].sum() / self.neighbours, examples, cosines


class ToxicityModel(NamedTuple):
    vocabulary: np.ndarray  # sorted word hashes
    doc_ids: np.ndarray
    electorate: KnnVoter
    calibration: Calibration

    def judge(self, texts: list[str]) -> list[tuple]:
        votes = np.zeros(len(texts))
        neighbour_lists = [[] for _ in texts]
        for text_no, vote, examples, cosines in self.electorate.votes(
            count_terms(texts, self.vocabulary)
        ):
            ids = self.doc_ids[examples]
            toxic = self.electorate.toxic[examples]
            votes[text_no], neighbour_lists[text_no] = vote, list(
                zip(ids.tolist(), toxic.tolist(), cosines.tolist())
            )
        return list(zip(self.calibration(votes).tolist(), neighbour_lists))


def fit_toxicity(
    corpus: DataFrame,
    examples: Sequence[Example],
    neighbours: int = 15,
    evidence_levels: Sequence[float] = EVIDENCE_THRESHOLDS,
    min_toxic_share: float = 0.8,
) -> ToxicityModel:
    """Fit a model on ``examples`` (see ``sample_examples``), with IDF weights from the ``text`` column of ``corpus``.

    A word is selected as a feature if at least ``min_toxic_share`` of the examples containing it are toxic and its G
    statistic reaches a threshold from ``evidence_levels``. With both set to 0, every word in the examples is selected.
    Cross-validation, with separate feature selection per fold, picks the threshold and calibrates the votes.
    """
    toxic = np.array([example.label for example in examples], bool)
    vocabulary, counts = _count_all_terms([example.text for example in examples])
    g_stats = np.array(
        [
            _compute_g_statistic(*doc_freqs, min_toxic_share)
            for doc_freqs in _count_out_of_fold_terms(counts, toxic, len(vocabulary))
        ]
    )
    is_candidate = (g_stats >= min(evidence_levels)).any(axis=0)
    vocabulary, counts, g_stats = (
        vocabulary[is_candidate],
        counts.of_terms(is_candidate),
        g_stats[:, is_candidate],
    )
    idf = compute_idf(corpus, vocabulary)

    def cross_validate(threshold: float) -> tuple[float, Calibration, float]:
        votes = np.zeros(len(examples))
        for fold, term_mask in enumerate(g_stats[:NUM_FOLDS] >= threshold):
            fold_counts = counts.of_terms(term_mask)
            fold_voter = KnnVoter(
                fold_counts.where(fold_counts.text_no % NUM_FOLDS != fold),
                idf[term_mask],
                toxic,
                neighbours,
            )
            for text_no, vote, _, _ in fold_voter.votes(
                fold_counts.where(fold_counts.text_no % NUM_FOLDS == fold)
            ):
                votes[text_no] = vote
        calibration = fit_calibration(votes, toxic)
        return threshold, calibration, np.sum((calibration(votes) - toxic) ** 2)

    threshold, calibration, _ = min(
        map(cross_validate, sorted(evidence_levels, reverse=True)),
        key=lambda result: result[2],
    )
    term_mask = g_stats[NUM_FOLDS] >= threshold
    voter = KnnVoter(counts.of_terms(term_mask), idf[term_mask], toxic, neighbours)
    doc_ids = np.array([example.doc_id for example in examples], np.int64)
    return ToxicityModel(vocabulary[term_mask], doc_ids, voter, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` as a whole is toxic, and the ``neighbours`` it is based on.

    All rows, including duplicates, and all other columns are preserved; existing ``score`` and ``neighbours`` columns
    are overwritten. The score depends only on the text, so identical texts get the same score, and ties between
    neighbours are broken deterministically. Texts with no vocabulary word, including null and empty ones, have no
    neighbours and get the lowest score. A model fitted without examples scores 0.5.
    """
    return expand_struct_fields(documents, per_text(model.judge, RESULT_SCHEMA, "text"))


def count_terms(texts: list[str], vocabulary: np.ndarray) -> TermCounts:
    words = split_words(texts)
    match_idx, term = find_known_hashes(words.hashes, vocabulary)
    return _aggregate_term_counts(words.text_no[match_idx], term)


def compute_idf(corpus: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Return the smoothed IDF ``1 + ln((1 + texts) / (1 + texts with the word))``. Each task emits one count per word."""
    total_idx = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(total_idx + 1, np.int64)
        for batch in batches:
            for [texts] in iter_chunks(batch.columns):
                np.add.at(totals, count_terms(texts, vocabulary).term, 1)
                totals[total_idx] += len(texts)
        terms = np.flatnonzero(totals)
        yield pa.record_batch([terms, totals[terms]], names=["term", "texts"])

    set_default_batch_limit(corpus.sparkSession)
    partial_counts = repartition_small_input(corpus.select("text")).mapInArrow(
        count_doc_freqs, "term bigint, texts bigint"
    )
    terms, doc_counts = partial_counts.groupBy("term").sum("texts").toArrow().columns
    doc_freqs = np.ones(total_idx + 1)
    doc_freqs[terms.to_numpy()] += doc_counts.to_numpy()
    return 1 + np.log(doc_freqs[total_idx] / doc_freqs[:total_idx])


def _count_all_terms(texts: list[str]) -> tuple[np.ndarray, TermCounts]:
    """Return the sorted vocabulary of word hashes and the term counts. Term ids are assigned per chunk, then remapped."""
    chunk_results = []
    for chunk_slice in iter_chunk_slices([len(text) for text in texts] or [0]):
        words = split_words(texts[chunk_slice])
        hashes, term = np.unique(words.hashes, return_inverse=True)
        chunk_results.append(
            (
                hashes,
                np.array(
                    _aggregate_term_counts(words.text_no + chunk_slice.start, term),
                    np.int32,
                ),
            )
        )
    vocabulary = np.concatenate([hashes for hashes, _ in chunk_results])
    vocabulary.sort()
    vocabulary = np.append(
        vocabulary[:1], vocabulary[1:][vocabulary[1:] != vocabulary[:-1]]
    )
    for hashes, (_, term, _) in chunk_results:
        term[:] = np.searchsorted(vocabulary, hashes)[term]
    return vocabulary, TermCounts(
        *np.concatenate([counts for _, counts in chunk_results], axis=1)
    )


def _aggregate_term_counts(text_no: np.ndarray, term: np.ndarray) -> TermCounts:
    packed_keys, count = np.unique(text_no << 32 | term, return_counts=True)
    return TermCounts(packed_keys >> 32, packed_keys & 0xFFFFFFFF, count)


def _count_out_of_fold_terms(
    counts: TermCounts, toxic: np.ndarray, num_terms: int
) -> Iterator[np.ndarray]:
    """Yield each term's document frequency in toxic and in all examples, with each fold held out and then with none."""

    def count_doc_freqs(example_mask: np.ndarray) -> np.ndarray:
        term_arrays = (
            counts.term[mask[counts.text_no]]
            for mask in (example_mask & toxic, example_mask)
        )
        return np.array(
            [np.bincount(terms, minlength=num_terms) for terms in term_arrays], np.int32
        )

    by_fold = [
        count_doc_freqs(np.arange(len(toxic)) % NUM_FOLDS == fold)
        for fold in range(NUM_FOLDS)
    ]
    return (sum(by_fold) - held_out for held_out in [*by_fold, 0])


def _compute_g_statistic(
    toxic_counts: np.ndarray, total_counts: np.ndarray, min_toxic_share: float
) -> np.ndarray:
    """Return each term's G statistic for association with toxicity, or -1 if it is unused or below ``min_toxic_share``."""
    # Under the null hypothesis a term occurs in toxic examples at the same rate as all terms, which controls for length.
    base_rate = (toxic_counts.sum() + 0.5) / (total_counts.sum() + 1)
    g_stats = sum(
        2
        * observed
        * np.log(
            np.maximum(observed, 1) / (np.maximum(total_counts, 1) * expected_rate)
        )
        for observed, expected_rate in (
            (toxic_counts, base_rate),
            (total_counts - toxic_counts, 1 - base_rate),
        )
    )
    return np.where(
        (total_counts > 0) & (toxic_counts >= min_toxic_share * total_counts),
        g_stats.clip(0),
        -1,
    ).astype(np.float32)
