"""Exact search for earlier near-duplicate passages, implemented as a prefix-filtered similarity join.

Each of two similar passages lacks at most d of the other's shingles. Their rarest shared shingle is therefore among the
d + 1 rarest of both, and only those are needed as join keys. Within a key's group, all rarer shingles can be masked,
which makes most variants of a heavily duplicated text identical. Identical passages are compared once, with no loss
of recall.

A passage is used as a query only if enough of its shingles occurred earlier and a matching source could still add a
word to the spans being removed.
"""

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import (
    flatten_binary_column,
    expand_ranges,
    rolling_sums,
    runs,
)
from martwright.llm.batches import iter_chunk_slices, iter_list_chunks
from martwright.llm.words import shingles

if TYPE_CHECKING:
    from martwright.llm.substrings import RepeatRule

# Dtype of the hashes used to compare words and shingles. A masked shingle is 0.
WORD_DTYPE = np.dtype("<u4")
# A shared shingle's mark is a bit-packed integer: its position in the segment, two flags, and its log frequency.
PLACE_SHIFT = 8
SEEN_EARLIER = 128
ASKED_LATER = 64
TOP_LEVEL = 63
EXCERPT_SCHEMA = (
    "key bigint, doc_id bigint, is_source boolean, start int, shingles binary"
)
MATCH_SCHEMA = "doc_id bigint, start int, end int"
# Passage-by-shingle and passage-by-passage matrices are processed in chunks of about this many cells.
MAX_CHUNK_CELLS = 1 << 18
NUM_BINS = 16


def rare_excerpts(
    batches: Iterator[pa.RecordBatch], rule: "RepeatRule"
) -> Iterator[pa.RecordBatch]:
    """Yield ``EXCERPT_SCHEMA`` rows from marked segments: runs of passages with shingle ``key`` among their rarest."""
    for batch in batches:
        for chunk in iter_chunk_slices(
            pc.binary_length(batch["covered"]).to_numpy().astype(np.int64) * rule.length
        ):
            yield from _build_excerpts(batch[chunk], rule)


def search_groups(
    batches: Iterator[pa.RecordBatch], rule: "RepeatRule"
) -> Iterator[pa.RecordBatch]:
    """Yield ``MATCH_SCHEMA`` spans where a query excerpt in a row's ``members`` matches a source with a lower id."""
    for batch in batches:
        for groups in iter_list_chunks(batch["members"]):
            yield _search_groups(groups, rule)


def count_shared_values(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the size of the multiset intersection of each row of ``left`` with the same row of ``right``."""
    # After sorting, equal values form a run, and the balance changes over that run by its unmatched count.
    merged = np.sort(np.hstack([left << 1, right << 1 | 1]))
    is_run_end = np.ones(merged.shape, bool)
    is_run_end[:, :-1] = (merged[:, 1:] ^ merged[:, :-1]) > 1
    run_ends = np.flatnonzero(is_run_end)
    balance = (2 * (merged.astype(np.int8) & 1) - 1).cumsum(dtype=np.int32)[run_ends]
    unmatched = np.abs(np.diff(balance, prepend=0)).cumsum()[
        is_run_end.sum(axis=1).cumsum() - 1
    ]
    return left.shape[1] - np.diff(unmatched, prepend=0) // 2


def find_bounding_spans(
    positions: np.ndarray, starts: np.ndarray, rule: "RepeatRule"
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's word span from the first to the last of its shingles listed in ``positions``."""
    first = positions.searchsorted(starts)
    last = positions.searchsorted(starts + rule.length) - 1
    return positions[first], positions[last] + rule.shingle_words


def _build_excerpts(
    segments: pa.RecordBatch, rule: "RepeatRule"
) -> Iterator[pa.RecordBatch]:
    word_hashes, row_idx, bounds = flatten_binary_column(segments["hashes"], WORD_DTYPE)
    marks = segments["marks"].flatten().to_numpy().astype(np.int64)
    mark_positions = bounds[:-1].repeat(
        segments["marks"].value_lengths().to_numpy()
    ) + (marks >> PLACE_SHIFT)
    # Keys sort by frequency and then by hash, so adjacent passages usually share their rarest keys.
    keys = (
        (marks & TOP_LEVEL) << 57
        | (shingles(word_hashes, rule.shingle_words)[1][mark_positions] >> 7).view(
            np.int64
        )
        | 1
    )
    passage_starts = expand_ranges(bounds[:-1], np.diff(bounds) - rule.min_words + 1)

    for is_source, flag in ((False, SEEN_EARLIER), (True, ASKED_LATER)):
        eligible_keys = np.zeros(len(word_hashes), np.int64)
        eligible_keys[mark_positions] = np.where(marks & flag, keys, 0)
        starts = passage_starts[
            rolling_sums(eligible_keys > 0, rule.length)[passage_starts]
            >= rule.min_shared
        ]
        if not is_source:
            starts = _find_uncovered_passages(
                starts,
                np.flatnonzero(eligible_keys),
                "".join(segments["covered"].to_pylist()),
                rule,
            )
        if not len(starts):
            continue
        prefix_keys = np.sort(sliding_window_view(eligible_keys, rule.length)[starts])[
            :, : rule.max_missing + 1
        ]
        key = prefix_keys[prefix_keys > 0]
        start = starts[prefix_keys.nonzero()[0]]
        order = np.argsort(key, kind="stable")
        key, start = key[order], start[order]
        first, last = runs(
            key, row_idx[start], (np.diff(start, prepend=0) > rule.length).cumsum()
        )
        key, start, size = (
            key[first],
            start[first],
            start[last] - start[first] + rule.length,
        )

        values = eligible_keys[expand_ranges(start, size)]
        values = np.where(values < key.repeat(size), 0, values).astype(WORD_DTYPE)
        offsets = np.append(0, size.cumsum() * WORD_DTYPE.itemsize).astype(np.int32)
        columns = {
            "key": key,
            "doc_id": segments["doc_id"].to_numpy()[row_idx[start]],
            "is_source": np.full(len(key), is_source),
            "start": (
                segments["start"].to_numpy()[row_idx[start]]
                + start
                - bounds[row_idx[start]]
            ).astype(np.int32),
            "shingles": pa.Array.from_buffers(
                pa.binary(),
                len(key),
                [None, pa.py_buffer(offsets), pa.py_buffer(values)],
            ),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _find_uncovered_passages(
    starts: np.ndarray, seen_positions: np.ndarray, covered: str, rule: "RepeatRule"
) -> np.ndarray:
    """Return the starts of passages with an uncovered word between their first and last previously seen shingles."""
    span_start, span_end = find_bounding_spans(seen_positions, starts, rule)
    uncovered = np.flatnonzero(np.frombuffer(covered.encode(), "S1") == b"0")
    return starts[uncovered.searchsorted(span_start) < uncovered.searchsorted(span_end)]


def _search_groups(groups: pa.ListArray, rule: "RepeatRule") -> pa.RecordBatch:
    *fields, packed_shingles = groups.flatten().flatten()
    doc_id, is_source, offset = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    shingle_hashes, row_idx, bounds = flatten_binary_column(packed_shingles, WORD_DTYPE)
    starts, passage_hashes = shingles(shingle_hashes, rule.length, row_idx)
    has_min_shingles = (
        rolling_sums(shingle_hashes > 0, rule.length)[starts] >= rule.min_shared
    )
    starts = starts[has_min_shingles]
    passage_hashes = passage_hashes[has_min_shingles]
    group_side = (
        2 * np.arange(len(groups)).repeat(groups.value_lengths().to_numpy()) + is_source
    )[row_idx[starts]]
    order = np.lexsort((doc_id[row_idx[starts]], passage_hashes, group_side))
    starts = starts[order]
    group_side = group_side[order]
    passage_doc_id = doc_id[row_idx[starts]]
    # Identical passages on the same side (query or source) of a group are now adjacent, in ascending doc_id order.
    earliest, latest = runs(group_side, passage_hashes[order])

    # Difference array of the span count at each shingle. A padding slot between excerpts stops their spans merging.
    span_deltas = np.zeros(len(shingle_hashes) + len(doc_id), np.int64)
    passages = sliding_window_view(shingle_hashes, rule.length)
    for query, source in _generate_candidate_pairs(
        shingle_hashes, starts[earliest], group_side[earliest], rule
    ):
        is_source_earlier = (
            passage_doc_id[earliest[source]] < passage_doc_id[latest[query]]
        )
        query = query[is_source_earlier]
        source = earliest[source[is_source_earlier]]
        similar_idx, span_start, span_end = _find_shared_spans(
            passages[starts[earliest[query]]], passages[starts[source]], rule
        )
        query = query[similar_idx]
        source_doc_id = passage_doc_id[source[similar_idx]]

        # A span applies to every duplicate of the query that comes after the span's earliest source.
        order = np.lexsort((source_doc_id, span_end, span_start, query))
        unique_spans = order[runs(query[order], span_start[order], span_end[order])[0]]
        num_duplicates = latest[query[unique_spans]] - earliest[query[unique_spans]] + 1
        duplicate_idx = expand_ranges(earliest[query[unique_spans]], num_duplicates)
        span_idx = unique_spans.repeat(num_duplicates)
        is_later = passage_doc_id[duplicate_idx] > source_doc_id[span_idx]
        start = starts[duplicate_idx[is_later]]
        span_idx = span_idx[is_later]
        np.add.at(span_deltas, start + row_idx[start] + span_start[span_idx], 1)
        np.add.at(span_deltas, start + row_idx[start] + span_end[span_idx], -1)

    start, end = (
        np.flatnonzero(np.diff(span_deltas.cumsum() > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    padded_bounds = bounds + np.arange(len(bounds))
    excerpt_idx = np.searchsorted(padded_bounds, start, "right") - 1
    word_spans = (
        np.array([start, end + rule.shingle_words - 1])
        + offset[excerpt_idx]
        - padded_bounds[excerpt_idx]
    )
    return pa.record_batch(
        [doc_id[excerpt_idx], *word_spans.astype(np.int32)],
        names=["doc_id", "start", "end"],
    )


def _generate_candidate_pairs(
    hashes: np.ndarray, starts: np.ndarray, group_side: np.ndarray, rule: "RepeatRule"
) -> Iterator[np.ndarray]:
    """Yield chunks of (query, source) candidate pairs within each group, pruning most dissimilar pairs.

    Each shingle flips one bit of its passage's signature and increments one bin of its histogram. The distance between
    two signatures or two histograms is a lower bound on the number of unshared shingles. Signatures are cheaper to
    compare, but a shingle that occurs twice cancels out.
    """
    slack = rolling_sums(hashes > 0, rule.length)[starts] - rule.min_shared
    prefix_xor = np.bitwise_xor.accumulate(
        np.append(np.uint64(0), (hashes > 0).astype(np.uint64) << (hashes >> 26))
    )
    signature = prefix_xor[starts + rule.length] ^ prefix_xor[starts]
    bins = np.where(hashes > 0, (hashes >> 1) % NUM_BINS, NUM_BINS)
    histogram = np.column_stack(
        [
            rolling_sums(bins == bin_idx, rule.length)[starts]
            for bin_idx in range(NUM_BINS)
        ]
    )

    def filter_and_chunk(pairs: list[np.ndarray]) -> list[np.ndarray]:
        query, source = stacked_pairs = np.hstack(pairs)
        candidates = stacked_pairs[
            :,
            np.abs(histogram[query] - histogram[source]).sum(axis=1)
            <= slack[query] + slack[source],
        ]
        return np.array_split(
            candidates, candidates.size * rule.length // MAX_CHUNK_CELLS + 1, axis=1
        )

    side_bounds, pairs, num_pairs = (
        np.searchsorted(group_side, np.arange(group_side[-1] + 3)).tolist(),
        [],
        0,
    )
    for query_start, source_start, group_end in zip(
        side_bounds[::2], side_bounds[1::2], side_bounds[2::2]
    ):
        sources = slice(source_start, group_end)
        chunk_size = MAX_CHUNK_CELLS // (group_end - source_start + 1) + 1
        for chunk_start in range(query_start, source_start, chunk_size):
            queries = slice(chunk_start, min(chunk_start + chunk_size, source_start))
            distance = np.bitwise_count(signature[queries, None] ^ signature[sources])
            query, source = np.divmod(
                np.flatnonzero(distance <= slack[queries, None] + slack[sources]),
                group_end - source_start,
            )
            pairs.append(np.array([chunk_start + query, source_start + source]))
            if (num_pairs := num_pairs + len(query)) * NUM_BINS >= MAX_CHUNK_CELLS:
                yield from filter_and_chunk(pairs)
                pairs, num_pairs = [], 0
    if pairs:
        yield from filter_and_chunk(pairs)


def _find_shared_spans(
    queries: np.ndarray, sources: np.ndarray, rule: "RepeatRule"
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of similar row pairs and, for each, the query's span from first to last shared shingle."""
    queries, sources = queries >> 1, np.where(
        sources > 0, sources >> 1, 1
    )  # Masked shingles must not match each other.
    similar_idx = np.flatnonzero(
        count_shared_values(queries, sources) >= rule.min_shared
    )

    def count_leading_unmatched(rows: np.ndarray) -> np.ndarray:
        num_unmatched = np.zeros(len(rows), np.int64)
        pending = similar_idx
        while len(pending):
            pending = pending[
                (sources[pending] != rows[pending, num_unmatched[pending], None]).all(
                    axis=1
                )
            ]
            num_unmatched[pending] += 1
        return num_unmatched[similar_idx]

    return (
        similar_idx,
        count_leading_unmatched(queries),
        rule.length - count_leading_unmatched(queries[:, ::-1]),
    )
