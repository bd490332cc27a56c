"""Remove passages that are exact or near duplicates of text in a document with a lower id.

1. For each of several hash functions, build compact windows from a document's word shingles: intervals of passages
   that share a min-hash.
2. Group the windows by min-hash. Each is linked only to the first window in its group, so a passage that occurs in a
   million documents produces just a million links.
3. Use an interval join to find the passages for which enough hashes point to the same earlier document.
4. Verify those candidates against that document's words, using the Jaccard similarity of their shingles.
5. The first window in a group resolves most repeats, but any other member may be the source. So also run an exact
   search among all passages that share enough min-hashes with others (see ``passage_search``). Only the exact copies
   found in step 4 are skipped, since their originals represent them.

A passage that occurs many times in one document is processed once, and the result applies to all its occurrences there.

Every exact repeat is found. So is every near repeat that matches any of its sources on enough min-hashes, regardless
of what else shares its shingles. With the defaults, the shortest and least similar repeats have a miss rate of 1 in 600.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    flatten_binary_column,
    expand_ranges,
    rolling_sums,
    runs,
    interval_mask,
)
from martwright.llm.batches import (
    flat_map_texts,
    apply_list_udf,
    apply_batched_list_udf,
    per_text,
)
from martwright.llm.compact_windows import build_compact_windows, find_overlaps
from martwright.llm.passage_search import (
    ASKED_LATER,
    MAX_CHUNK_CELLS,
    EXCERPT_SCHEMA,
    MATCH_SCHEMA,
    PLACE_SHIFT,
    SEEN_EARLIER,
    TOP_LEVEL,
    WORD_DTYPE,
    find_bounding_spans,
    rare_excerpts,
    search_groups,
    count_shared_values,
)
from martwright.llm.tables import (
    join_by_id,
    deduplicate_by_id,
    split_by_ids,
    unpack_structs,
)
from martwright.llm.words import (
    WHITESPACE_CHARS,
    Words,
    duplicates,
    find_known_hashes,
    is_not_blank,
    splitmix64,
    shingles,
    split_words,
)
from martwright.operators.joins import lookup
from martwright.operators.skew import (
    HOT_KEY_SAMPLE_FRACTION,
    hot_key_condition,
    get_shuffle_partitions,
    repartition_small_input,
)
from martwright.session import materialize

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
REQUESTS_SCHEMA = "array<struct<kind: int, start: int, words: int, source_id: bigint, source_start: int>>"
VERIFICATION_SCHEMA = f"repeats {SPANS_SCHEMA}, unsettled array<struct<start: int, hashes: binary, covered: string>>"
# Request kinds: fetch the document's own words, fetch an earlier document's words, or only flag a range for exact search.
OWN, SOURCE, SUSPECT = range(3)
# A window's ``place`` packs its root position and the offsets back to its first and last passage starts into one integer.
REACH_BITS = 16
# Longer segments of passages are split across rows, and larger groups of excerpts across tasks.
PASSAGES_PER_ROW = 512
EXCERPTS_PER_PART = 1000


class RepeatRule(NamedTuple):
    """Thresholds that define a repeat, and how many min-hashes are computed and must match to trigger verification."""

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 6
    min_agreeing: int = 2

    @property
    def length(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """Minimum shingles shared with the source. Multisets of size n that share s have similarity s / (2n - s)."""
        return math.ceil(
            2 * self.length * self.min_similarity / (1 + self.min_similarity) - 1e-9
        )

    @property
    def max_missing(self) -> int:
        """Maximum number of a passage's shingles that may be missing from its source."""
        return self.length - self.min_shared


def remove_repeats(documents: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Remove repeated passages from each ``text``, and add the ``repeats`` spans and the ``removed_words`` count.

    A repeat is a span of the original words from ``start`` (zero-based) to ``end`` (exclusive). It has at least
    ``min_words`` words, which are whitespace-delimited and compared case-insensitively. The document with the lowest
    id is the source, so it keeps all of its occurrences of a passage.

    A passage is removed with its trailing whitespace and all other text is unchanged, so a fully duplicated document
    ends up empty. Null, empty and short texts have no repeats. Rows with a null id are dropped, rows that share an id
    are deduplicated (see ``deduplicate_by_id``), and empty input gives empty output. Other columns are preserved;
    existing ``repeats`` and ``removed_words`` columns are overwritten.
    """
    ratios = (
        rule.length / (1 << REACH_BITS),
        rule.min_agreeing / rule.hashes,
        rule.min_similarity,
    )
    if not all(0 < ratio <= 1 for ratio in ratios):
        raise ValueError(f"Unusable rule: {rule}")
    documents = deduplicate_by_id(documents)
    joined = join_by_id(documents, _find_repeats(documents, rule))
    has_repeats = F.col("repeats").isNotNull()
    text = F.col("row.text")
    stripped = per_text(
        partial(_strip_repeated_spans, rule=rule),
        f"text string, repeats {SPANS_SCHEMA}",
        F.when(has_repeats, text),
        "repeats",
    )
    removed_words = F.aggregate(
        "cut.repeats", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    row = F.col("row").withField(
        "text", F.when(has_repeats, F.col("cut.text")).otherwise(text)
    )
    added = F.struct(removed_words.alias("removed_words"), "cut.repeats")
    return unpack_structs(
        joined.withColumn("cut", stripped).select(
            row.alias("row"), added.alias("added")
        )
    )


def _find_repeats(documents: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return ``doc_id`` and ``repeats`` for documents with repeats, excluding later occurrences within a document."""
    texts = repartition_small_input(documents.select("doc_id", "text"))
    is_hot = hot_key_condition(
        _build_windows(texts.sample(HOT_KEY_SAMPLE_FRACTION, seed=0), rule),
        ["key"],
        sample=1.0,
    )
    links = _find_duplicate_occurrences(_build_windows(texts, rule), is_hot)
    first_windows = (
        links.where("first_id != doc_id").select("first_id", "first_place").distinct()
    )
    first_windows = first_windows.withColumns(
        {"doc_id": F.col("first_id"), "place": F.col("first_place")}
    )
    links = links.select(first_windows.columns).union(first_windows)
    request_list = apply_list_udf(
        lambda doc_links: _build_comparison_requests(doc_links, rule),
        REQUESTS_SCHEMA,
        "links",
    )
    links_by_doc = _collect_by_key(links, ["doc_id"], _window_link(), "links")
    requests = links_by_doc.select("doc_id", request_list.alias("wanted")).select(
        "doc_id", F.inline("wanted")
    )

    verification = apply_batched_list_udf(
        partial(_verify_excerpts, rule=rule, passages_per_row=PASSAGES_PER_ROW),
        VERIFICATION_SCHEMA,
        "excerpts",
    )
    verified = _fetch_excerpts(materialize(requests, "requests"), texts).select(
        "doc_id", verification.alias("verdict")
    )
    verified = materialize(verified.select("doc_id", "verdict.*"), "verified-passages")

    segments = verified.select("doc_id", F.inline("unsettled"))
    spans = verified.select("doc_id", F.inline("repeats")).union(
        _search_segments(segments, rule)
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    def merge_and_filter_spans(doc_spans: list[tuple]) -> list[tuple]:
        return [
            (start, end)
            for start, end in find_overlaps(doc_spans)
            if end - start >= rule.min_words
        ]

    repeats = spans_by_doc.select(
        "doc_id",
        apply_list_udf(merge_and_filter_spans, SPANS_SCHEMA, "spans").alias("repeats"),
    )
    return materialize(repeats.where(F.size("repeats") > 0), "repeats")


def _search_segments(segments: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the spans in ``segments`` that repeat an earlier document's segment."""
    marked = _mark_shared_shingles(segments, rule).where(
        F.size("marks") >= rule.min_shared
    )
    marked = marked.join(segments.hint("merge"), ["doc_id", "start"])
    excerpts = marked.mapInArrow(partial(rare_excerpts, rule=rule), EXCERPT_SCHEMA)

    # Deduplicate identical source excerpts, keeping the lowest doc_id.
    probe_id = F.when(~F.col("is_source"), F.struct("doc_id", "start")).alias("asker")
    members = excerpts.groupBy("key", "is_source", "shingles", probe_id).agg(
        F.min("doc_id").alias("doc_id")
    )
    members = materialize(
        members.withColumn("start", F.coalesce("asker.start", F.lit(0))).drop("asker"),
        "excerpts",
    )

    member_list = F.collect_list(
        F.struct("doc_id", "is_source", "start", "shingles")
    ).alias("members")
    has_both_sides = (F.min("is_source") != F.max("is_source")).alias("has_both_sides")
    groups = (
        _paired_parts(members)
        .groupBy("key", "parts")
        .agg(member_list, has_both_sides)
        .where("has_both_sides")
    )
    return groups.select("members").mapInArrow(
        partial(search_groups, rule=rule), MATCH_SCHEMA
    )


def _mark_shared_shingles(segments: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return each segment's ``marks``: its shingles that occur in an earlier document or that a later one may probe for.

    A fully covered segment does not probe. Hot shingles are salted by document and treated as shared and as the most
    frequent: an extra mark costs time but does not change the result.
    """
    offset, doc_id = F.col("at"), F.col("doc_id")
    key = F.xxhash64(
        F.substring(
            "hashes",
            offset * WORD_DTYPE.itemsize + 1,
            rule.shingle_words * WORD_DTYPE.itemsize,
        )
    )

    def explode_shingles(rows: DataFrame) -> DataFrame:
        probe_flag = F.when(F.col("covered").contains("0"), SEEN_EARLIER).otherwise(0)
        rows = rows.withColumn(
            "place", F.shiftleft(F.col("start").cast("bigint"), 32) + probe_flag
        )
        exploded = rows.withColumn(
            "at",
            F.explode(F.sequence(F.lit(0), F.length("covered") - rule.shingle_words)),
        )
        return exploded.select(
            "doc_id",
            key.alias("key"),
            (F.col("place") + F.shiftleft(offset, PLACE_SHIFT)).alias("place"),
        )

    is_hot = hot_key_condition(
        explode_shingles(segments.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)),
        ["key"],
        sample=1.0,
    )
    rows, hot = explode_shingles(segments), F.lit(False)
    if is_hot is not None:
        salted_key = F.when(is_hot, F.xxhash64("key", "doc_id")).otherwise(F.col("key"))
        rows, hot = rows.select(
            "doc_id", "place", salted_key.alias("key"), is_hot.alias("hot")
        ), F.col("hot")

    key_window = Window.partitionBy("key")
    is_probe = F.col("place").bitwiseAND(SEEN_EARLIER) != 0
    flagged = rows.select(
        "doc_id",
        "place",
        (is_probe & (hot | (F.min(doc_id).over(key_window) < doc_id))).alias("seen"),
        (hot | (F.max(F.when(is_probe, doc_id)).over(key_window) > doc_id)).alias(
            "asked"
        ),
        F.when(hot, TOP_LEVEL)
        .otherwise(F.floor(F.log2(F.count("*").over(key_window))))
        .alias("level"),
    )
    flags = F.when(F.col("seen"), SEEN_EARLIER).otherwise(0) + F.when(
        F.col("asked"), ASKED_LATER
    ).otherwise(0)
    place = F.col("place").bitwiseAND(~SEEN_EARLIER) + flags + F.col("level")
    shared = flagged.where("seen OR asked").select("doc_id", place.alias("place"))
    shared = shared.selectExpr(
        "doc_id", "int(place >> 32) AS start", "int(place & 4294967295) AS mark"
    )
    return _collect_by_key(shared, ["doc_id", "start"], F.col("mark"), "marks")


def _collect_by_key(
    rows: DataFrame, keys: list[str], item: Column, name: str
) -> DataFrame:
    """Collect a list of items per key. They span all partitions, so map-side aggregation would only add a sort."""
    return rows.repartition(*keys).groupBy(keys).agg(F.collect_list(item).alias(name))


def _paired_parts(members: DataFrame) -> DataFrame:
    """Bucket each key's sources and probes, and replicate the rows so that ``parts`` covers every source-probe bucket pair."""
    is_source = F.col("is_source")
    part_counts = [
        F.ceil(F.count_if(side) / EXCERPTS_PER_PART) for side in (is_source, ~is_source)
    ]
    group_sizes = (
        members.groupBy("key").agg(*part_counts).toDF("key", "sources", "probes")
    )
    large_groups = materialize(
        group_sizes.where("sources > 1 OR probes > 1"), "large-groups"
    )
    with_sizes = (
        lookup(members, large_groups, "key", "left")
        .fillna(1, ["sources", "probes"])
        .where("sources > 0 AND probes > 0")
    )
    num_own_parts, num_other_parts = (
        F.when(side, F.col("sources")).otherwise(F.col("probes"))
        for side in (is_source, ~is_source)
    )
    replicated = with_sizes.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_other_parts - 1))
    )
    own_part = F.pmod(F.xxhash64("doc_id", "start", "shingles"), num_own_parts)
    return replicated.withColumn(
        "parts",
        F.when(is_source, F.array(own_part, "other")).otherwise(
            F.array("other", own_part)
        ),
    )


def _build_windows(texts: DataFrame, rule: RepeatRule) -> DataFrame:
    def generate_windows(chunk: list[str]) -> Iterator[tuple]:
        words = split_words(chunk, is_not_blank)
        shingle_starts, shingle_hashes = shingles(
            words.hashes, rule.shingle_words, words.text_no
        )
        text_no = words.text_no[shingle_starts]
        starts, first_starts = _find_minimal_passages(words, rule)
        new_prefix_counts = np.bincount(
            starts[starts == first_starts] + 1, minlength=len(words.hashes) + 1
        ).cumsum()
        for seed in range(rule.hashes):
            hashes = splitmix64(shingle_hashes, seed)
            first, root, last = build_compact_windows(hashes, text_no, rule.length)
            max_offset = np.minimum(root - first, rule.length - 1)
            min_offset = np.maximum(root - last + rule.length - 1, 0)
            root_pos = shingle_starts[root]
            place = (
                (root_pos - words.bounds[text_no[root]]) << REACH_BITS | max_offset
            ) << REACH_BITS | min_offset
            has_new_passage = (
                new_prefix_counts[root_pos - min_offset + 1]
                > new_prefix_counts[root_pos - max_offset]
            )
            yield text_no[root[has_new_passage]], hashes[root[has_new_passage]].view(
                np.int64
            ), place[has_new_passage]

    return flat_map_texts(
        texts, generate_windows, "doc_id bigint, key bigint, place bigint"
    )


def _find_minimal_passages(
    words: Words, rule: RepeatRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each minimum-length passage, and the start of its first occurrence in the same text."""
    starts, hashes = shingles(words.hashes, rule.min_words, words.text_no)
    hashes += words.text_no[starts].astype(np.uint64)
    duplicate_idx, group = find_known_hashes(hashes, duplicates(hashes))
    _, first_idx, group = np.unique(group, return_index=True, return_inverse=True)
    first_starts = starts.copy()
    first_starts[duplicate_idx] = starts[duplicate_idx[first_idx[group]]]
    return starts, first_starts


def _starts(place: str) -> tuple[Column, Column, Column]:
    """Decode a window's root and the half-open interval in which its minimum-length passages start."""
    root = F.shiftright(place, 2 * REACH_BITS)
    mask = (1 << REACH_BITS) - 1
    max_offset = F.shiftright(place, REACH_BITS).bitwiseAND(mask)
    min_offset = F.col(place).bitwiseAND(mask)
    return root, root - max_offset, root - min_offset + 1


def _window_link() -> Column:
    """Return a window's passage range and the subrange that aligns with its group's first window at offset ``shift``."""
    (root, low, high), (first_root, first_low, first_high) = _starts("place"), _starts(
        "first_place"
    )
    shift = first_root - root
    overlap_low = F.greatest(low, first_low - shift)
    overlap_high = F.least(high, first_high - shift)
    overlap_high = F.when(F.col("first_id") == F.col("doc_id"), overlap_low).otherwise(
        overlap_high
    )
    return F.struct(low, high, overlap_low, overlap_high, shift, "first_id")


def _find_duplicate_occurrences(rows: DataFrame, is_hot: Column | None) -> DataFrame:
    """Return all but the first row per ``key``, with the first row's id and place as ``first_id`` and ``first_place``.

    Most keys are unique, so partial aggregation would not help and a single sort is enough. Hot keys are salted across
    all partitions, and the first rows of the salt buckets are reduced afterwards. That result is broadcast: there are
    only a few hot keys per partition, regardless of the data size.
    """
    hot = F.lit(False) if is_hot is None else is_hot
    key_window = Window.partitionBy("key", _salt_hot_keys(rows, hot)).orderBy(
        "doc_id", "place"
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_first = rows.withColumns(
        {
            "first_id": F.first("doc_id").over(running_window),
            "first_place": F.first("place").over(running_window),
        }
    )
    is_duplicate = (F.col("first_id") != F.col("doc_id")) | (
        F.col("first_place") != F.col("place")
    )
    shared = materialize(
        with_first.where(is_duplicate | hot).withColumn(
            "key", F.when(hot, F.col("key"))
        ),
        "shared-keys",
    )
    if is_hot is None:
        return shared

    first = F.struct("first_id", "first_place")
    first_per_hot_key = (
        shared.where("key IS NOT NULL").groupBy("key").agg(F.min(first).alias("first"))
    )
    resolved = shared.join(F.broadcast(first_per_hot_key), "key", "left").withColumn(
        "first", F.coalesce("first", first)
    )
    return resolved.select("doc_id", "place", "first.*").where(is_duplicate)


def _salt_hot_keys(rows: DataFrame, hot: Column) -> Column:
    return F.when(
        hot, F.pmod(F.hash("doc_id"), F.lit(get_shuffle_partitions(rows)))
    ).otherwise(0)


def _build_comparison_requests(links: list[tuple], rule: RepeatRule) -> list[tuple]:
    """Run the interval join for one document, pairing its candidate passages with word ranges of other documents."""
    by_source = defaultdict(lambda: defaultdict(list))
    for _, _, low, high, shift, source_id in links:
        if low < high:
            by_source[source_id][shift].append((low, high))

    trailing_words = rule.min_words - 1
    candidate_ranges = find_overlaps([link[:2] for link in links], rule.min_agreeing)
    requests = [
        (SUSPECT, low, high - low + trailing_words, None, 0)
        for low, high in candidate_ranges
    ]
    for source_id, by_shift in by_source.items():
        # Inserting or deleting a word changes the shift, so count matching hashes across all shifts.
        source_ranges = [
            interval for shift_ranges in by_shift.values() for interval in shift_ranges
        ]
        matched_ranges = (
            find_overlaps(source_ranges, rule.min_agreeing)
            if len(source_ranges) >= rule.min_agreeing
            else []
        )
        for shift, shift_ranges in by_shift.items() if matched_ranges else ():
            intersection = find_overlaps(
                matched_ranges + find_overlaps(shift_ranges), 2
            )
            requests += [
                (SOURCE, low, high - low + trailing_words, source_id, low + shift)
                for low, high in intersection
            ]
    return requests and [
        (
            OWN,
            0,
            max(start + num_words for _, start, num_words, _, _ in requests),
            None,
            0,
        ),
        *requests,
    ]


def _fetch_excerpts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each request to the word hashes it refers to, and collect the excerpts per document.

    To avoid skew, a source that many documents repeat is replicated to all partitions and its requests are salted.
    """

    def hash_words(chunk: list[str]) -> list[bytes]:
        words = split_words(chunk, is_not_blank)
        return [
            words.hashes[text_slice].astype(WORD_DTYPE).tobytes()
            for text_slice in words.per_text()
        ]

    requests = requests.withColumn("source_id", F.coalesce("source_id", "doc_id"))
    is_hot = hot_key_condition(requests, ["source_id"])
    hot = F.lit(False) if is_hot is None else is_hot
    requested_texts, _ = split_by_ids(
        texts, requests.select(F.col("source_id").alias("doc_id"))
    )
    sources = requested_texts.select(
        "doc_id", per_text(hash_words, "binary", "text")
    ).toDF("source_id", "hashes")
    salts = F.sequence(
        F.lit(0), F.when(hot, get_shuffle_partitions(requests) - 1).otherwise(0)
    )
    salted_sources = sources.withColumn("salt", F.explode(salts)).hint("merge")
    joined = requests.withColumn("salt", _salt_hot_keys(requests, hot)).join(
        salted_sources, ["source_id", "salt"]
    )

    num_bytes = F.when(F.col("kind") == SUSPECT, 0).otherwise(
        F.col("words") * WORD_DTYPE.itemsize
    )
    hashes = F.substring(
        "hashes", F.col("source_start") * WORD_DTYPE.itemsize + 1, num_bytes
    )
    joined = joined.select("doc_id", "kind", "start", "words", hashes.alias("hashes"))
    return _collect_by_key(
        joined, ["doc_id"], F.struct("kind", "start", "words", "hashes"), "excerpts"
    )


def _verify_excerpts(
    excerpts: pa.ListArray, rule: RepeatRule, passages_per_row: int
) -> list[tuple[list, list]]:
    """Return each document's confirmed spans, and its segments of candidate passages that had no exact match.

    A segment consists of its start, its word hashes, and a mask with one digit per word: 1 if a confirmed span covers it.
    """
    *fields, packed_hashes = excerpts.flatten().flatten()
    kind, start, size = (field.to_numpy() for field in fields)
    words, row_idx, bounds = flatten_binary_column(packed_hashes, WORD_DTYPE)
    doc_idx = np.arange(len(excerpts)).repeat(excerpts.value_lengths().to_numpy())
    own_start = bounds[:-1][kind == OWN][doc_idx] + start
    is_candidate = interval_mask(
        own_start[kind == SUSPECT],
        (own_start + size - rule.min_words + 1)[kind == SUSPECT],
        len(words),
    )

    source_rows = np.flatnonzero(kind == SOURCE)
    own_idx = expand_ranges(own_start[source_rows], size[source_rows])
    source_idx = expand_ranges(bounds[source_rows], size[source_rows])
    exact_starts, low, high = _compare_passages(
        words[own_idx], words[source_idx], size[source_rows], rule
    )
    is_candidate[own_idx[exact_starts]] = False
    is_covered = interval_mask(own_idx[low], own_idx[high - 1] + 1, len(words))

    def mask_to_spans(mask: np.ndarray) -> list[list[int]]:
        first, last = runs(mask, row_idx)
        first, last = first[mask[first]], last[mask[first]]
        return np.column_stack(
            [doc_idx[row_idx[first]], bounds[row_idx[first]], first, last + 1]
        ).tolist()

    results = [([], []) for _ in range(len(excerpts))]
    coverage_mask = (is_covered + np.uint8(ord("0"))).tobytes().decode()
    for doc_no, doc_offset, first, stop in mask_to_spans(is_covered):
        results[doc_no][0].append((first - doc_offset, stop - doc_offset))
    for doc_no, doc_offset, first, stop in mask_to_spans(is_candidate):
        for pos in range(first, stop, passages_per_row):
            end = min(pos + passages_per_row, stop) + rule.min_words - 1
            results[doc_no][1].append(
                (pos - doc_offset, words[pos:end].tobytes(), coverage_mask[pos:end])
            )
    return results


def _compare_passages(
    own_words: np.ndarray, source_words: np.ndarray, sizes: np.ndarray, rule: RepeatRule
) -> tuple[np.ndarray, ...]:
    """Compare the minimum-length passages of a batch of excerpts with the aligned source passages.

    Returns the starts of the exact matches, and the starts and ends of the similar passages, trimmed to their first
    and last shared shingle.
    """
    offsets = sizes.cumsum() - sizes
    pair_idx = np.arange(len(sizes), dtype=np.uint64).repeat(sizes)
    starts, shingle_starts = (
        expand_ranges(offsets, sizes - num_words + 1)
        for num_words in (rule.min_words, rule.shingle_words)
    )
    if not len(starts):
        return starts, starts, starts
    (positions, own_shingles), (_, source_shingles) = (
        shingles(words, rule.shingle_words) for words in (own_words, source_words)
    )
    own_shingles, source_shingles = (
        own_shingles + pair_idx[positions],
        source_shingles + pair_idx[positions],
    )

    is_shared = own_shingles == source_shingles
    aligned_counts = rolling_sums(is_shared, rule.length)[starts]
    mismatched = shingle_starts[~is_shared[shingle_starts]]
    is_shared[
        mismatched[
            find_known_hashes(
                own_shingles[mismatched], np.sort(source_shingles[shingle_starts])
            )[0]
        ]
    ] = True
    is_similar = aligned_counts >= rule.min_shared
    ambiguous = np.flatnonzero(
        ~is_similar & (rolling_sums(is_shared, rule.length)[starts] >= rule.min_shared)
    )
    for chunk in np.array_split(
        ambiguous, len(ambiguous) * rule.length // MAX_CHUNK_CELLS + 1
    ):
        multisets = (
            sliding_window_view(side, rule.length)[starts[chunk]]
            for side in (own_shingles, source_shingles)
        )
        is_similar[chunk] = count_shared_values(*multisets) >= rule.min_shared
    return starts[aligned_counts == rule.length], *find_bounding_spans(
        np.flatnonzero(is_shared), starts[is_similar], rule
    )


def _strip_repeated_spans(
    texts: list[str], repeats: list[list[dict] | None], rule: RepeatRule
) -> list[tuple[str, list]]:
    """Return each text without its repeats, and the removed spans, including later occurrences in the same text."""
    words = split_words(texts, is_not_blank)
    is_repeat = np.zeros(len(words.hashes), bool)
    for offset, spans in zip(words.bounds, repeats):
        for span in spans or ():
            is_repeat[
                offset + span["start"] : offset + span["end"] - rule.min_words + 1
            ] = True
    starts, first_starts = _find_minimal_passages(words, rule)
    is_repeat[starts] |= is_repeat[first_starts]

    def strip_text(text: str, text_slice: slice) -> tuple[str, list]:
        start_ranges = np.flatnonzero(
            np.diff(is_repeat[text_slice], prepend=False, append=False)
        ).reshape(-1, 2)
        spans = find_overlaps((start_ranges + [0, rule.min_words - 1]).tolist())
        boundaries = [
            0,
            *np.append(words.start[text_slice], len(text))[np.ravel(spans)],
            len(text),
        ]
        remaining = "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return (
            "" if re.fullmatch(f"[{WHITESPACE_CHARS}]*", remaining) else remaining
        ), spans

    return [
        strip_text(text, text_slice) if spans else (text, [])
        for text, text_slice, spans in zip(texts, words.per_text(), repeats)
    ]
