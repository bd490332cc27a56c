"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Documents and items are tokenized both verbatim and as templates, and windows of both forms are joined by hash. A
template matches only if its substitutions are consistent: where the item repeats a value, the document must too.

A size-bounded Bloom filter drops most non-matching windows before the join. The join itself is exact, and broadcasts
the benchmark only if it is small. Each distinct verbatim benchmark window is one row, however many items share it.
Items with the same template and the same pattern of repeated values form a family, and produce the same result for
any document. A template window has one row per family and position.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import flat_map_texts, apply_list_udf, per_text
from martwright.llm.tables import deduplicate_by_id, exclude_ids
from martwright.llm.templates import Canonicaliser, Tokens
from martwright.llm.words import shingles
from martwright.operators.joins import lookup
from martwright.operators.skew import repartition_small_input
from martwright.session import materialize, materialize_with_count

WINDOW_SCHEMA = "hash bigint, position int, word_start int, word_end int, start int, end int, slots binary, tokens int"
LEAKS_SCHEMA = "array<struct<item_id: bigint, start: int, end: int, words: int, reparameterised: boolean>>"
# Maximum number of changed words between two matching windows of the same passage.
MAX_GAP_WORDS = 3
# A template with fewer literal (non-placeholder) words would match any table or title.
MIN_LITERAL_WORDS = 3
BLOOM_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 1 << 27

# Given tokens, yields each window size with the start indices and hashes of the selected windows.
WindowSelector = Callable[[Tokens], Iterator[tuple[int, np.ndarray, np.ndarray]]]


class _Hit(NamedTuple):
    word_start: int
    word_end: int
    start: int
    end: int
    item_id: int
    item_tokens: int
    family: int
    # Whether several distinct items share the window.
    is_shared: bool
    position: int
    shift: int
    # Eight bytes per template token, all zero for a literal word. Empty for a verbatim match.
    slots: bytes
    item_slots: bytes


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_item_words: int = 5,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per document with ``doc_id``, a ``contaminated`` flag, ``leaked_words`` and ``leaks``.

    A leak is a passage, from zero-based code point ``start`` up to ``end``, that matches ``benchmark``
    (``item_id``, ``text``) in windows of ``window`` tokens. It has at least ``min_words`` words, or covers a whole
    shorter item. Case and punctuation are ignored. ``min_consistency`` is the minimum ratio of an item's distinct
    values to the distinct substitutions the document makes for them. Every item is checked, and one match is enough.
    Ties between equally good items go to the shortest, then to the lowest id.

    Any fraction of a window may be names, numbers and units. However, a passage with fewer than ``MIN_LITERAL_WORDS``
    other words in total, such as a table of numbers, counts only where it matches verbatim.

    Texts are searched in full, and null or empty ones are clean. Items under ``min_item_words`` words, including null
    ones, are indistinguishable from ordinary prose and never match. A null item id is reported as -1. If the benchmark
    is empty, all documents are clean. Documents with a null id are dropped, the rest are deduplicated by id (see
    ``deduplicate_by_id``), other columns are ignored, and empty input gives empty output.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("bigint"), F.lit(-1)), "text"
    )
    item_windows, count = materialize_with_count(
        _build_item_windows(items, window, min_item_words), "benchmark-windows"
    )
    window_sizes = [
        size
        for [size] in item_windows.select(F.least("item_tokens", F.lit(window)))
        .distinct()
        .collect()
    ]
    candidates = materialize(
        _build_document_windows(
            repartition_small_input(texts),
            window_sizes,
            _build_bloom_filter(item_windows, count),
        ),
        "suspect-windows",
    )

    hits = lookup(candidates, item_windows, "hash").withColumn(
        "shift", F.col("position") - F.col("item_position")
    )
    leaks = apply_list_udf(
        lambda hit_rows: _merge_hits_into_leaks(
            list(map(_Hit._make, hit_rows)), min_words, min_consistency
        ),
        LEAKS_SCHEMA,
        "hits",
    )
    hits_by_document = hits.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_Hit._fields)).alias("hits")
    )
    with_leaks = texts.select("doc_id").join(
        hits_by_document.select("doc_id", leaks.alias("leaks")), "doc_id", "left"
    )
    leaks_or_empty = F.coalesce("leaks", F.array().cast(LEAKS_SCHEMA))
    return with_leaks.select(
        "doc_id",
        (F.size(leaks_or_empty) > 0).alias("contaminated"),
        F.aggregate(
            leaks_or_empty, F.lit(0), lambda total, leak: total + leak["words"]
        ).alias("leaked_words"),
        leaks_or_empty.alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the documents that ``find_leaks`` does not flag, with all their columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents, find_leaks(documents, benchmark, **options).where("contaminated")
    )


def _build_item_windows(
    items: DataFrame, window: int, min_item_words: int
) -> DataFrame:
    def select_windows(tokens: Tokens) -> Iterator[tuple]:
        item_window_sizes = np.bincount(tokens.text_no).clip(max=window)
        for size in range(min(min_item_words, window), window + 1):
            starts, hashes = shingles(tokens.shapes, size, tokens.text_no)
            matches_size = item_window_sizes[tokens.text_no[starts]] == size
            yield size, starts[matches_size], hashes[matches_size]

    annotated_items = items.toDF("id", "text").withColumn(
        "family", per_text(_hash_template_families, "bigint", "text")
    )
    annotated_items = materialize(
        annotated_items.withColumn("text_no", F.monotonically_increasing_id()),
        "benchmark-items",
    )
    windows = flat_map_texts(
        annotated_items.select("text_no", "text"),
        _make_window_row_generator(select_windows),
        f"text_no bigint, {WINDOW_SCHEMA}",
    )
    windows = windows.join(
        annotated_items.select(
            "text_no", "id", "family", F.xxhash64("text").alias("text")
        ),
        "text_no",
    )

    item_fields = [
        F.col(name).alias(f"item_{name}")
        for name in ("tokens", "id", "text", "position", "slots")
    ]
    template_key = F.when(F.length("slots") > 0, F.struct("family", "position")).alias(
        "place"
    )
    distinct_windows = windows.groupBy("hash", template_key).agg(
        F.min(F.struct(*item_fields, "family")).alias("owner"),
        (F.min("text") != F.max("text")).alias("is_shared"),
    )
    return distinct_windows.select("hash", "owner.*", "is_shared").drop("item_text")


def _hash_template_families(texts: list[str]) -> list[int]:
    """Hash each text's template together with the position where each of its values first occurs."""
    _, tokens = Canonicaliser().readings(texts)
    bounds = np.searchsorted(tokens.text_no, np.arange(len(texts) + 1))
    families = []
    for text_slice in map(slice, bounds, bounds[1:]):
        _, first_indices, inverse = np.unique(
            tokens.slots[text_slice], return_index=True, return_inverse=True
        )
        digest = hashlib.blake2b(
            tokens.shapes[text_slice].tobytes() + first_indices[inverse].tobytes(),
            digest_size=8,
        ).digest()
        families.append(int.from_bytes(digest, signed=True))
    return families


def _build_document_windows(
    texts: DataFrame, window_sizes: Sequence[int], bloom_filter: np.ndarray
) -> DataFrame:
    def select_windows(tokens: Tokens) -> Iterator[tuple]:
        for size in window_sizes:
            starts, hashes = shingles(tokens.shapes, size, tokens.text_no)
            for shift in (0, 32):
                bit = (hashes >> shift) & (64 * len(bloom_filter) - 1)
                candidate_indices = np.flatnonzero(
                    bloom_filter[(bit >> 6).view(np.int64)] >> (bit & 63) & 1
                )
                starts = starts[candidate_indices]
                hashes = hashes[candidate_indices]
            yield size, starts, hashes

    return flat_map_texts(
        texts,
        _make_window_row_generator(select_windows),
        f"doc_id bigint, {WINDOW_SCHEMA}",
    ).drop("tokens")


def _make_window_row_generator(
    select_windows: WindowSelector,
) -> Callable[[list[str]], Iterator[tuple]]:
    canonicaliser = Canonicaliser()

    def generate_rows(texts: list[str]) -> Iterator[tuple]:
        for is_template, tokens in enumerate(canonicaliser.readings(texts)):
            for size, first, hashes in select_windows(tokens):
                slots = tokens.slots[first[:, None] + np.arange(size)]
                # Skip template windows without slots, which would duplicate the verbatim windows.
                keep_mask = np.count_nonzero(slots, axis=1) >= is_template
                first, last, text_no = (
                    first[keep_mask],
                    first[keep_mask] + size - 1,
                    tokens.text_no[first[keep_mask]],
                )
                text_start, text_end = (
                    np.searchsorted(tokens.text_no, text_no, side)
                    for side in ("left", "right")
                )
                yield (
                    text_no,
                    hashes[keep_mask].view(np.int64),
                    first - text_start,
                    *(
                        tokens.word_start[first],
                        tokens.word_end[last],
                        tokens.start[first],
                        tokens.end[last],
                    ),
                    [
                        values.tobytes() if is_template else b""
                        for values in slots[keep_mask]
                    ],
                    text_end - text_start,
                )

    return generate_rows


def _build_bloom_filter(item_windows: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit cells, setting two bits per ``hash``: one for each 32-bit half."""
    num_bits = min(
        64 << (count * BLOOM_BITS_PER_WINDOW // 64).bit_length(), MAX_FILTER_BITS
    )
    bit_indices = F.array(
        *[F.shiftright("hash", shift).bitwiseAND(num_bits - 1) for shift in (0, 32)]
    )
    set_bits = item_windows.select(F.explode(bit_indices).alias("bit"))
    cells = (
        set_bits.groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[cells[0].to_numpy()] = cells[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _merge_hits_into_leaks(
    hits: list[_Hit], min_words: int, min_consistency: float
) -> list[tuple]:
    """Merge one document's consistent hits into passages, and keep those that are long enough."""
    alignments = defaultdict(list)
    for hit in hits:
        alignments[hit.family, hit.shift, bool(hit.slots)].append(hit)
    consistent_hits = (
        hit
        for aligned_hits in alignments.values()
        if _substitution_consistency(aligned_hits) >= min_consistency
        for hit in aligned_hits
    )
    valid_hits = []
    for passage in _group_hits_into_passages(consistent_hits):
        literal_positions = {
            hit.position + offset
            for hit in passage
            for offset, value in enumerate(_values(hit.slots))
            if not value
        }
        valid_hits += (
            hit
            for hit in passage
            if len(literal_positions) >= MIN_LITERAL_WORDS or not hit.slots
        )

    leaks = []
    for passage in _group_hits_into_passages(valid_hits):
        word_count = max(hit.word_end for hit in passage) - passage[0].word_start
        if word_count >= min(min_words, *(hit.item_tokens for hit in passage)):
            end = max(hit.end for hit in passage)
            leaks.append(
                (
                    _best_matching_item(passage),
                    passage[0].start,
                    end,
                    word_count,
                    _is_reparameterised(passage),
                )
            )
    return leaks


def _best_matching_item(passage: list[_Hit]) -> int:
    """Return the id of the item with the most matching windows. Shared verbatim windows only break ties."""
    family_counts = Counter(
        family
        for family, _ in {
            (hit.family, hit.start) for hit in passage if _identifies_family(hit)
        }
    )
    exclusive_counts = Counter(
        hit.item_id for hit in passage if not hit.slots and not hit.is_shared
    )
    total_counts = Counter(hit.item_id for hit in passage)

    def sort_key(hit: _Hit) -> tuple:
        return (
            -family_counts[hit.family],
            -exclusive_counts[hit.item_id],
            -total_counts[hit.item_id],
            hit.item_tokens,
            hit.item_id,
        )

    return min(passage, key=sort_key).item_id


def _identifies_family(hit: _Hit) -> bool:
    return bool(hit.slots) or not hit.is_shared


def _group_hits_into_passages(hits: Iterable[_Hit]) -> list[list[_Hit]]:
    passages, max_word_end = [], 0
    for hit in sorted(hits):
        if not passages or hit.word_start > max_word_end + MAX_GAP_WORDS:
            passages.append([])
        passages[-1].append(hit)
        max_word_end = max(max_word_end, hit.word_end)
    return passages


def _values(slots: bytes) -> Sequence[int]:
    return memoryview(slots).cast("Q")


def _substitution_consistency(aligned_hits: list[_Hit]) -> float:
    """Return the ratio of distinct item values to distinct substitutions: 1 if each value has a single replacement."""
    bindings = {
        pair
        for hit in aligned_hits
        for pair in zip(_values(hit.item_slots), _values(hit.slots))
        if any(pair)
    }
    return len(dict(bindings)) / len(bindings) if bindings else 1.0


def _is_reparameterised(passage: list[_Hit]) -> bool:
    """Check whether any window's values differ from its item's at a position with no verbatim match."""
    verbatim_starts, verbatim_ends = (
        {hit[field_index] for hit in passage if not hit.slots} for field_index in (0, 1)
    )
    changed_hits = (hit for hit in passage if hit.slots != hit.item_slots)
    return any(
        hit.word_start not in verbatim_starts and hit.word_end not in verbatim_ends
        for hit in changed_hits
    )
