"""Brute-force reference implementations of the LLM data operators."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping

import numpy as np
import xxhash


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def plain_simhash(text: str | None) -> int:
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_fingerprints(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_component_ids(fingerprints, edges)


def find_exact_duplicate_positions(
    documents: Mapping[int, str | None],
    min_words: int = 50,
    normalize: Callable[[list[str]], tuple] = tuple,
) -> dict[int, set[int]]:
    """Return each document's word positions covered by a ``min_words``-gram that occurs in an earlier document."""
    first_seen, duplicate_positions = {}, {}
    for doc_id in sorted(documents):
        words, duplicate_positions[doc_id] = (
            split_on_whitespace(documents[doc_id]),
            set(),
        )
        for pos in range(len(words) - min_words + 1):
            if (
                first_seen.setdefault(
                    hash(normalize(words[pos : pos + min_words])), doc_id
                )
                != doc_id
            ):
                duplicate_positions[doc_id].update(range(pos, pos + min_words))
    return duplicate_positions


def find_near_duplicate_positions(
    documents: Mapping[int, str], min_words: int = 50, min_similarity: float = 0.8
) -> dict[int, set[int]]:
    """Return each document's word positions to remove, comparing every passage with all those in earlier documents."""
    seen_passages, duplicate_positions = {}, {}
    for doc_id in sorted(documents):
        words, matched_positions = split_on_whitespace(documents[doc_id]), set()
        shingles = [" ".join(words[pos : pos + 5]) for pos in range(len(words) - 4)]
        passages = [
            tuple(shingles[pos : pos + min_words - 4])
            for pos in range(len(words) - min_words + 1)
        ]
        multisets = [
            {
                f"{shingle} {n}"
                for shingle, count in Counter(p).items()
                for n in range(count)
            }
            for p in passages
        ]
        for start, (passage, multiset) in enumerate(zip(passages, multisets)):
            for seen_passage, seen_multiset in seen_passages.items():
                overlap = len(multiset & seen_multiset)
                if overlap / (2 * len(multiset) - overlap) >= min_similarity:
                    shared_positions = [
                        pos
                        for pos, shingle in enumerate(passage, start)
                        if shingle in seen_passage
                    ]
                    matched_positions.update(
                        range(shared_positions[0], shared_positions[-1] + 5)
                    )
        seen_passages.update(zip(passages, multisets))
        spans = (range(start, start + min_words) for start in matched_positions)
        duplicate_positions[doc_id] = {
            pos for span in spans if matched_positions.issuperset(span) for pos in span
        }
    return duplicate_positions
