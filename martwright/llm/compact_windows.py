"""Compact windows: a compressed representation of the min-hashes of all long subsequences of a text.

In the Cartesian tree of a text's token hashes, a node's subtree spans the surrounding tokens with an equal or greater
hash. Every subsequence within that span that contains the node has the node's hash as its min-hash. Only subtrees of
at least t tokens matter for subsequences of length t or more, and a text of n tokens has about 2n / t of them (Peng,
Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation", 2023).
"""

from collections.abc import Iterable

import numpy as np

POSITION_MASK = (1 << 32) - 1


def build_compact_windows(
    hashes: np.ndarray, text_idx: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first, root and last token positions of each subtree that spans at least ``min_length`` tokens.

    ``hashes`` holds the token hashes of several texts, each with its own tree. On ties, the earliest token is the root.
    """
    ranks = (hashes >> 33 << 32).view(np.int64) | np.arange(len(hashes))

    # A subtree is large enough only if its root is the minimum of some sliding window of min_length tokens. The same
    # holds for all ancestors of such a node, so the top of the tree can be built from the window minima alone.
    minima, window_size = ranks, 1
    while window_size < min_length:
        step = min(window_size, min_length - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    minima = minima[text_idx[: len(minima)] == text_idx[min_length - 1 :]]
    nodes = minima[np.diff(minima, prepend=-1) != 0]
    root = nodes & POSITION_MASK

    # A subtree is bounded by its root's nearest ancestor on each side. Append a reversed copy of the nodes so that one
    # previous-smaller-value search finds both.
    mirrored = np.concatenate([[-1], nodes, [-1], nodes[::-1]])
    left, right = mirrored[_previous_smaller_positions(mirrored)].reshape(2, -1)[:, 1:]

    text_start, text_end = (
        np.searchsorted(text_idx, text_idx[root], side) for side in ("left", "right")
    )
    first = np.maximum((left + 1) & POSITION_MASK, text_start)
    last = np.minimum(right[::-1] & POSITION_MASK, text_end) - 1
    return first, root, last


def _previous_smaller_positions(ranks: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each non-sentinel rank. The sentinel -1 must come first."""
    prev_idx = np.arange(-1, len(ranks) - 1)
    pending = np.flatnonzero(ranks >= 0)
    while len(pending := pending[ranks[prev_idx[pending]] > ranks[pending]]):
        prev_idx[pending] = prev_idx[prev_idx[pending]]
    return prev_idx


def find_overlaps(
    intervals: Iterable[tuple[int, int]], min_count: int = 1
) -> list[tuple[int, int]]:
    """Return the maximal ranges covered by at least ``min_count`` of the half-open intervals, in order."""
    starts, ends = (
        sorted(endpoints) for endpoints in list(zip(*intervals)) or ((), ())
    )
    overlaps = []
    for start, end in zip(starts[min_count - 1 :], ends):
        if start < end:
            if overlaps and start <= overlaps[-1][1]:
                start = overlaps.pop()[0]
            overlaps.append((start, end))
    return overlaps
