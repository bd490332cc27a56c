"""Vectorized tokenization and word hashing for a batch of texts within a task, without a Python object per word."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Matches any whitespace-delimited token. The pattern behaves the same in Python and Java.
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# Large enough for a typical chunk of texts.
_POWER_CACHE_SIZE = 1 << 19


class Words(NamedTuple):
    """The words of a batch of texts, in order. Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    hashes: np.ndarray  # case-insensitive hash of the word
    text_no: np.ndarray
    start: np.ndarray  # offset within its text, in code points
    end: np.ndarray
    initial: np.ndarray  # first character, in its original case
    bounds: np.ndarray

    def per_text(self) -> Iterator[slice]:
        return map(slice, self.bounds[:-1].tolist(), self.bounds[1:].tolist())


def is_letter_or_digit(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def is_not_blank(character: str) -> bool:
    return bool(re.match(WORD_PATTERN, character))


def split_words(
    texts: Sequence[str], is_word_char: Callable[[str], bool] = is_letter_or_digit
) -> Words:
    """Tokenize texts into maximal runs of characters that satisfy ``is_word_char``, which must be false for a space."""
    characters = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<U1")
    code_points = characters.view("<u4").astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    casefold_table = np.zeros(alphabet[-1] + 1, np.uint64)
    casefold_table[alphabet] = [
        ord(char.casefold()[0]) + 1 if is_word_char(char) else 0
        for char in map(chr, alphabet)
    ]
    values = casefold_table[code_points]

    start, end = (np.flatnonzero(np.diff(values != 0)) + 1).reshape(-1, 2).T
    text_start = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(start, text_start)
    text_no = np.repeat(np.arange(len(texts)), np.diff(bounds))
    offset = text_start[text_no]
    return Words(
        hash_slices(values, start, end),
        text_no,
        start - offset,
        end - offset,
        characters[start],
        bounds,
    )


def hash_slices(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a 64-bit rolling hash of each ``values[start:end]``, in time independent of the slice lengths."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, len(values)), out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[end] - prefix_sums[start])
        * _powers(_HASH_BASE_INVERSE, len(values))[start]
    )


def shingles(
    hashes: np.ndarray, size: int, text_no: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each shingle of ``size`` consecutive values within a single text."""
    start = np.arange(max(len(hashes) - size + 1, 0))
    if text_no is not None:
        start = start[text_no[start] == text_no[start + size - 1]]
    return start, hash_slices(hashes, start, start + size)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 output function. Each seed gives a different pseudorandom permutation of uint64."""
    values = values + np.uint64((seed + 1) * _HASH_BASE % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def find_known_hashes(
    values: np.ndarray, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the ``values`` that occur in the sorted ``known_hashes`` and return their indices in both arrays."""
    # Prefiltering on the low bits rules out most values at a fraction of the cost of a binary search.
    mask = (1 << min(len(known_hashes).bit_length() + 6, 24)) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[known_hashes.view(np.int64) & mask] = True
    candidate_idx = np.flatnonzero(prefilter[values.view(np.int64) & mask])
    known_idx = np.minimum(
        np.searchsorted(known_hashes, values[candidate_idx]), len(known_hashes) - 1
    )
    is_match = known_hashes[known_idx] == values[candidate_idx]
    return candidate_idx[is_match], known_idx[is_match]


def duplicates(values: np.ndarray) -> np.ndarray:
    """Return the duplicated values in sorted order, once for each occurrence after the first."""
    sorted_values = np.sort(values)
    return sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]


def _powers(base: int, count: int) -> np.ndarray:
    return (
        _cached_powers(base)[:count]
        if count <= _POWER_CACHE_SIZE
        else np.cumprod(np.full(count, base, np.uint64))
    )


@cache
def _cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_POWER_CACHE_SIZE, base, np.uint64))
