"""Lempel-Ziv fingerprints for estimating text similarity from the overlap of compression dictionaries.

A text is parsed into the phrases of its LZ78 dictionary, and the fingerprint holds the smallest hashes of that set
(Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance", 2017).
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import per_text
from martwright.llm.tables import expand_struct_fields

SIGNATURE_SIZE = 128
HASH_PATTERN = "[0-9a-f]{8}"


def add_fingerprints(
    df: DataFrame,
    text_columns: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add fingerprint columns, each computed over the full text.

    ``text_columns`` maps each output column to its input column, by default ``fingerprint`` to ``text``.

    A fingerprint is the ``size`` smallest 32-bit phrase hashes, in ascending order and hex-encoded. Identical texts
    have identical fingerprints, and a null or empty text has an empty one. All rows, including duplicates, and other
    columns are preserved; existing columns with the output names are overwritten. No shuffle is required.
    """
    text_columns = text_columns or {"fingerprint": "text"}

    def fingerprint_batch(*columns: list[str]) -> list[tuple]:
        fingerprint_by_text = dict(_compute_fingerprints(set().union(*columns), size))
        return [
            tuple(fingerprint_by_text[text] for text in row) for row in zip(*columns)
        ]

    return expand_struct_fields(
        df,
        per_text(
            fingerprint_batch,
            ", ".join(f"`{name}` string" for name in text_columns),
            *text_columns.values(),
        ),
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints.

    The smallest hashes of the union are a uniform sample of it, and the result is the fraction present in both sets.
    It is exact up to ``size`` phrases. Two empty texts have similarity 1, and a null fingerprint gives null.
    """
    left_hashes, right_hashes = (
        F.regexp_extract_all(fingerprint, F.lit(HASH_PATTERN), 0)
        for fingerprint in (left, right)
    )

    def compute_similarity(pair: Column) -> Column:
        sample = F.slice(
            F.sort_array(F.array_union(pair["one"], pair["other"])), 1, size
        )
        intersection = F.array_intersect(
            sample, F.array_intersect(pair["one"], pair["other"])
        )
        sample_size = F.least(
            F.size(pair["one"]) + F.size(pair["other"]) - F.size(intersection),
            F.lit(size),
        )
        return F.when(pair["one"] == pair["other"], 1.0).otherwise(
            F.try_divide(F.size(intersection), sample_size)
        )

    # Bind the arrays to a lambda argument so each fingerprint is split only once, however often it is referenced.
    return F.transform(
        F.array(F.struct(left_hashes.alias("one"), right_hashes.alias("other"))),
        compute_similarity,
    )[0]


def parse_phrases(
    text: str, initial_phrases: Iterable[str] = ()
) -> tuple[set[str], str]:
    """Return the LZ78 phrases, each the shortest continuation not yet seen, and the unfinished remainder of the text."""
    phrases, phrase = set(initial_phrases), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases, phrase


def _compute_fingerprints(texts: set[str], size: int) -> Iterator[tuple[str, str]]:
    """Yield each text with its fingerprint. The common prefix of two versions of a text is parsed only once."""
    pending = sorted(texts)
    while pending:
        versions, prefix = [pending.pop()], ""
        if pending and 2 * len(
            shared_prefix := _common_prefix(versions[0], pending[-1])
        ) > len(versions[0]):
            versions = [*versions, pending.pop()]
            prefix = shared_prefix
        prefix_phrases, remainder = parse_phrases(prefix)
        prefix_hashes = _hash_phrases(prefix_phrases)
        for text in versions:
            new_phrases = (
                parse_phrases(remainder + text[len(prefix) :], prefix_phrases)[0]
                - prefix_phrases
            )
            hashes = np.sort(
                np.concatenate([[-1], prefix_hashes, _hash_phrases(new_phrases)])
            )
            yield text, hashes[1:][hashes[1:] > hashes[:-1]][:size].astype(
                ">u4"
            ).tobytes().hex()


def _common_prefix(left: str, right: str) -> str:
    return left[
        : bisect_left(
            range(len(left)),
            True,
            key=lambda index: not right.startswith(left[: index + 1]),
        )
    ]


def _hash_phrases(phrases: set[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.int64, len(phrases))
