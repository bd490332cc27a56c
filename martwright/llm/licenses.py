"""Detect licence notices and texts anywhere in a document using the Dice coefficient over word bigrams.

Text is normalised to words, ignoring case, punctuation, layout and British spellings. A passage of a bigrams and a
template of b bigrams can reach a coefficient of t only if a lies between b t / (2 - t) and b (2 - t) / t. These size
bounds prune templates before comparison and limit the length of each comparison. The scan requires no shuffle.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from martwright.llm.batches import per_text
from martwright.llm.license_texts import LicenseTemplate, build_standard_templates
from martwright.llm.tables import expand_struct_fields
from martwright.llm.words import Words, find_known_hashes, shingles, split_words

# Capped because the templates are serialized with every task.
MAX_TEMPLATE_CHARS = 8 << 20
# Maps British spellings found in licences to their American equivalents.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
}
LICENSE_FIELDS = "license string, category string, dice double"
RESULT_SCHEMA = f"{LICENSE_FIELDS}, matches array<struct<{LICENSE_FIELDS}, start int, end int, uncertain boolean>>"
FLOAT_TOLERANCE = 1e-9


class _Pattern(NamedTuple):
    size: int
    bigrams: dict[int, int]
    name: dict[int, int]  # offset of each bigram within the licence name
    template: LicenseTemplate


class _Match(NamedTuple):
    shared: int
    dice: float
    first: int
    last: int
    template: LicenseTemplate
    uncertain: bool
    name_start: int | None


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Scan each ``text`` in full and add its ``matches``, plus the best one's ``license``, ``category`` and ``dice``.

    A match is a passage, from zero-based code point ``start`` up to ``end``, whose bigram multiset has a Dice
    coefficient of at least ``min_dice`` with a template's. Its score is the coefficient times the number of shared
    bigrams. Of overlapping matches the highest-scoring is kept; ties go to the earlier passage, then by licence name.

    Notices differ mainly in the licence name. A match missing any bigram of its template's name is ``uncertain``.
    Uncertain matches rank below all certain ones and are ordered by name similarity, so ``license`` is a best guess
    if all matches are uncertain. A passage with no bigram of the name at all, such as "this work is licensed under
    the", identifies no licence and does not match.

    Texts without a licence, including null or empty ones, get no matches and nulls in the other three columns. All
    rows, including duplicates, and other columns are preserved; existing columns with the output names are overwritten.
    """
    templates = build_standard_templates() if templates is None else templates
    if (
        sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
        or not 0 < min_dice <= 1
    ):
        raise ValueError(
            f"Templates may hold {MAX_TEMPLATE_CHARS} characters, and min_dice must be in (0, 1]"
        )
    return expand_struct_fields(
        documents,
        per_text(_LicenseScanner(templates, min_dice).scan, RESULT_SCHEMA, "text"),
    )


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        self.min_dice = min_dice - FLOAT_TOLERANCE
        self.size_ratio = (2 - min_dice) / min_dice + FLOAT_TOLERANCE
        patterns = []
        for template in templates:
            text_bigrams, name_bigrams = (
                shingles(_tokenize_and_normalise([part]).hashes, 2)[1].tolist()
                for part in template[2:]
            )
            name_offsets = {
                bigram: offset for offset, bigram in enumerate(name_bigrams)
            }
            patterns.append(
                _Pattern(
                    len(text_bigrams),
                    dict(Counter(text_bigrams)),
                    name_offsets,
                    template,
                )
            )
        self.patterns = patterns
        self.holders = defaultdict(list)
        for pattern_index, pattern in enumerate(patterns):
            for bigram, count in pattern.bigrams.items():
                self.holders[bigram].append((pattern_index, count))
        self.known = np.array(sorted(self.holders), np.uint64)

    def scan(self, texts: list[str]) -> list[tuple]:
        words = _tokenize_and_normalise(texts)
        starts, bigrams = shingles(words.hashes, 2, words.text_no)
        in_templates, _ = find_known_hashes(bigrams, self.known)
        positions = starts[in_templates]
        bigrams = bigrams[in_templates].tolist()
        bounds = np.searchsorted(positions, words.bounds).tolist()
        positions = positions.tolist()

        results = []
        for text, text_slice in zip(texts, map(slice, bounds, bounds[1:])):
            matches = []
            for match in self._strongest_matches(
                positions[text_slice], bigrams[text_slice], text, words.start
            ):
                start = int(words.start[match.first])
                end = int(words.end[match.last + 1])
                matches.append(
                    (*match.template[:2], match.dice, start, end, match.uncertain)
                )
            best_match = matches[0][:3] if matches else (None, None, None)
            results.append((*best_match, sorted(matches, key=lambda match: match[3])))
        return results

    def _strongest_matches(
        self,
        positions: list[int],
        bigrams: list[int],
        text: str,
        word_starts: np.ndarray,
    ) -> list[_Match]:
        """Return one text's non-overlapping matches, best first, given its bigrams that occur in any template."""
        max_shared_counts = defaultdict(int)
        candidates = []
        for bigram, count in Counter(bigrams).items():
            for pattern_index, pattern_count in self.holders[bigram]:
                max_shared_counts[pattern_index] += min(count, pattern_count)
        for pattern_index, shared_count in max_shared_counts.items():
            pattern = self.patterns[pattern_index]
            if shared_count * self.size_ratio >= pattern.size:
                candidates += self._matches(
                    [
                        hit
                        for hit in zip(positions, bigrams)
                        if hit[1] in pattern.bigrams
                    ],
                    pattern,
                )

        def sort_key(match: _Match) -> tuple:
            similarity = (
                _name_similarity(
                    match.template.name, text, word_starts[match.name_start]
                )
                if match.uncertain
                else 1
            )
            return (
                match.uncertain,
                -similarity,
                -match.shared * match.dice,
                match.first,
                match.template,
            )

        selected, covered_positions = [], set()
        for match in sorted(candidates, key=sort_key):
            if covered_positions.isdisjoint(
                passage := range(match.first, match.last + 1)
            ):
                selected.append(match)
                covered_positions.update(passage)
        return selected

    def _matches(
        self, hits: list[tuple[int, int]], pattern: _Pattern
    ) -> Iterator[_Match]:
        """Yield the best certain and uncertain match from the start of each run of consecutive hits."""
        max_length = int(pattern.size * self.size_ratio)
        for hit_index, (first, _) in enumerate(hits):
            if hit_index and hits[hit_index - 1][0] == first - 1:
                continue
            bigram_counts = {}
            shared_count = 0
            best_matches = {}
            name_start = None
            for last, bigram in hits[hit_index : hit_index + max_length]:
                if last - first >= max_length:
                    break
                bigram_counts[bigram] = bigram_counts.get(bigram, 0) + 1
                shared_count += bigram_counts[bigram] <= pattern.bigrams[bigram]
                dice = 2 * shared_count / (last - first + 1 + pattern.size)
                if name_start is None and bigram in pattern.name:
                    name_start = max(last - pattern.name[bigram], first)
                if dice > self.min_dice and (
                    name_start is not None or not pattern.name
                ):
                    uncertain = not pattern.name.keys() <= bigram_counts.keys()
                    if (
                        uncertain not in best_matches
                        or dice > best_matches[uncertain].dice
                    ):
                        best_matches[uncertain] = _Match(
                            shared_count,
                            dice,
                            first,
                            last,
                            pattern.template,
                            uncertain,
                            name_start,
                        )
            yield from best_matches.values()


def _name_similarity(name: str, text: str, start: int) -> float:
    """Score the letters and digits from ``start`` onward against ``name``. "Version 3", "v3" and "3" are equivalent."""
    parts = (name, text[start : start + 4 * len(name)])
    expected, actual = (
        re.sub(r"v(ersion)?\W*(?=\d)|[\W_]", "", part.lower()) for part in parts
    )
    return SequenceMatcher(
        None, expected, actual[: len(expected)], autojunk=False
    ).ratio()


def _tokenize_and_normalise(texts: Sequence[str]) -> Words:
    words = split_words(texts)
    for british, american in zip(
        split_words(list(SPELLING_VARIANTS)).hashes,
        split_words(list(SPELLING_VARIANTS.values())).hashes,
    ):
        words.hashes[words.hashes == british] = american
    return words
