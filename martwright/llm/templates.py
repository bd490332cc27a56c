"""Normalize texts to templates: numbers, names and units become typed placeholders, with their values stored as slots."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from martwright.llm.words import find_known_hashes, hash_slices, split_words

LITERAL, NUMBER, NAME, UNIT, PRONOUN = range(5)

# Spelled-out English numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"""
# Units of length, mass, volume, time, currency, etc. REGULAR_UNITS also match with a plural "s".
REGULAR_UNITS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre
milligram gram kilogram ton tonne ounce pound lb milliliter liter millilitre litre cup pint quart gallon
second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie"""
OTHER_UNITS = (
    "mm cm m km inch inches foot feet ft mg g kg oz ml l mph kph percent yen usd eur"
)
# Pronouns that may change when a name is substituted.
PRONOUNS = "he him his himself she her hers herself"
# Words that are capitalized only because they start a sentence. Any other capitalized word is treated as a name.
SENTENCE_STARTERS = """a after all an and are as at because before but by calculate can compute determine did do does during each
every explain find for from given how i if in is it let now of on or over since so solve suppose that the their then
there these they this those to was we were what when where which while who why will with write you"""


class Tokens(NamedTuple):
    """One tokenization of a chunk of texts."""

    shapes: np.ndarray  # hash of a literal word, or the placeholder type
    slots: np.ndarray  # hash of the words a placeholder replaces, or 0 for a literal
    text_no: np.ndarray
    word_start: np.ndarray  # word offset from the start of the text
    word_end: np.ndarray
    start: np.ndarray  # offset in code points
    end: np.ndarray


class Canonicaliser:
    def __init__(self):
        units = [
            REGULAR_UNITS,
            *(f"{unit}s" for unit in REGULAR_UNITS.split()),
            OTHER_UNITS,
        ]
        words_by_kind = {
            NUMBER: NUMBER_WORDS,
            UNIT: " ".join(units),
            PRONOUN: PRONOUNS,
            LITERAL: SENTENCE_STARTERS,
        }
        lexicon = split_words(list(words_by_kind.values()))
        order = np.argsort(lexicon.hashes)
        self._listed = lexicon.hashes[order]
        self._kinds = np.array(list(words_by_kind))[lexicon.text_no[order]]

    def readings(self, texts: Sequence[str]) -> Iterator[Tokens]:
        """Yield two tokenizations of the texts: first literal words (case-insensitive), then templates.

        Adjacent words of the same type are merged into one placeholder, as in ``1,250.50`` or ``Mary Ann``.
        """
        words = split_words(texts)
        word_no = np.arange(len(words.hashes)) - words.bounds[words.text_no]
        yield Tokens(
            words.hashes,
            np.zeros_like(words.hashes),
            words.text_no,
            word_no,
            word_no + 1,
            *words[2:4],
        )

        kinds = np.select(
            [np.strings.isnumeric(words.initial), np.strings.isupper(words.initial)],
            [NUMBER, NAME],
        )
        match_idx, lexicon_idx = find_known_hashes(words.hashes, self._listed)
        kinds[match_idx] = self._kinds[lexicon_idx]
        first = np.flatnonzero(
            (kinds == LITERAL) | (kinds != np.roll(kinds, 1)) | (word_no == 0)
        )
        last = np.append(first, len(kinds))[1:] - 1
        is_slot = kinds[first] != LITERAL
        yield Tokens(
            np.where(is_slot, kinds[first].astype(np.uint64), words.hashes[first]),
            hash_slices(words.hashes, first, last + 1) * is_slot,
            words.text_no[first],
            word_no[first],
            word_no[last] + 1,
            words.start[first],
            words.end[last],
        )
