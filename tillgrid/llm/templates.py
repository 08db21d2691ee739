"""Normalize text into templates, replacing numbers, names, units and pronouns with typed placeholders.

"Ann walks 3 km" and "Joe Bloggs walks 2.5 miles" have the same template, ``<name> walks <number> <unit>``.
Chinese and Japanese are written without spaces, so each of their characters counts as a word.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import regex

from tillgrid.llm.words import (
    UPPERCASE_PATTERN,
    PROSE_TOKENIZER,
    build_char_class_table,
    code_points,
    generate_odd_multipliers,
    hash_windows,
)

LITERAL, PRONOUN, NUMBER, NAME, UNIT = range(5)
_PLACEHOLDER_HASHES = generate_odd_multipliers(5)
_DIGIT, _CAPITAL, _SMALL_LETTER = 1, 2, 3
_CJK_PATTERN = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}]")
_FIRST_CJK_CODE_POINT = 0x2E80

# English number words, and the pronouns that may change when a name is substituted.
NUMBER_WORDS = """zero/0 one/1 two/2 three/3 four/4 five/5 six/6 seven/7 eight/8 nine/9 ten/10 eleven/11 twelve/12
thirteen/13 fourteen/14 fifteen/15 sixteen/16 seventeen/17 eighteen/18 nineteen/19 twenty/20 thirty/30 forty/40 fifty/50
sixty/60 seventy/70 eighty/80 ninety/90 hundred thousand million billion dozen half twice"""
PRONOUNS = "he she they him her them his hers their theirs himself herself themselves"
# Units of length, mass, volume, time, currency and proportion, with alternative spellings separated by slashes.
UNITS = """mm/millimeter/millimeters cm/centimeter/centimeters m/meter/meters/metre/metres
km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet yard/yards mile/miles mph kph
mg/milligram/milligrams g/gram/grams kg/kilogram/kilograms oz/ounce/ounces lb/lbs/pound/pounds ton/tons/tonne/tonnes
ml/milliliter/milliliters liter/liters/litre/litres cup/cups pint/pints gallon/gallons
second/seconds minute/minutes hour/hours day/days week/weeks month/months year/years
cent/cents usd/dollar/dollars eur/euro/euros yen rupee/rupees percent degree/degrees"""
# Common English words that are capitalized at the start of a sentence and must not be treated as names.
SENTENCE_OPENERS = """a after all an and as at before but by calculate compute during each every find for from given how
i if in is it let of on so suppose that the then there these this to we what when where which while who why with you"""


class TokenizedText(NamedTuple):
    """A token sequence with each token's kind, underlying value and starting word index."""

    tokens: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    # Has one more element than the other arrays: the last is the total word count.
    first_words: np.ndarray

    def windows(self, width: int) -> np.ndarray:
        return hash_windows(self.tokens, width).view(np.int64)

    def slots(self, position: int, width: int) -> np.ndarray:
        """Return the positions of a window's numbers, names and units, which a variant should replace consistently."""
        return position + np.flatnonzero(
            self.kinds[position : position + width] >= NUMBER
        )


def get_line_spans(text: str) -> set[tuple[int, int]]:
    """Return the first word index and the word count of each line in ``text``."""
    text, codepoints = _pad_cjk_characters(text)
    line_indices = np.flatnonzero(codepoints == ord("\n")).searchsorted(
        PROSE_TOKENIZER.words(text).starts
    )
    _, first_words, word_counts = np.unique(
        line_indices, return_index=True, return_counts=True
    )
    return set(zip(first_words.tolist(), word_counts.tolist(), strict=True))


def _pad_cjk_characters(text: str) -> tuple[str, np.ndarray]:
    codepoints = code_points(text)
    if codepoints.max(initial=0) < _FIRST_CJK_CODE_POINT:
        return text, codepoints
    text = _CJK_PATTERN.sub(r" \g<0> ", text)
    return text, code_points(text)


class Canonicaliser:
    """Tokenizes a text in two ways: as lowercased literal words, for case-insensitive matching, and as a template."""

    def __init__(self):
        words_by_kind = {
            NUMBER: NUMBER_WORDS,
            PRONOUN: PRONOUNS,
            UNIT: UNITS,
            LITERAL: SENTENCE_OPENERS,
        }
        spellings = [
            (kind, PROSE_TOKENIZER.words(entry).hashes)
            for kind, entries in words_by_kind.items()
            for entry in entries.split()
        ]
        vocabulary = sorted(
            (word_hash, kind, hashes[0])
            for kind, hashes in spellings
            for word_hash in hashes
        )
        self._listed, self._listed_kinds, self._listed_values = np.array(
            vocabulary, np.uint64
        ).T.copy()

    @cached_property
    def _classes(self) -> np.ndarray:
        return build_char_class_table(r"\p{N}", UPPERCASE_PATTERN, r"\p{Ll}")

    def __call__(self, text: str) -> tuple[TokenizedText, TokenizedText]:
        text, codepoints = _pad_cjk_characters(text)
        hashes, starts, ends = PROSE_TOKENIZER.words(text)
        first_class = self._classes.take(codepoints.take(starts))
        last_class = self._classes.take(codepoints.take(ends - 1))
        kinds = NUMBER * (first_class == _DIGIT) + NAME * (
            (first_class == _CAPITAL) & (last_class == _SMALL_LETTER)
        )
        vocab_indices = self._listed[:-1].searchsorted(hashes)
        matches = np.flatnonzero(self._listed.take(vocab_indices) == hashes)
        values = hashes.copy()
        kinds[matches], values[matches] = (
            self._listed_kinds[vocab_indices[matches]],
            self._listed_values[vocab_indices[matches]],
        )

        # Merge adjacent words of the same kind into one placeholder, as in "1,250.5", "twenty five" or "Mary Jane".
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = (
            (kinds[1:] == LITERAL)
            | (kinds[1:] != kinds[:-1])
            | (starts[1:] - ends[:-1] > 1)
        )
        first_words = np.flatnonzero(is_boundary)
        kinds = kinds.take(first_words[:-1])
        values = np.add.reduceat(values, first_words[:-1])
        template = TokenizedText(
            np.where(kinds == LITERAL, values, _PLACEHOLDER_HASHES.take(kinds)),
            kinds,
            values,
            first_words,
        )
        return (
            TokenizedText(
                hashes,
                np.full(len(hashes), LITERAL),
                hashes,
                np.arange(len(hashes) + 1),
            ),
            template,
        )
