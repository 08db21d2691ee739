"""Vectorized tokenization of text into hashed words and word n-grams."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import regex

# Long texts are processed in blocks of about this many characters to bound the size of intermediate arrays.
BLOCK_CHARACTERS = 1 << 15

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_CODE_BITS, _PLACE_BITS = 21, 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Return ``count`` deterministic, pseudorandom odd multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO) | 1


_WINDOW_WEIGHTS = generate_odd_multipliers(256)
MAX_WINDOW = len(_WINDOW_WEIGHTS)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive ``hashes``. Returns an empty array if no window fits."""
    if width > MAX_WINDOW:
        raise ValueError(f"a window holds at most {MAX_WINDOW} words")
    if not 0 < width <= len(hashes):
        return hashes[:0]
    return np.correlate(hashes, _WINDOW_WEIGHTS[:width], "valid")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def build_char_class_table(*patterns: str) -> np.ndarray:
    """Map every code point to the 1-based index of its character class in ``patterns``, or 0 if none matches."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", all_chars):
            classes[match.start() : match.end()] = class_id
    return classes


class TokenizedText(NamedTuple):
    """The 64-bit hash and the start and end character offsets of each word in a text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenize text into runs of the character class ``in_word``, lowercasing characters in the class ``lowered``."""

    in_word: str
    lowered: str | None = None

    def __reduce__(self):
        return WordTokenizer, (self.in_word, self.lowered)

    @cached_property
    def _codes(self) -> np.ndarray:
        codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
        if self.lowered:
            uppercase = np.flatnonzero(build_char_class_table(self.lowered))
            codes[uppercase] = [
                ord(chr(code_point).lower()[0]) + 1 for code_point in uppercase
            ]
        return codes * build_char_class_table(self.in_word)

    @cached_property
    def _rest_of_word(self) -> regex.Pattern:
        return regex.compile(f"{self.in_word}*")

    def codes(self, text: str) -> np.ndarray:
        """Return a positive code for each word character and 0 for any other character."""
        return self._codes.take(code_points(text))

    def words(self, text: str, seed: int = 0) -> TokenizedText:
        """Tokenize ``text``, hashing with ``seed``. Blocks end at word boundaries, so they do not affect the result."""
        if len(text) <= BLOCK_CHARACTERS:
            return self._block_words(text, 0, seed)
        blocks, end = [], 0
        while (start := end) < len(text):
            end = self._rest_of_word.match(
                text, min(start + BLOCK_CHARACTERS, len(text))
            ).end()
            blocks.append(self._block_words(text[start:end], start, seed))
        return TokenizedText(*map(np.concatenate, zip(*blocks, strict=True)))

    def _block_words(self, block: str, offset: int, seed: int) -> TokenizedText:
        codes = self.codes(f" {block} ")
        is_word_char = codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        starts, ends = boundaries[0::2], boundaries[1::2]
        # Mix each character with its position in the word. A polynomial hash would cause systematic collisions.
        char_codes = codes[is_word_char]
        lengths = ends - starts
        word_offsets = lengths.cumsum() - lengths
        positions = np.arange(
            seed << _PLACE_BITS, (seed << _PLACE_BITS) + len(char_codes)
        ) - word_offsets.repeat(lengths)
        sums = np.add.reduceat(
            mix64((positions << _CODE_BITS | char_codes).view(np.uint64)), word_offsets
        )
        return TokenizedText(mix64(sums), starts + offset, ends + offset)


WHITESPACE = " \t\n\v\f\r"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
UPPERCASE_PATTERN = r"[\p{Lu}\p{Lt}]"

# Tokenizes natural language into runs of letters and digits in any script, ignoring case and punctuation.
PROSE_TOKENIZER = WordTokenizer(r"[\p{L}\p{M}\p{N}]", UPPERCASE_PATTERN)
