"""Shingling, MinHash signatures and locality-sensitive hashing (LSH) bands for finding similar texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, islice

import numpy as np
import xxhash

from tillgrid.llm.words import (
    NON_WHITESPACE_PATTERN,
    WordTokenizer,
    mix64,
    generate_odd_multipliers,
    hash_windows,
)

_WORD_ALPHABET = WordTokenizer(NON_WHITESPACE_PATTERN, "[A-Z]")
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``shingle_words`` words, with a Jaccard similarity threshold of ``percent``.

    Each band has ``band_rows`` rows. The number of bands is chosen so that a pair exactly at the threshold shares no
    band with probability at most ``miss_rate``. The same false negative bound applies to signature comparison.
    ``seed`` seeds the word hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent < 100
            or not 0 < self.miss_rate < 1
            or min(self.shingle_words, self.band_rows) < 1
        ):
            raise ValueError(
                "percent must lie between 0 and 100, miss_rate between 0 and 1, and the sizes above 0"
            )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching signature values to qualify for an exact comparison (a binomial quantile)."""
        n = self.bands * self.band_rows
        log_p = math.log(self.percent / 100)
        log_q = math.log1p(-self.percent / 100)
        log_pmf = (
            math.log(math.comb(n, k)) + k * log_p + (n - k) * log_q for k in range(n)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(map(math.exp, log_pmf)))

    def is_similar(self, intersection_size, left_size, right_size):
        """Return whether the exact Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def are_similar_in_words(self, left_text: str, right_text: str) -> bool:
        """Apply ``is_similar`` to the raw (unhashed) shingles of two texts. Both texts must contain words."""
        left = self._written_shingles(left_text)
        right = self._written_shingles(right_text)
        return self.is_similar(len(left & right), len(left), len(right))

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. Short texts give one shingle, or none without words."""
        word_hashes = _WORD_ALPHABET.words(text, self.seed).hashes
        hashes = np.sort(
            hash_windows(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum under each universal hash function ``(a * x + b) mod 2 ** 32``, where ``a`` is odd."""
        multipliers, offsets, _ = self._constants
        keys = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            hashed = keys[start : start + _SHINGLES_PER_BATCH, None] * multipliers
            hashed += offsets
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, signature: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Keys are salted, so equal values in different bands do not collide."""
        _, _, salts = self._constants
        return mix64(signature ^ salts).reshape(self.bands, self.band_rows).sum(axis=1)

    def sketch(self, text: str) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle set's size, 128-bit digest and bucket keys, or ``(0, None, None)`` if it is empty."""
        if not len(shingles := self.shingles(text)):
            return 0, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            self.buckets(self.signature(shingles)).view(np.int64),
        )

    def evidence(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the shingle count, shingle hashes and signature needed to verify a candidate pair."""
        shingles = self.shingles(text)
        return (
            len(shingles),
            shingles.view(np.int64),
            self.signature(shingles).view(np.int32),
        )

    def _written_shingles(self, text: str) -> set[bytes]:
        # bytes.lower() and bytes.split() are ASCII-only, which matches the word tokenizer.
        words = text.encode().lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted, strict=False)))

    @cached_property
    def _constants(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        constants = generate_odd_multipliers(self.bands * self.band_rows)
        return (
            constants.astype(np.uint32),
            (constants >> 32).astype(np.uint32),
            constants,
        )
