"""Detect license texts and notices by aligning templates with candidate passages.

Most documents lack the words required by any template and are ruled out in a single pass. In the rest, a template's
rarest words act as seeds that locate contiguous matches. For matches with gaps of any length, chaining the template's
phrases (word n-grams) gives the boundaries. Patience alignment then measures coverage. No shuffle is needed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillgrid.llm.alignment import Pair, longest_increasing_subsequence, patience_align
from tillgrid.llm.frames import annotate, sanitize_text
from tillgrid.llm.license_texts import TEMPLATES, LicenseTemplate
from tillgrid.llm.words import PROSE_TOKENIZER, hash_windows

# Templates of up to this many words are treated as notices and must match contiguously.
NOTICE_WORDS = 24
# Consecutive words needed to detect the first or last fragment of a match across a long gap.
PHRASE_WORDS = 3
# Maximum score penalty for a single gap, expressed as a number of missing words.
INTERRUPTION_WORDS = 3

_RESULT_SCHEMA = """license string, terms string, coverage double,
    matches array<struct<license string, terms string, coverage double, start long, end long>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    text_column: str = "text",
) -> DataFrame:
    """Add ``matches``: all passages that align with at least ``min_coverage`` of a template's words, in text order.

    Matching ignores case and punctuation, and each match has a half-open character span. A match must contain all of
    the template's keywords with no words inserted among them, since an insertion such as "Non-Commercial" can reverse
    the terms. When matches share words, the highest-scoring one is kept (aligned words minus missing and inserted
    ones), with ties going to the earlier template. The document's ``license``, ``terms`` and ``coverage`` come from
    its best match.

    Text without a match, including null or empty text, gets null ``license`` and ``terms`` and a ``coverage`` of 0.
    Rows are scanned independently and without truncation, so duplicates are preserved and empty input returns an empty
    DataFrame. Existing columns pass through, except those with the same name as an output column, which are replaced.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    return annotate(
        docs,
        sanitize_text(text_column),
        LicenseScanner(templates, min_coverage),
        _RESULT_SCHEMA,
    )


class _Match(NamedTuple):
    merit: int
    aligned: list[int]
    coverage: float
    template: LicenseTemplate


class _HashedTemplate:
    """A license template tokenized into word hashes for matching."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        words = PROSE_TOKENIZER.words(template.text)
        if not len(words.hashes):
            raise ValueError(f"a template of {template.license} has no words")
        self.template = template
        self.words = words.hashes.tolist()
        self.counts = Counter(self.words)
        self.needed = math.ceil(round(min_coverage * len(self.words), 9))
        self.key_words = set(PROSE_TOKENIZER.words(template.key_words).hashes.tolist())
        # Padding, in words, on each side of a candidate passage.
        self.slack = max(3, len(self.words) // 4)
        # Use one more seed than a match may omit, so every match contains at least one. Prefer rare, long words.
        by_rarity = np.lexsort(
            (words.starts - words.ends, [self.counts[word] for word in self.words])
        )
        self.seeds = by_rarity[: len(self.words) - self.needed + 1].tolist()
        phrases = (
            hash_windows(words.hashes, PHRASE_WORDS).tolist()
            if len(self.words) > NOTICE_WORDS
            else []
        )
        phrase_counts = Counter(phrases)
        self.phrases = {
            phrase: pos
            for pos, phrase in enumerate(phrases)
            if phrase_counts[phrase] == 1
        }

    def matches(self, hashes: np.ndarray) -> Iterator[_Match]:
        contiguous_candidates = (
            (start, start) for start in self._likely_starts(hashes)
        )
        for first_start, last_start in chain(
            contiguous_candidates, self._interrupted_copies(hashes)
        ):
            passage_start = max(0, first_start - self.slack)
            passage = hashes[
                passage_start : last_start + len(self.words) + self.slack
            ].tolist()
            if (Counter(passage) & self.counts).total() < self.needed:
                continue
            pairs = patience_align(passage, self.words)
            if len(pairs) >= self.needed and self._keeps_key_words(pairs):
                aligned, n_missing = [passage_start + pos for pos, _ in pairs], len(
                    self.words
                ) - len(pairs)
                gap_penalty = sum(
                    min(next_pos - pos - 1, INTERRUPTION_WORDS)
                    for pos, next_pos in pairwise(aligned)
                )
                yield _Match(
                    len(pairs) - n_missing - gap_penalty,
                    aligned,
                    len(pairs) / len(self.words),
                    self.template,
                )

    def _keeps_key_words(self, pairs: list[Pair]) -> bool:
        keyword_indices = [
            index
            for index, (_, pos) in enumerate(pairs)
            if self.words[pos] in self.key_words
        ]
        offsets = [text_pos - template_pos for text_pos, template_pos in pairs]
        has_no_insertions = all(
            offsets[a + 1] <= offsets[a] and offsets[b] <= offsets[b - 1]
            for a, b in pairwise(keyword_indices)
        )
        return has_no_insertions and self.key_words == {
            self.words[pairs[index][1]] for index in keyword_indices
        }

    def _likely_starts(self, hashes: np.ndarray) -> Iterator[int]:
        """Yield the template start positions implied by seed hits, keeping the most-voted of any nearby starts."""
        votes = Counter(
            pos - seed
            for seed in self.seeds
            for pos in np.flatnonzero(hashes == self.words[seed]).tolist()
        )
        seen_buckets = set()
        for start, _ in votes.most_common():
            if (bucket := start // (self.slack // 2)) not in seen_buckets:
                seen_buckets.add(bucket)
                yield start

    def _interrupted_copies(self, hashes: np.ndarray) -> Iterator[Pair]:
        """Yield the template start positions implied by the first and last phrase of each gapped candidate.

        A candidate begins at the first phrase hit, or at any hit that does not advance in the template, and ends when
        a later hit returns to that template position or an earlier one.
        """
        if not self.phrases:
            return
        windows = hash_windows(hashes, PHRASE_WORDS)
        hit_positions = np.flatnonzero(
            np.isin(windows, np.array(list(self.phrases), np.uint64))
        )
        hits = list(
            zip(
                hit_positions.tolist(),
                map(self.phrases.get, windows[hit_positions].tolist()),
                strict=True,
            )
        )
        for first, (_, first_template_pos) in enumerate(hits):
            if first == 0 or first_template_pos <= hits[first - 1][1]:
                end = next(
                    (
                        index
                        for index in range(first + 1, len(hits))
                        if hits[index][1] <= first_template_pos
                    ),
                    len(hits),
                )
                starts = [
                    text_pos - template_pos
                    for text_pos, template_pos in longest_increasing_subsequence(
                        hits[first:end]
                    )
                ]
                if starts[-1] > starts[0] and len(starts) * PHRASE_WORDS >= self.needed:
                    yield starts[0], starts[-1]


class LicenseScanner:
    """Callable that matches a single text against all license templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._wordings = [
            _HashedTemplate(template, min_coverage) for template in templates
        ]
        vocabulary = sorted(
            {word for template in self._wordings for word in template.words}
        )
        self._rows = {word: row for row, word in enumerate(vocabulary)}
        self._counts = np.array(
            [
                [template.counts[word] for template in self._wordings]
                for word in vocabulary
            ]
        )
        self._needed = np.array([template.needed for template in self._wordings])

    def __call__(self, text: str) -> tuple:
        words = PROSE_TOKENIZER.words(text)
        shared_words = self._rows.keys() & words.hashes.tolist()
        has_enough_words = (
            self._counts[[self._rows[word] for word in shared_words]].sum(axis=0)
            >= self._needed
        )
        candidates = [
            template
            for template in compress(self._wordings, has_enough_words.tolist())
            if template.key_words <= shared_words
        ]
        all_matches = [
            match for template in candidates for match in template.matches(words.hashes)
        ]

        is_covered = np.zeros(len(words.hashes), bool)
        selected_matches = []
        for _, aligned, coverage, (name, terms, *_) in sorted(
            all_matches, key=lambda match: -match.merit
        ):
            if not is_covered[aligned].any():
                is_covered[aligned] = True
                selected_matches.append(
                    (
                        name,
                        terms,
                        coverage,
                        words.starts[aligned[0]],
                        words.ends[aligned[-1]],
                    )
                )
        best_match = selected_matches[0][:3] if selected_matches else (None, None, 0.0)
        return *best_match, sorted(selected_matches, key=lambda match: match[3])
