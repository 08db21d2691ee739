"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise, takewhile

Pair = tuple[int, int]


def patience_align(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return the index pairs of aligned words in ``text`` and ``template``, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest common subsequence is kept. Each
    gap between anchors is aligned the same way, since more words are unique within it. A gap without anchors
    matches only its common prefix and suffix.
    """
    matches = []
    gaps = [(range(len(text)), range(len(template)))]

    def is_match(pair: Pair) -> bool:
        return text[pair[0]] == template[pair[1]]

    while gaps:
        text_span, template_span = gaps.pop()
        template_index = _find_unique_words(template, template_span)
        anchors = [
            (pos, template_index[word])
            for word, pos in _find_unique_words(text, text_span).items()
            if word in template_index
        ]
        if ordered_anchors := longest_increasing_subsequence(anchors):
            matches += ordered_anchors
            boundaries = [
                (text_span.start - 1, template_span.start - 1),
                *ordered_anchors,
                (text_span.stop, template_span.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            )
            gaps += filter(all, new_gaps)
        else:
            prefix = list(
                takewhile(is_match, zip(text_span, template_span, strict=False))
            )
            suffix_candidates = zip(
                reversed(text_span[len(prefix) :]),
                reversed(template_span[len(prefix) :]),
                strict=False,
            )
            matches += [*prefix, *takewhile(is_match, suffix_candidates)]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _find_unique_words(words: Sequence[Hashable], span: range) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in ``span`` to its position, in order of occurrence."""
    positions: dict[Hashable, int | None] = {}
    for pos in span:
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}
