"""SentencePiece normalisation that tracks the source byte offset of each output character."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillgrid.llm.words import code_points

SPACE_MARK = "▁"
_SPACE, _MARK = ord(" "), ord(SPACE_MARK)
# Sentinel for a character deleted by the character map, kept until its offset is no longer needed.
_DELETED = 0xFFFFFFFF


class NormalizedText(NamedTuple):
    """Normalised text. ``origins`` holds the source byte offset of each character, followed by the end offset."""

    text: str
    origins: np.ndarray


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie over UTF-8, then NUL-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = charsmap[trie_end:]

    def longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length (0 if none) and replacement offset of the longest match at each start (vectorised)."""
        lengths = np.zeros_like(starts)
        replacement_offsets = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        terminated = np.append(data, np.uint8(0xFF))
        while len(active):
            byte = terminated[starts[active] + depth]
            nodes = nodes ^ byte
            has_transition = self._label[nodes] == byte
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            matched = self._ends_rule[nodes]
            nodes = nodes ^ self._children[nodes]
            lengths[active[matched]] = depth
            replacement_offsets[active[matched]] = self._value[nodes[matched]]
        return lengths, replacement_offsets

    def rewrite(
        self, data: np.ndarray, chars: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the longest matching rules left to right. Replacement characters all map to the start of the match."""
        lengths, replacement_offsets = self.longest_rules(data, starts)
        segments, offsets, cursor = [], [], 0
        for i in np.flatnonzero(lengths):
            if i >= cursor:
                replacement = self._replacement(replacement_offsets[i])
                segments += [chars[cursor:i], replacement]
                offsets += [starts[cursor:i], np.full(len(replacement), starts[i])]
                cursor = starts.searchsorted(starts[i] + lengths[i])
        return np.concatenate([*segments, chars[cursor:]]), np.concatenate(
            [*offsets, starts[cursor:]]
        )

    def _replacement(self, offset: int) -> np.ndarray:
        text = self._replacements[offset : self._replacements.index(0, offset)].decode()
        return code_points(text) if text else np.array([_DELETED], np.uint32)


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's character map, if it has one, and its whitespace rules."""

    character_map: CharacterMap | None
    add_leading_space: bool
    squeeze_spaces: bool

    def __call__(self, text: str) -> NormalizedText:
        data = np.frombuffer(text.encode(), np.uint8)
        chars = code_points(text)
        offsets = np.flatnonzero((data & 0xC0) != 0x80)
        if self.character_map:
            chars, offsets = self.character_map.rewrite(data, chars, offsets)
        start, end = 0, len(data)
        if self.squeeze_spaces and text:
            start = offsets[np.argmax(chars != _SPACE)]
        if self.character_map:
            chars, offsets = chars[chars != _DELETED], offsets[chars != _DELETED]
        if self.squeeze_spaces:
            is_space = np.concatenate([[True], chars == _SPACE])
            keep_mask = ~(is_space[1:] & is_space[:-1])
            chars = chars[keep_mask]
            offsets = offsets[keep_mask]

        escaped = (
            np.where(chars == _SPACE, np.uint32(_MARK), chars)
            .tobytes()
            .decode("utf-32-le")
        )
        if self.add_leading_space and text:
            escaped = SPACE_MARK + escaped
            offsets = np.concatenate([[start], offsets])
        if self.squeeze_spaces:
            escaped = escaped.rstrip(SPACE_MARK)
        return NormalizedText(
            escaped, np.append(offsets, end)[: len(escaped) + 1].astype(np.int32)
        )
