"""SentencePiece encoding and decoding, with source byte offsets for every encoded piece.

Texts are normalised here to record their alignment with the source. The sentencepiece library runs with its own
normaliser disabled and only tokenises each distinct word. The pieces are then mapped back to source offsets through
the alignment. No shuffle is needed, and each task holds one text at a time plus a bounded word cache.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from io import BytesIO
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillgrid.functions.columns import named
from tillgrid.llm.frames import annotate, sanitize_text
from tillgrid.llm.normalizer import SPACE_MARK, CharacterMap, Normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"
# Each task clears its word cache once the cached words exceed this many characters in total.
MAX_CACHED_CHARACTERS = 4_000_000

# Protobuf field numbers in ModelProto, TrainerSpec and NormalizerSpec, respectively.
_TRAINER, _NORMALIZER = 2, 3
_SPACE_AS_SUFFIX, _USER_SYMBOLS = 24, 31
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
# A NormalizerSpec with those three fields cleared. Appending it to a serialised model overrides the model's settings.
_NORMALIZER_OFF = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each text, adding ``piece_ids`` and half-open UTF-8 byte spans in ``piece_starts`` and ``piece_ends``.

    The ids match the sentencepiece library's, without BOS or EOS. When a character is encoded with byte fallback, its
    last piece gets the span and the others get empty spans. ``round_trip`` also adds ``decoded``, the text decoded
    from the ids. ``model_file`` defaults to ``DEFAULT_MODEL`` in the directory set by the ``TOKENIZER_DIR``
    environment variable.

    Null and empty texts have no pieces. Rows are encoded independently and without truncation, so duplicate rows are
    preserved and empty input produces empty output. Other columns pass through, except that output columns replace
    existing columns of the same name.
    """
    model = PieceModel.load(model_file)
    schema = "piece_ids array<int>, piece_starts array<int>, piece_ends array<int>"
    if round_trip:
        return annotate(
            docs,
            sanitize_text(text_column),
            model.round_trip,
            f"{schema}, decoded string",
        )
    return annotate(docs, sanitize_text(text_column), model.encode, schema)


def decode_pieces(
    df: DataFrame, model_file: str | None = None, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode each id array into ``decoded`` (added or replaced). Null arrays count as empty; null ids are skipped."""
    model = PieceModel.load(model_file)
    return annotate(
        df,
        F.array_compact(named(ids_column)),
        lambda ids: (model.decode(ids or []),),
        "decoded string",
    )


def read_model(model_file: str | None = None) -> bytes:
    return Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


class PieceModel:
    """A SentencePiece model's normaliser and vocabulary. Processors are initialised lazily, where first used."""

    def __init__(self, serialized: bytes):
        trainer_spec = _parse_model_section(serialized, _TRAINER)
        normalizer_spec = _parse_model_section(serialized, _NORMALIZER)
        charsmap = normalizer_spec.get(_CHARACTER_MAP)
        if trainer_spec.get(_SPACE_AS_SUFFIX) or (
            charsmap and _USER_SYMBOLS in trainer_spec
        ):
            raise ValueError(
                "models that put spaces after words or shield symbols from normalisation are unsupported"
            )
        self.normalize = Normalizer(
            CharacterMap(charsmap) if charsmap else None,
            add_leading_space=bool(normalizer_spec.get(_LEADING_SPACE, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )
        self._serialized = serialized

    @classmethod
    def load(cls, model_file: str | None = None) -> PieceModel:
        return cls(read_model(model_file))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids and their start and end byte offsets in the source text."""
        normalized = self.normalize(text)
        ids, widths = self._segmenter.split(normalized.text)
        offsets = normalized.origins.take(np.concatenate([[0], widths.cumsum()]))
        return ids, offsets[:-1], offsets[1:]

    def decode(self, ids: list[int]) -> str:
        return self._decoder.decode(ids) if ids else ""

    def round_trip(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, str]:
        ids, starts, ends = self.encode(text)
        return ids, starts, ends, self.decode(ids.tolist())

    @cached_property
    def _segmenter(self) -> _Segmenter:
        return _Segmenter(
            SentencePieceProcessor(model_proto=self._serialized + _NORMALIZER_OFF)
        )

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)


class _Segmenter:
    """Splits normalised text into pieces, word by word unless the vocabulary has pieces that span words."""

    def __init__(self, processor: SentencePieceProcessor):
        ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(ids)
        byte_values = np.array(
            [int(pieces[i][1:-1], 16) if processor.is_byte(i) else -1 for i in ids]
        )
        self._processor = processor
        self._widths = np.where(byte_values < 0, [len(piece) for piece in pieces], 1)
        self._continues_character = (byte_values >= 0x80) & (byte_values < 0xC0)
        self._spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )
        self._known: dict[str, bytes] = {}
        self._known_characters = 0

    def split(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and their widths in characters. Only a character's last byte piece has a width."""
        ids = self._ids([text] if self._spans_words else _WORD_PATTERN.findall(text))
        if (ids == self._processor.unk_id()).any():
            # Without byte fallback, a single <unk> id covers a whole run of unknown characters.
            pieces = self._processor.encode_as_pieces(text)
            return np.array(self._processor.encode(text), np.int32), np.array(
                [len(piece) for piece in pieces]
            )
        widths = self._widths.take(ids)
        widths[:-1][self._continues_character.take(ids[1:])] = 0
        return ids, widths

    def _ids(self, words: list[str]) -> np.ndarray:
        if self._known_characters > MAX_CACHED_CHARACTERS:
            self._known, self._known_characters = {}, 0
        if uncached := list(set(words).difference(self._known)):
            encoded = self._processor.encode(uncached, num_threads=1)
            self._known.update(
                zip(
                    uncached,
                    [array("i", ids).tobytes() for ids in encoded],
                    strict=True,
                )
            )
            self._known_characters += sum(map(len, uncached))
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.int32)


def _parse_model_section(
    model_proto: bytes, field_number: int
) -> dict[int, int | bytes]:
    """Parse a nested message of the model. If it occurs several times, later fields override earlier ones."""
    return dict(
        _fields(
            b"".join(
                value for field, value in _fields(model_proto) if field == field_number
            )
        )
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else (byte & 0x7F) | read_varint() << 7

    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        yield number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
