"""Read the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

WHITESPACE_MARKER = "▁"

# Piece types, field numbers and the unigram model type from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _UNIGRAM = 3, 1
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4

_VARINT = 0
_FIXED_64 = 1
_LENGTH_PREFIXED = 2
_FIXED_32 = 5


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, piece types and log probabilities, indexed by piece id."""

    pieces: list[str]
    types: list[int]
    scores: np.ndarray
    adds_leading_space: bool = True

    def surface(self, piece_id: int) -> bytes:
        """Return the surface form of a piece: the bytes it decodes to."""
        piece = self.pieces[piece_id]
        piece_type = self.types[piece_id]
        if piece_type == BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        if piece_type == UNKNOWN:
            return " ⁇ ".encode()
        return (
            b""
            if piece_type == CONTROL
            else piece.replace(WHITESPACE_MARKER, " ").encode()
        )


def read_vocabulary(path: str) -> Vocabulary:
    """Read the vocabulary of a lossless model: one with byte fallback and no input normalisation.

    Unigram scores are used unchanged. BPE scores only define a ranking, so BPE pieces are assigned
    Zipf log probabilities based on their order in the file.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(payload))
        for number, payload in fields
        if number == _PIECE
    ]
    specs = {
        number: dict(_iter_protobuf_fields(payload))
        for number, payload in fields
        if number != _PIECE
    }
    trainer = specs.get(_TRAINER, {})
    normalizer = specs.get(_NORMALIZER, {})

    types = [entry.get(_TYPE, NORMAL) for entry in entries]
    if types.count(BYTE) != 256:
        raise ValueError(f"{path} has no byte fallback")
    if normalizer.get(_CHARACTER_MAP) or normalizer.get(_REMOVE_EXTRA_SPACES, True):
        raise ValueError(f"{path} normalises its input, which decoding could not undo")
    if trainer.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM:
        scores = np.array(
            [struct.unpack("<f", e.get(_SCORE, bytes(4)))[0] for e in entries]
        )
    else:
        is_normal = np.array(types) == NORMAL
        frequencies = 1 / np.maximum(np.cumsum(is_normal), 1)
        scores = np.log(frequencies / frequencies[is_normal].sum())
    pieces = [entry[_TEXT].decode() for entry in entries]
    return Vocabulary(
        pieces, types, scores, bool(normalizer.get(_ADD_DUMMY_PREFIX, True))
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
            yield field_number, value
            continue
        if wire_type == _LENGTH_PREFIXED:
            size, offset = _read_varint(message, offset)
        else:
            size = {_FIXED_64: 8, _FIXED_32: 4}[wire_type]
        yield field_number, message[offset : offset + size]
        offset += size


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
