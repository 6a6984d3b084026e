"""Byte-level BPE pre-tokenization and a compact lookup table of token counts per pre-token.

A byte-level BPE tokenizer splits text into words, numbers, punctuation and whitespace, then encodes
each pre-token independently. A text's token count is therefore the sum over its pre-tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# A key is two 64-bit words holding the pre-token's raw bytes, with its length in the last byte.
MAX_KEY_BYTES = 15

# Suffixes that the byte-level split pattern keeps with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PretokenSplitter:
    """Vectorized pre-tokenizer for batches of text."""

    def __init__(self):
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of pre-token boundaries in concatenated, valid UTF-8 texts."""
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[np.searchsorted(char_offsets, offsets)] = True

        char_classes = self._classify(code_points)
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= char_classes[:-1] != char_classes[1:]

        # Split off the last character of a whitespace run; a plain space joins the next pre-token.
        is_space = char_classes == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        )
        is_split[last_spaces] = True
        is_split[last_spaces + 1] = code_points[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_split[matches + 1] = False
            is_split[matches + 1 + len(suffix)] = True
        return char_offsets[np.flatnonzero(is_split)]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, querying the tokenizer on cache misses so Unicode versions match."""
        char_classes = self._kinds.take(code_points)
        unseen = np.unique(code_points[char_classes == _UNSEEN]).tolist()
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in unseen:
            matching_classes = (
                char_class
                for char_class, char in _CHAR_CLASS_EXAMPLES.items()
                if len(split(char + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _SPACE)
        return self._kinds.take(code_points) if unseen else char_classes


@dataclass(frozen=True)
class TokenCountTable:
    """An open-addressing hash table from pre-tokens to token counts, using 17 bytes per slot.

    Full keys are stored, so lookups have no false positives. A count of 0 marks an empty slot.
    """

    heads: np.ndarray
    tails: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, data: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> TokenCountTable:
        """Build a table from distinct pre-tokens of up to `MAX_KEY_BYTES`, at load factor <= 0.5."""
        capacity = 2 << max(len(counts) - 1, 1).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint8),
        )
        heads, tails = _keys(data, offsets)
        pending = np.arange(len(counts))
        slots = table._slots(heads, tails)
        while len(pending):
            insertable = np.flatnonzero(table.counts[slots] == 0)
            target_slots, first_indices = np.unique(
                slots[insertable], return_index=True
            )
            inserted = pending[insertable[first_indices]]
            table.heads[target_slots], table.tails[target_slots] = (
                heads[inserted],
                tails[inserted],
            )
            table.counts[target_slots] = counts[inserted]
            pending = np.delete(pending, insertable[first_indices])
            slots = (np.delete(slots, insertable[first_indices]) + 1) % capacity
        return table

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        heads, tails = _keys(data, offsets)
        results = np.zeros(len(heads), np.int64)
        pending = np.arange(len(heads))
        slots = self._slots(heads, tails)
        while len(pending):
            counts = self.counts[slots]
            matches = (self.heads[slots] == heads) & (self.tails[slots] == tails)
            results[pending] = counts * matches
            collisions = np.flatnonzero(~matches & (counts > 0))
            pending = pending[collisions]
            heads = heads[collisions]
            tails = tails[collisions]
            slots = (slots[collisions] + 1) % len(self.counts)
        return results

    def _slots(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        hashes = heads * _MULTIPLIER
        hashes = (hashes ^ hashes >> np.uint64(32) ^ tails) * _MULTIPLIER
        return (hashes >> np.uint64(65 - len(self.counts).bit_length())).view(np.int64)


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack pre-tokens into keys. Oversized ones get a sentinel length that no stored key has."""
    padded = np.append(data, np.zeros(16, np.uint8))
    word_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
    heads = word_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    tails = word_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return heads, tails | lengths.view(np.uint64) << np.uint64(56)
