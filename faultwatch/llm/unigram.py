"""Batch encoding (Viterbi segmentation) and decoding for a unigram tokenizer model.

Texts are split wherever two adjacent bytes never occur together in a piece. No piece spans such a
boundary, so a text's best path is the concatenation of its segments' best paths. Segments are
deduplicated within each batch, and trie traversal is vectorized across them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultwatch.llm.batches import unflatten_bytes, flatten_bytes
from faultwatch.llm.piece_model import BYTE, NORMAL, UNKNOWN, USER_DEFINED, Vocabulary
from faultwatch.llm.trie import NOT_FOUND, ROOT, DoubleArrayTrie

# A character encoded with byte fallback scores this much lower than the rarest piece.
FALLBACK_PENALTY = 10.0

# Longer segments are too rare to benefit from vectorization and are faster to process one by one.
_MAX_VECTORIZED_LENGTH = 64


class UnigramCodec:
    """Encodes and decodes batches. Its size depends only on the vocabulary (a few MiB)."""

    def __init__(self, vocabulary: Vocabulary):
        types = np.array(vocabulary.types)
        surfaces = [vocabulary.surface(piece_id) for piece_id in range(len(types))]
        matchable_ids = np.flatnonzero(np.isin(types, (NORMAL, USER_DEFINED)))
        self.trie = DoubleArrayTrie.build(
            {surfaces[piece_id]: piece_id for piece_id in matchable_ids}
        )
        self.surfaces = pa.array(surfaces, pa.binary())
        self.lengths = np.array([len(surface) for surface in surfaces])
        self.unknown_id = vocabulary.types.index(UNKNOWN)
        self.adds_leading_space = vocabulary.adds_leading_space

        self.byte_ids = np.array(
            sorted(np.flatnonzero(types == BYTE), key=surfaces.__getitem__)
        )
        self.scores = vocabulary.scores.astype(np.float64)
        fallback_score = self.scores[matchable_ids].min() - FALLBACK_PENALTY
        is_lead_byte = np.arange(256) & 0xC0 != 0x80
        self.scores[self.byte_ids] = np.where(is_lead_byte, fallback_score, 0)

        self.separable = np.ones(1 << 16, bool)
        for surface in map(surfaces.__getitem__, matchable_ids):
            self.separable[
                [left << 8 | right for left, right in zip(surface, surface[1:])]
            ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each non-null UTF-8 text as its most probable sequence of piece ids."""
        data, offsets = flatten_bytes(texts)
        if self.adds_leading_space:
            is_non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
            offsets = offsets + np.r_[0, np.cumsum(is_non_empty)]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        paths = self._best_paths(*flatten_bytes(segments.dictionary)).take(
            segments.indices
        )
        starts = paths.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return pa.ListArray.from_arrays(starts, paths.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to bytes. Out-of-vocabulary ids map to the unknown piece."""
        ids = id_lists.flatten().fill_null(NOT_FOUND).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        starts = np.cumsum(np.r_[0, id_lists.value_lengths().fill_null(0).to_numpy()])
        surfaces = pa.ListArray.from_arrays(
            starts.astype(np.int32), self.surfaces.take(ids)
        )
        texts = pc.binary_join(surfaces, b"")
        if not self.adds_leading_space:
            return texts
        without_first_byte = pc.binary_replace_slice(texts, 0, 1, b"")
        return pc.if_else(pc.starts_with(texts, " "), without_first_byte, texts)

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        # For each offset, the id of the last piece on the best path from the start of its segment.
        backpointers = np.zeros(len(data) + 1, np.int32)
        on_path = np.zeros(len(data) + 1, bool)
        starts, ends = offsets[:-1], offsets[1:]
        is_long = ends - starts > _MAX_VECTORIZED_LENGTH
        for start, end in zip(starts[is_long], ends[is_long]):
            backpointers[start + 1 : end + 1] = self._search_one(
                data[start:end].tobytes()
            )
            while end > start:
                on_path[end] = True
                end -= self.lengths[backpointers[end]]

        starts, ends = starts[~is_long], ends[~is_long]
        self._search_in_step(data, starts, ends, backpointers)
        while len(ends):
            on_path[ends] = True
            ends = ends - self.lengths[backpointers[ends]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return pa.ListArray.from_arrays(
            np.cumsum(on_path, dtype=np.int32)[offsets], backpointers[on_path]
        )

    def _search_in_step(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        """Fill ``backpointers`` in place with a Viterbi forward pass vectorized across segments."""
        best_scores = np.full(len(backpointers), -np.inf)

        def relax_edges(
            stops: np.ndarray, prefix_scores: np.ndarray, piece_ids: np.ndarray
        ) -> None:
            scores = prefix_scores + self.scores[piece_ids]
            improved = np.flatnonzero(
                (scores > best_scores[stops]) & (piece_ids != NOT_FOUND)
            )
            best_scores[stops[improved]], backpointers[stops[improved]] = (
                scores[improved],
                piece_ids[improved],
            )

        start_scores = np.zeros(len(starts))
        while len(starts):
            relax_edges(starts + 1, start_scores, self.byte_ids.take(data[starts]))
            positions, limits, prefix_scores, states = (
                starts,
                ends,
                start_scores,
                np.full(len(starts), ROOT),
            )
            while len(positions):
                states, has_transition = self.trie.step(
                    states, data.take(positions, mode="clip")
                )
                active = np.flatnonzero(has_transition & (positions < limits))
                positions = positions[active] + 1
                states = states[active]
                limits, prefix_scores = limits[active], prefix_scores[active]
                relax_edges(positions, prefix_scores, self.trie.value[states])
            unfinished = starts + 1 < ends
            starts = starts[unfinished] + 1
            ends = ends[unfinished]
            start_scores = best_scores[starts]

    def _search_one(self, segment: bytes) -> list[int]:
        """Run the Viterbi forward pass on one segment and return the backpointer for each byte."""
        base, check, value = map(
            memoryview, (self.trie.base, self.trie.check, self.trie.value)
        )
        scores = memoryview(self.scores)
        byte_ids = memoryview(self.byte_ids)
        best_scores = [0.0] + [-np.inf] * len(segment)
        backpointers = [NOT_FOUND] * (len(segment) + 1)

        def relax_edge(start: int, stop: int, piece_id: int) -> None:
            if (
                piece_id != NOT_FOUND
                and best_scores[start] + scores[piece_id] > best_scores[stop]
            ):
                best_scores[stop], backpointers[stop] = (
                    best_scores[start] + scores[piece_id],
                    piece_id,
                )

        for start, byte in enumerate(segment):
            relax_edge(start, start + 1, byte_ids[byte])
            state, position = ROOT, start
            while (
                position < len(segment)
                and check[base[state] + segment[position]] == state
            ):
                state = base[state] + segment[position]
                position = position + 1
                relax_edge(start, position, value[state])
        return backpointers[1:]
