"""A double-array trie over bytes, where each transition takes two array lookups (Aoe, 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ROOT = 0
NOT_FOUND = -1

_ALPHABET_SIZE = 256
# Nodes with multiple children rarely fit in early gaps, so limit how far back to search for slots.
_SEARCH_LOOKBACK = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where ``state`` transitions to ``t = base[state] + byte`` if ``check[t] == state``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    """Value of the key that ends at each state, or `NOT_FOUND`."""

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        occupied = bytearray(b"\1" + bytes(2 * _ALPHABET_SIZE))
        base, check, value = {}, {}, {}
        queue = deque([(ROOT, 0, sorted(values))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state], keys = values[keys[0]], keys[1:]
            branches = {
                byte: list(group) for byte, group in groupby(keys, lambda k: k[depth])
            }
            if branches:
                base[state] = _allocate_base(occupied, list(branches))
            for byte, branch in branches.items():
                check[base[state] + byte] = state
                queue.append((base[state] + byte, depth + 1, branch))
        size = len(occupied)
        return cls(
            _to_dense_array(base, size, default=0),
            _to_dense_array(check, size),
            _to_dense_array(value, size),
        )

    def step(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state for each (state, byte) pair and a mask of valid transitions."""
        next_states = self.base[states] + data
        return next_states, self.check[next_states] == states


def _allocate_base(occupied: bytearray, children: list[int]) -> int:
    """Find a base offset where all child slots are free, and mark those slots as occupied."""
    first = children[0]
    slot = (
        first
        if len(children) == 1
        else max(first, len(occupied) - 2 * _ALPHABET_SIZE - _SEARCH_LOOKBACK)
    )
    while True:
        slot = occupied.index(0, slot)
        base = slot - first
        occupied.extend(bytes(max(0, base + 2 * _ALPHABET_SIZE - len(occupied))))
        if not any(occupied[base + byte] for byte in children):
            break
        slot += 1
    for byte in children:
        occupied[base + byte] = 1
    return base


def _to_dense_array(
    entries: Mapping[int, int], size: int, default: int = NOT_FOUND
) -> np.ndarray:
    array = np.full(size, default, np.int64)
    array[list(entries)] = list(entries.values())
    return array
