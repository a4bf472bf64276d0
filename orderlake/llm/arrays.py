"""Array helpers shared by the text operators: hash tables and ragged gathers in numpy."""

from __future__ import annotations

import numpy as np

MISSING = np.int64(-1)


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that any of their bits can pick a slot."""
    x = np.asarray(keys).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyTable:
    """Open-addressing map from non-zero 64-bit keys to integers, one call per array.

    ``keys`` and ``values`` are plain arrays, so a table can be saved, memory
    mapped and shared by processes.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.mask = np.uint64(len(keys) - 1)
        self.size = 0

    @classmethod
    def sized_for(cls, n: int) -> KeyTable:
        slots = 1 << max(8, int(2 * max(n, 1) - 1).bit_length())
        return cls(np.zeros(slots, np.uint64), np.full(slots, MISSING, np.int64))

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the table does not hold yet."""
        keys, values = keys.astype(np.uint64), np.asarray(values, np.int64)
        self.size += len(keys)
        slot = mix(keys) & self.mask
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + np.uint64(1)) & self.mask

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, ``MISSING`` where there is none."""
        keys = keys.astype(np.uint64, copy=False)
        slot = mix(keys) & self.mask
        seen = self.keys[slot]
        out = np.where(seen == keys, self.values[slot], MISSING)
        left = np.flatnonzero((seen != keys) & (seen != 0))
        while len(left):
            slot[left] = (slot[left] + np.uint64(1)) & self.mask
            seen = self.keys[slot[left]]
            hit = seen == keys[left]
            out[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (seen != 0)]
        return out


def gather_ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[s:s + n]`` for each (s, n)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[shift + np.arange(total)]
