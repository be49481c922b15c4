"""A static binary fuse filter (Graf and Lemire, 2022) over 64-bit keys.

Each key has one slot in each of three consecutive segments of a byte table, and the table is solved
so that the three bytes XOR to the key's fingerprint. The filter uses just over nine bits per key,
has no false negatives, and has a false positive rate of 1/256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np


def _splitmix64(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash the keys with one SplitMix64 step, using its published constants."""
    mixed = keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def _peel(
    slots: np.ndarray, table_size: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel keys in rounds, assigning each a slot no later key uses. Return None if keys remain."""
    degrees = np.bincount(slots.ravel(), minlength=table_size)
    key_index_sums = np.zeros(table_size, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.arange(len(slots)).repeat(3))
    rounds = []
    singleton_slots = np.flatnonzero(degrees == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        rounds.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slots[key_indices].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, key_indices.repeat(3))
        singleton_slots = affected_slots[degrees[affected_slots] == 1]
    return None if degrees.any() else rounds


@dataclass(frozen=True)
class FuseFilter:
    """The solved fingerprint `table` and the hash parameters that map keys to its slots."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from `keys`, which may contain duplicates. Sizing follows the paper."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        n_segments = max(math.ceil(capacity / segment_length), 3)
        for seed in count():
            fuse = cls(
                seed, segment_length, np.zeros(n_segments * segment_length, np.uint8)
            )
            slots, fingerprints = fuse._locate(keys)
            if (rounds := _peel(slots, len(fuse.table))) is not None:
                for peeled, assigned_slots in reversed(rounds):
                    fuse.table[assigned_slots] = fingerprints[peeled] ^ fuse._read(
                        slots[peeled]
                    )
                return fuse

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        slots, fingerprints = self._locate(keys)
        return self._read(slots) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three slots and the fingerprint of each key."""
        hashes = _splitmix64(keys, self.seed)
        probes = np.arange(3, dtype=np.uint64)
        first_segment = (hashes >> 8) % (len(self.table) // self.segment_length - 2)
        offsets = (
            _splitmix64(hashes, self.seed)[:, None] >> 21 * probes
            & self.segment_length - 1
        )
        slots = (first_segment[:, None] + probes) * self.segment_length + offsets
        return slots.astype(np.int64), hashes.astype(np.uint8)

    def _read(self, slots: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(self.table[slots], axis=1)
