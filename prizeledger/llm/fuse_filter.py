"""A static binary fuse filter (Graf and Lemire, 2022) that uses about nine bits per key.

Each key maps to three slots in adjacent segments, whose bytes XOR to the key's fingerprint.
There are no false negatives, and the false positive rate is 1 in 256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from prizeledger.llm.arrays import splitmix64


@dataclass(frozen=True)
class FuseFilter:
    """An immutable approximate membership filter for 64-bit keys."""

    seed: int
    segment: int
    table: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from the keys. The result does not depend on their order."""
        keys = np.unique(keys)
        # Sizing parameters from the paper for a 3-wise filter.
        num_keys = max(len(keys), 2)
        segment_length = 2 ** min(int(math.log(num_keys, 3.33) + 2.25), 18)
        capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
        table = np.zeros(
            max(math.ceil(capacity / segment_length), 3) * segment_length, np.uint8
        )
        for seed in count():
            slots, fingerprints = _compute_slots_and_fingerprints(
                keys, seed, segment_length, len(table)
            )
            layers = _peel(slots, len(table))
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        for peeled, assigned_slots in reversed(layers):
            table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                table[slots[peeled]], axis=1
            )
        return cls(seed, segment_length, table.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        table = np.frombuffer(self.table, np.uint8)
        slots, fingerprints = _compute_slots_and_fingerprints(
            keys, self.seed, self.segment, len(table)
        )
        return np.bitwise_xor.reduce(table[slots], axis=1) == fingerprints


def _compute_slots_and_fingerprints(
    keys: np.ndarray, seed: int, segment_length: int, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(splitmix64(keys.view(np.uint64)) + seed)
    first_segment = (hashes >> 32) * (table_size // segment_length - 2) >> 32
    steps = np.arange(3, dtype=np.uint64)
    offsets = splitmix64(hashes)[:, None] >> 20 * steps & segment_length - 1
    return ((first_segment[:, None] + steps) * segment_length + offsets).astype(
        np.int64
    ), hashes.astype(np.uint8)


def _peel(slots: np.ndarray, table_size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys with a singleton slot, returning (key indices, slots) per layer."""
    slot_counts = np.bincount(slots.ravel(), minlength=table_size)
    key_index_sums = np.zeros(table_size, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.arange(len(slots)).repeat(3))
    layers = []
    singleton_slots = np.flatnonzero(slot_counts == 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((peeled, singleton_slots[first_indices]))
        freed_slots = slots[peeled].ravel()
        np.subtract.at(slot_counts, freed_slots, 1)
        np.subtract.at(key_index_sums, freed_slots, peeled.repeat(3))
        singleton_slots = freed_slots[slot_counts[freed_slots] == 1]
    return layers
