"""Helpers for ragged NumPy arrays, stored as a flat array of values plus an array of offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Must be odd so that its powers are invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor in any key."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, end)`` chunks weighing under ``limit`` without their last item."""
    return pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class SpanHasher:
    """Computes the Karp-Rabin hash of any span of an array in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(data) + 1, HASH_BASE, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[:-1], out=self._sums[1:])
        self._unshift = pow(HASH_BASE, -len(data), 2**64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a uint64 hash per span that depends only on its contents, not its position."""
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[-1 - starts]
        return splitmix64(aligned * self._unshift + (ends - starts).astype(np.uint64))
