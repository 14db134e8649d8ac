"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prizeledger.llm.arrays import (
    SpanHasher,
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
    splitmix64,
)

NUM_HASHES = 128
HASHES_PER_BAND = 4
NUM_BANDS = NUM_HASHES // HASHES_PER_BAND
SIGNATURE_DTYPE = np.dtype("<u2")

# Number of signature values compared in each pruning step.
_HASHES_PER_STEP = 32
_MULTIPLIERS = (
    splitmix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
    | 1
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct lowercased ``width``-word shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words is a single shingle.
    """
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(pc.utf8_lower(texts), " ", "")
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    shingle_starts = concat_ranges(word_offsets[:-1], shingle_counts)
    shingle_hasher = SpanHasher(SpanHasher(data)(starts, ends))
    shingles = shingle_hasher(
        shingle_starts,
        shingle_starts + np.minimum(word_counts, width).repeat(shingle_counts),
    )
    return [
        _unique_sorted(doc_shingles)
        for doc_shingles in np.split(shingles, lengths_to_offsets(shingle_counts)[1:-1])
    ]


def signature(shingles: np.ndarray) -> bytes:
    """Return the MinHash signature: the low 16 bits of the minimum under each hash function."""
    chunks = np.array_split(
        (shingles >> 32).astype(np.uint32), len(shingles) // 2_048 + 1
    )
    min_hashes = np.minimum.reduce(
        [(_MULTIPLIERS * chunk).min(axis=1) for chunk in chunks]
    )
    return min_hashes.astype(SIGNATURE_DTYPE).tobytes()


def compute_min_matches(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum number of matching hashes a pair needs to pass each pruning step.

    With a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1) posterior
    (BayesLSH; Satuluri and Parthasarathy, 2012). Its mass above the threshold equals the
    probability of at most m successes in n + 1 trials with the threshold as the success rate.
    """
    binomial_pmf, min_matches = np.ones(1), []
    for num_compared in range(NUM_HASHES + 1):
        binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
        if num_compared and num_compared % _HASHES_PER_STEP == 0:
            min_matches.append(
                min(
                    int(np.searchsorted(np.cumsum(binomial_pmf), tolerance)),
                    num_compared,
                )
            )
    return min_matches


def filter_candidate_pairs(
    signatures: np.ndarray, bands: np.ndarray, pairs: np.ndarray, least: list[int]
) -> np.ndarray:
    """Keep row pairs that pass every pruning step and whose first matching band is the rows' band.

    ``least`` holds the minimum match count for each step. The band condition deduplicates pairs by
    assigning each one to exactly one of the buckets it shares.
    """
    matches = np.zeros(len(pairs), np.int16)
    for step, min_matches in enumerate(least):
        hashes = signatures[:, step * _HASHES_PER_STEP : (step + 1) * _HASHES_PER_STEP]
        is_equal = hashes[pairs[:, 0]] == hashes[pairs[:, 1]]
        band_matches = np.bitwise_count(is_equal.view(f"u{HASHES_PER_BAND}"))
        matches += band_matches.sum(axis=1, dtype=np.int16)

        full_band_bits = np.packbits(
            band_matches == HASHES_PER_BAND, axis=1, bitorder="little"
        )[:, 0]
        relative_band = bands[pairs[:, 0]] - step * band_matches.shape[1]
        first_full_band = np.bitwise_count(~full_band_bits & (full_band_bits - 1))
        keep_mask = (matches >= min_matches) & (
            (relative_band < 0)
            | (first_full_band == np.minimum(relative_band, band_matches.shape[1]))
        )
        pairs = pairs[keep_mask]
        matches = matches[keep_mask]
    return pairs


def compute_intersection_sizes(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Return the exact intersection size for each pair of shingle sets."""
    if len(pairs) <= 4 * len(sets):
        intersections = (
            np.intersect1d(sets[a], sets[b], assume_unique=True) for a, b in pairs
        )
        return np.fromiter(map(len, intersections), np.int64, len(pairs))

    # For many pairs, multiply the incidence matrix by its transpose, in chunks of shared shingles.
    shingles = np.concatenate(sets)
    set_indices = np.arange(len(sets)).repeat(
        [len(shingle_set) for shingle_set in sets]
    )
    _, columns, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    order = np.argsort(columns)
    order = order[doc_frequencies[columns[order]] > 1]
    set_indices = set_indices[order]
    columns = (np.cumsum(doc_frequencies > 1) - 1)[columns[order]]
    intersections = np.zeros((len(sets), len(sets)))
    chunk_size = 1_024
    for first_column in range(0, np.count_nonzero(doc_frequencies > 1), chunk_size):
        start, end = np.searchsorted(columns, [first_column, first_column + chunk_size])
        chunk = np.zeros((len(sets), chunk_size), np.float32)
        chunk[set_indices[start:end], columns[start:end] - first_column] = 1
        intersections += chunk @ chunk.T
    return intersections[pairs[:, 0], pairs[:, 1]].astype(np.int64)


def _unique_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]
