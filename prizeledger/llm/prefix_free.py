"""NumPy routines for fixed-depth prefix-free parsing (Boucher et al., 2019).

A *trigger* is a window whose minimum rolling hash is at its first or last position (a closed
syncmer; Edgar, 2021). This depends only on the window's bytes, as prefix-free parsing requires, and
it bounds the gaps: every substring of ``length`` bytes contains a complete trigger. A *phrase* runs
from just after one trigger's start to the end of the next, so each substring starts with a suffix
of exactly one phrase, and equal substrings start with equal suffixes. A *context* is a phrase plus
as much of the following parse as the substrings that start in it can cover.
"""

import numpy as np

from prizeledger.llm.arrays import concat_ranges

_NGRAM_SIZE = 4
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1


def max_trigger_width(length: int) -> int:
    """Return the largest width for which every ``length``-byte substring contains a trigger."""
    if length < 2 * _NGRAM_SIZE:
        raise ValueError(f"Repeats must be at least {2 * _NGRAM_SIZE} bytes long.")
    return (length + 1 + _NGRAM_SIZE) // 2


def find_triggers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the start offsets of all triggers. ``data`` must have at least ``length`` bytes."""
    hashes = (
        np.ndarray(len(data) - _NGRAM_SIZE + 1, "<u4", data, strides=(1,))
        * _NGRAM_HASH_MULTIPLIER
    )
    num_ngrams = max_trigger_width(length) - _NGRAM_SIZE + 1
    window_min, window_size = hashes, 1
    while window_size < num_ngrams:
        step = min(window_size, num_ngrams - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    return np.flatnonzero(
        (hashes[: len(window_min)] == window_min)
        | (hashes[num_ngrams - 1 :] == window_min)
    )


def parse_phrases(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, trigger start, context start and context end of each phrase."""
    triggers = find_triggers(data, length)
    text_idx = np.searchsorted(offsets, triggers, "right") - 1
    starts = np.maximum(np.append(0, triggers[:-1] + 1), offsets[text_idx])
    ends = np.minimum(triggers + length, offsets[text_idx + 1])
    is_valid = ends - starts >= length
    return text_idx[is_valid], triggers[is_valid], starts[is_valid], ends[is_valid]


def find_repeated_spans(
    data: np.ndarray, offsets: np.ndarray, trigger_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the contexts that repeat substrings of an earlier context.

    Returns their indices and the start and end of the repeated span in each. Contexts must be in
    corpus order, and ``trigger_offsets`` gives the number of bytes before each one's trigger. A
    substring's suffix sort key is the rank of its phrase suffix in the dictionary, followed by the
    rank of the parse after the phrase. Substrings with the same key are equal.
    """
    width = max_trigger_width(length)
    sizes = np.diff(offsets)
    max_shift = length - width
    aligned = np.zeros((len(sizes), max_shift + length), np.uint8)
    aligned.flat[
        concat_ranges(
            np.arange(len(sizes)) * (max_shift + length) + max_shift - trigger_offsets,
            sizes,
        )
    ] = data

    unique_idx, phrase_ids = _rank_unique_rows(aligned[:, :length])
    dictionary = aligned[unique_idx, :length]
    _, suffix_rank = _rank_unique_rows(dictionary[:, max_shift:])

    unique_idx, parse_rank = _rank_unique_rows(aligned[:, length:])
    parse_suffixes = aligned[unique_idx, length:]
    lcp = np.append(0, (parse_suffixes[1:] != parse_suffixes[:-1]).argmax(axis=1))

    first_start = np.zeros(len(sizes), np.int64)
    last_start = np.full(len(sizes), -1)
    for shift in range(max_shift + 1):
        if shift:
            extended_keys = (
                dictionary[:, max_shift - shift].astype(np.int64) << 32 | suffix_rank
            )
            suffix_rank = np.unique(extended_keys, return_inverse=True)[1]
        starts = trigger_offsets - shift
        rows = np.flatnonzero((starts >= 0) & (starts + length <= sizes))
        parse_interval = np.cumsum(lcp < max_shift - shift)
        sort_keys = (
            suffix_rank[phrase_ids[rows]] << 32 | parse_interval[parse_rank[rows]]
        )
        duplicates = np.delete(rows, np.unique(sort_keys, return_index=True)[1])
        first_start[duplicates] = starts[duplicates]
        last_start[duplicates] = np.maximum(last_start[duplicates], starts[duplicates])
    # All substrings of a context overlap, so their union is a single span.
    repeated_idx = np.flatnonzero(last_start >= 0)
    return repeated_idx, first_start[repeated_idx], last_start[repeated_idx] + length


def _rank_unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct byte row, sorted by row, and each row's dense rank."""
    strings = np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()
    return np.unique(strings, return_index=True, return_inverse=True)[1:]
