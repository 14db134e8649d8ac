"""Tests for substring deduplication against a brute-force set of all substrings."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prizeledger.llm import prefix_free, queries
from prizeledger.llm.repeats import remove_repeated_substrings
from tests.llm.samples import collect_by_doc_id, documents, generate_text, read_texts


def brute_force_repeats(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def assert_matches_brute_force(
    spark, texts: list[str | None], length: int, **options
) -> None:
    actual = collect_by_doc_id(
        remove_repeated_substrings(documents(spark, texts), length, **options),
        "removed",
        "kept",
    )
    assert actual == brute_force_repeats(dict(enumerate(texts)), length)


def generate_overlapping_texts(seed: int) -> list[str | None]:
    """Generate periodic texts and texts sharing passages just below, at and above 100 bytes."""
    rng = random.Random(seed)
    source = generate_text(seed, 150, "fr")

    def sample_passage() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([60, 80, 85, 90, 99, 100, 101, 300])]

    overlapping = [
        generate_text(i, 2).join(sample_passage() for _ in range(rng.randint(1, 5)))
        for i in range(150)
    ]
    periodic = [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 400,
        "\0" * 250,
        "xyz " * 90,
        "é" * 51,
    ]
    return [None, "", *overlapping, *periodic, *overlapping[:20], "q" * 60, "q" * 60]


@settings(max_examples=200)
@given(st.text("ab\0", min_size=40), st.integers(8, 40))
def test_every_substring_starts_in_exactly_one_phrase(text, length):
    data = np.frombuffer(text.encode(), np.uint8)
    _, _, starts, ends = prefix_free.parse_phrases(
        data, np.array([0, len(data)]), length
    )
    covered_offsets = [
        i for start, end in zip(starts, ends) for i in range(start, end - length + 1)
    ]
    assert covered_offsets == list(range(len(data) - length + 1))


@pytest.mark.parametrize("hot_contexts", [100_000, 3])
def test_removes_shared_passages_and_periodic_repeats(spark, hot_contexts):
    assert_matches_brute_force(
        spark, generate_overlapping_texts(1), 100, hot_contexts=hot_contexts
    )


@pytest.mark.parametrize("length", [8, 15])
def test_removes_random_repeats_in_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randint(0, 120))) for _ in range(200)]
    assert_matches_brute_force(spark, texts, length)


def test_removes_repeats_across_slice_boundaries(spark):
    long_text = generate_text(2, 165_000)
    assert len(long_text) > 2**20 + 500
    assert_matches_brute_force(
        spark,
        [
            long_text[2**20 - 70 : 2**20 + 70],
            long_text + long_text[5_000:5_100],
            long_text[-500:],
        ],
        100,
    )


def test_keeps_occurrence_with_lowest_doc_id(spark):
    text = generate_text(3, 40)
    rows = [{"doc_id": doc_id, "text": text} for doc_id in (2**62, -7, -7, None)]
    actual = collect_by_doc_id(
        remove_repeated_substrings(documents(spark, rows, parts=1)), "kept"
    )
    assert actual == {-7: text.encode(), 2**62: b""}


def test_sample_matches_brute_force(spark, sample_dir):
    texts = read_texts(sample_dir)
    expected = {
        doc_id: (
            len(texts[doc_id].encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_repeats(texts, 100).items()
    }
    result_df = queries.repeated_passages(spark, sample_dir)
    assert (
        collect_by_doc_id(result_df, "n_removed", "n_spans", "kept_sha256") == expected
    )
