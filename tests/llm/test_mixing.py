"""Tests for source targets, budget fitting and seeded document sampling."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prizeledger.llm import mixing, queries
from tests.llm.samples import collect_by_doc_id, documents, read_texts

histograms = st.dictionaries(
    st.integers(0, 60), st.integers(1, 3), min_size=1, max_size=5
)


@settings(max_examples=200)
@given(histograms, st.floats(0, 1))
def test_knapsack_matches_brute_force_optimum(histogram, fraction):
    sizes, counts = np.array(sorted(histogram.items())).T
    budget = int(fraction * (sizes @ counts))
    selected = mixing.fit_budget(sizes, counts, budget, np.random.default_rng(0))
    candidates = product(*(range(count + 1) for count in counts))
    assert ((selected >= 0) & (selected <= counts)).all()
    assert abs(sizes @ selected - budget) == min(
        abs(sizes @ candidate - budget) for candidate in candidates
    )


def test_large_source_meets_budget_and_preserves_length_distribution():
    sizes = np.arange(1, 20_001)
    counts = 10**9 // np.arange(1, 20_001)
    budget = int(0.37 * (sizes @ counts)) + 1
    selected = mixing.fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected == budget
    assert np.allclose(selected / counts, 0.37, atol=0.001)


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # In code point order, the sources have weights 3, 1, 2, 3 and 1 and share a budget of 1.5 * 200 words.
    source_sizes = {"B": 10, "a": 100, "b": 50, "é": 0, None: 40}
    rows = [
        {"text": "w\x0b", "source": name}
        for name, n in source_sizes.items()
        for _ in range(n)
    ]
    mix_df = queries.build_mixing_plan(
        documents(spark, [*rows, {"text": None, "source": "é"}])
    )
    totals = mix_df.groupBy("source", "source_size", "target").sum("taken").collect()
    expected = {"B": 20, "a": 100, "b": 100, "é": 0, None: 80}
    assert {row.source: tuple(row[1:]) for row in totals} == {
        name: (source_sizes[name], pytest.approx(target), target)
        for name, target in expected.items()
    }


def test_sampling_depends_only_on_seed(spark):
    sizes_df = spark.createDataFrame(
        [(i, "hot", 5) for i in range(600)], ["doc_id", "source", "size"]
    )
    weights_df = spark.createDataFrame(
        [("hot", 1), ("absent", 9)], ["source", "weight"]
    )

    def collect_copy_counts(df, **options) -> dict:
        return collect_by_doc_id(
            mixing.mix_sources(df, weights_df, **options), "copies"
        )

    baseline = collect_copy_counts(sizes_df)
    assert Counter(baseline.values()) == {1: 300, 2: 300}
    assert (
        collect_copy_counts(sizes_df.repartition(5), band_docs=50)
        == baseline
        != collect_copy_counts(sizes_df, seed=1)
    )


def test_mix_upsamples_whole_rows(spark):
    long_doc = {"doc_id": 1, "text": "w w " * 300_000, "source": "a"}
    unweighted_doc = {"doc_id": 2, "text": "w", "source": "b"}
    docs = documents(
        spark,
        [
            long_doc,
            long_doc,
            unweighted_doc,
            {"doc_id": None, "text": "w", "source": "a"},
        ],
    )
    weights_df = spark.createDataFrame([("a", 1.0)], ["source", "weight"])
    mix_df = mixing.mix_sources(
        mixing.compute_word_counts(docs), weights_df, budget_ratio=3
    )
    assert collect_by_doc_id(mix_df, "size", "taken") == {
        1: (300_000, 600_000),
        2: (1, 0),
    }
    assert (
        mixing.apply_mix(docs, mix_df).collect() == docs.filter("doc_id = 1").collect()
    )


def test_sample_mix_minimizes_target_error_per_source(spark, sample_dir):
    texts = read_texts(sample_dir)
    selected_words = Counter()
    targets = {}
    reachable_sums = {}
    for row in queries.source_mix(spark, sample_dir).collect():
        assert row.size == len(texts[row.doc_id].encode().split())
        assert row.taken in (0, row.size, 2 * row.size)
        selected_words[row.source] += row.taken
        targets[row.source] = row.target
        # Subset-sum bitset: bit n is set if some selection of the documents so far totals n words.
        bitset = reachable_sums.get(row.source, 1)
        reachable_sums[row.source] = (
            bitset | bitset << row.size | bitset << 2 * row.size
        )
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(len(t.split()) for t in texts.values())
    )
    for source, target in targets.items():
        bits = enumerate(reversed(f"{reachable_sums[source]:b}"))
        min_error = min(abs(total - round(target)) for total, bit in bits if bit == "1")
        assert abs(selected_words[source] - round(target)) == min_error
