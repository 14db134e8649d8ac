"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from prizeledger.llm import cliques, minhash, queries
from prizeledger.llm import jaccard_join as joining
from prizeledger.llm.jaccard_join import jaccard_classes, jaccard_join
from tests.llm.samples import collect_by_doc_id, documents, generate_text, read_texts


def get_shingles(text: str | None) -> set:
    words = (text or "").lower().encode().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    clusters, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            link_counts[a] += 1
            link_counts[b] += 1
            if b not in clusters[a]:
                merged = clusters[a] | clusters[b]
                clusters |= dict.fromkeys(merged, merged)
    return {doc_id: (min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingles}


def make_numbered_text(prefix: int, num_words: int) -> str:
    return " ".join(f"{prefix}x{i}" for i in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("block_size", [1_000, 16])
def test_links_and_clusters_match_brute_force(spark, block_size):
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    near_threshold = [
        make_numbered_text(i, n) for i in range(30) for n in (84, 104, 105)
    ]
    near_duplicates = [
        apply_random_edits(generate_text(1, 200), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    long_text = generate_text(2, 200_000)
    edge_cases = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "two one",
        long_text,
        apply_random_edits(long_text, 1, 50),
    ]
    texts = [
        *chain,
        *near_threshold,
        *near_duplicates,
        *[near_duplicates[0].upper()] * 40,
        *edge_cases,
    ]
    result_df = jaccard_join(documents(spark, texts), block_size=block_size)
    assert collect_by_doc_id(result_df, "class_id", "n_links") == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_clustering_preserves_links_between_distant_blocks(spark):
    # The texts share a passage, and therefore LSH buckets, but outside the large cluster each has only one match.
    passage = make_numbered_text(0, 100)
    paired_texts = [
        f"{passage} {make_numbered_text(i, n)}" for i in range(1, 150) for n in (26, 27)
    ]
    large_cluster = [f"{passage} end{i}" for i in range(60)]
    texts = [*paired_texts, *large_cluster, *large_cluster[:5], None, "", "alone"]
    actual = collect_by_doc_id(
        jaccard_classes(documents(spark, texts), block_size=8), "class_id"
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert actual == {doc_id: class_id for doc_id, (class_id, _) in expected.items()}
    assert len(set(actual.values())) == 149 + 3


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the row count of each shuffle by tile."""
    row_counts = []
    original_by_tile = joining._by_tile

    def spy_by_tile(df):
        row_counts.append(df.count())
        return original_by_tile(df)

    monkeypatch.setattr(joining, "_by_tile", spy_by_tile)
    return row_counts


def test_clustering_shuffle_is_linear_in_cluster_size(spark, tile_rows):
    large_cluster = [f"{make_numbered_text(0, 100)} end{i}" for i in range(600)]
    actual = collect_by_doc_id(
        jaccard_classes(documents(spark, large_cluster), block_size=20), "class_id"
    )
    assert actual == dict.fromkeys(range(600), 0)
    # All-pairs tiling would replicate each shingle set to about 36 tiles per band.
    assert max(tile_rows) <= 3 * minhash.NUM_BANDS * len(large_cluster)


def test_counts_clique_links_without_enumerating_pairs(spark, tile_rows):
    clique_texts = [
        apply_random_edits(make_numbered_text(seed % 2, 100), seed, 1)
        for seed in range(900)
    ]
    outliers = [
        apply_random_edits(make_numbered_text(0, 100), -seed, 2) for seed in range(1, 9)
    ]
    texts = [*clique_texts, *outliers, *clique_texts[:7], *outliers[:2]]
    actual = collect_by_doc_id(
        jaccard_join(documents(spark, texts), block_size=20), "class_id", "n_links"
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)))
    # A clique member needs one tile per band: a small bucket's tile, or the one shared with the outliers.
    assert max(tile_rows) <= minhash.NUM_BANDS * len(texts)

    corpus = joining._sketch_corpus(
        documents(spark, texts), threshold=0.8, width=5, tolerance=1e-6
    )
    all_tiles_df = joining._build_all_pair_tiles(
        corpus.members(corpus.shared_buckets(block_size=20))
    )
    assert all_tiles_df.count() > 10 * max(tile_rows)


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.9])
def test_all_clique_pairs_meet_threshold(threshold):
    centre, sizes = np.arange(100), range(30)
    # Worst case: two sets are missing different centre shingles and share none of their extra ones.
    candidates = [
        np.arange(-extra, 100 - missing) for missing in sizes for extra in sizes
    ]
    members = [
        set(shingles)
        for shingles in candidates
        if cliques.is_clique_member(shingles, centre, threshold)
    ]
    mirrored = [{99 - shingle for shingle in shingles} for shingles in members]
    min_similarity = min(len(a & b) / len(a | b) for a in members for b in mirrored)
    assert threshold <= min_similarity < threshold + 0.01
    assert not cliques.is_clique_member(centre, centre[:0], threshold)


def test_sample_matches_brute_force(spark, sample_dir):
    actual = collect_by_doc_id(
        queries.near_copies(spark, sample_dir), "class_id", "n_links"
    )
    assert actual == brute_force_clusters(read_texts(sample_dir))


def test_deduplicates_doc_ids_and_drops_null_ids(spark):
    docs = documents(
        spark, [{"doc_id": doc_id, "text": "a b"} for doc_id in (-3, -3, None, 8)]
    )
    assert collect_by_doc_id(jaccard_join(docs), "class_id", "n_links") == {
        -3: (-3, 1),
        8: (-3, 1),
    }


def test_prunes_pairs_with_posterior_below_tolerance():
    grid = np.linspace(0, 1, 200_001)

    def compute_link_probability(matches: int, num_compared: int) -> float:
        density = grid**matches * (1 - grid) ** (num_compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    for num_compared, min_matches in zip(
        (32, 64, 96, 128), minhash.compute_min_matches(0.8, 1e-3), strict=True
    ):
        assert (
            compute_link_probability(min_matches - 1, num_compared)
            < 1e-3
            <= compute_link_probability(min_matches, num_compared)
        )


def test_keeps_only_likely_pairs_in_first_matching_band():
    signatures = np.tile(
        np.arange(minhash.NUM_HASHES, dtype=minhash.SIGNATURE_DTYPE), (3, 1)
    )
    signatures[1, :40:4] = 999
    signatures[2, 4:] = 999
    pairs = np.array([[0, 1], [0, 2]])
    min_matches = minhash.compute_min_matches(0.8, 1e-6)
    for band in range(minhash.NUM_BANDS):
        filtered_pairs = minhash.filter_candidate_pairs(
            signatures, np.full(3, band), pairs, min_matches
        )
        assert filtered_pairs.tolist() == ([[0, 1]] if band == 10 else [])


def test_signature_matches_have_binomial_mean_and_variance():
    texts = [make_numbered_text(i, n) for i in range(1_500) for n in (84, 104)]
    signature_bytes = b"".join(
        map(minhash.signature, minhash.compute_shingle_sets(pa.array(texts), 5))
    )
    signatures = np.frombuffer(signature_bytes, minhash.SIGNATURE_DTYPE).reshape(
        -1, 2, minhash.NUM_HASHES
    )
    matches = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.8, abs=0.5)
    assert matches.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.15)
