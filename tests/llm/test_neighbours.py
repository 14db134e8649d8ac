"""Tests for the vector index against brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from prizeledger.llm import centroids, neighbours, queries


def create_vectors_df(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        "vector": pa.array(["extra"] * len(vectors), pa.string()),
        "shard": pa.array(["extra"] * len(vectors), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_neighbours(result_df) -> dict[int, list[int]]:
    ids_by_query = {}
    for row in sorted(result_df.collect()):
        ids_by_query.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(ids_by_query[row.query_id])
    return ids_by_query


def compute_recall(result_df, points: np.ndarray, query_stride: int) -> float:
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    rows, hits = result_df.collect(), 0
    assert len(rows) == 5 * len(points[::query_stride])
    for row in rows:
        scores = points @ points[row.query_id]
        assert row.score == pytest.approx(scores[row.vec_id], abs=1e-14)
        hits += row.vec_id in np.argsort(-scores)[1:6]
    return hits / len(rows)


def test_recall_on_sample(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    points = np.array(embeddings["embedding"].to_pylist())
    assert compute_recall(queries.nearest_vectors(spark, large_dir), points, 50) >= 0.95


def test_indexes_all_rows_and_measures_recall(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 32))[rng.integers(12, size=6_000)] * 3
    points += rng.normal(size=points.shape)
    vectors_df = create_vectors_df(spark, points)
    index = neighbours.build_index(vectors_df, sample_size=2_000)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        index.postings.select("vec_id").distinct().count()
        == 6_000
        < index.postings.count()
    )
    assert compute_recall(neighbours.search(index, query_df), points, 20) >= 0.95
    top_two_df = neighbours.search(index, query_df).filter("rank <= 2")
    assert neighbours.measure_recall(top_two_df, vectors_df, query_df) == pytest.approx(
        0.4, abs=0.01
    )


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    rng = np.random.default_rng(0)
    points = centroids.l2_normalize(
        np.vstack([rng.normal(centre, 1, (3_000, 16)) for centre in (0, 4)])
    )
    fitted_centroids = centroids.fit_balanced_centroids(points, 100)
    assignments = (points @ fitted_centroids.T).argmax(axis=1)
    assert np.bincount(assignments).max() < 2 * 60
    query_indices, centroid_ids = centroids.CentroidGraph(fitted_centroids).search(
        points[::10], beam=8, ratio=1.0
    )
    assert (
        centroid_ids == assignments[::10][query_indices]
    ).sum() >= 0.99 * 600 and len(centroid_ids) == 8 * 600


def test_breaks_ties_by_id_across_shards_of_skewed_posting_list(spark):
    points = np.random.default_rng(1).normal(size=(900, 7))
    points[::3] = points[0]
    vectors_df = create_vectors_df(spark, points)
    index = neighbours.build_index(vectors_df, shard_size=50)
    assert (
        index.postings.groupBy("shard").count().agg({"count": "max"}).first()[0] < 100
    )
    actual = collect_neighbours(
        neighbours.search(index, vectors_df.filter("vec_id IN (3, 600)"))
    )
    assert actual == {3: [0, 6, 9, 12, 15], 600: [0, 3, 6, 9, 12]}


def test_ignores_invalid_vectors(spark):
    valid = [[1, 0], [1e-300, 1e-300], [-1e300, 0], [-1e300, 0]]
    invalid = [None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf], [1, 0, 0], [1, 0]]
    vectors_df = create_vectors_df(
        spark, valid + invalid, ids=[0, 1, 2, 2, *range(4, 11), None]
    )
    actual = collect_neighbours(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df)
    )
    assert actual == {0: [1, 2], 1: [0, 2], 2: [1, 0]}


@pytest.mark.parametrize("points", [[], [None], [[1.0, 2.0]]])
def test_returns_empty_result_without_candidates(spark, points):
    vectors_df = create_vectors_df(spark, points)
    result_df = neighbours.search(neighbours.build_index(vectors_df), vectors_df)
    expected_dtypes = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert dict(result_df.dtypes) == expected_dtypes
    assert result_df.isEmpty()
