"""Approximate cosine nearest neighbours on balanced posting lists (SPANN; Chen et al., 2021).

Only the centroids and their graph are held in memory; the posting lists are a DataFrame. Each query
traverses the graph, is routed to the lists whose centroids are almost as close as the nearest one,
and is scored exactly against the vectors in those lists.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    shiftleft,
    size,
    xxhash64,
)

from prizeledger.llm.arrays import chunk_by_weight, concat_ranges, find_run_offsets
from prizeledger.llm.batches import Batches, Columns, map_arrow_batches, probe_shards
from prizeledger.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
    l2_normalize,
)
from prizeledger.llm.corpus import lot, staged

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_ROWS_PER_BLOCK = 256
_PAIRS_PER_BLOCK = 8_192


@dataclass(frozen=True)
class VectorIndex:
    """Sharded posting lists and the centroid graph used to route queries to them."""

    postings: DataFrame
    graph: CentroidGraph
    first_shards: np.ndarray
    shard_counts: np.ndarray


def build_index(
    vectors: DataFrame,
    list_size: int = 64,
    max_lists: int = 4_096,
    sample_size: int = 65_536,
    replicas: int = 8,
    boundary_ratio: float = 1.5,
    shard_size: int = 4_096,
) -> VectorIndex | None:
    """Index the ``embedding`` of every ``vec_id``, or return None if there are no valid vectors.

    At most ``max_lists`` centroids are fitted on a hash-based sample of at most ``sample_size``
    vectors. Every vector is then assigned to a posting list, and boundary vectors are replicated to
    several (see ``assign_posting_lists``). A list that exceeds ``shard_size``, for example because
    of many duplicates, is sharded rather than truncated.

    Rows are skipped if the id is null, or if the vector is null, is zero, has a null or non-finite
    component, or does not have the most common dimension. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    dim_counts = vectors.groupBy(size("vector").alias("width")).count()
    most_common = dim_counts.orderBy(desc("count"), "width").first()
    if most_common is None:
        return None
    dim, num_vectors = most_common
    vectors = vectors.filter(size("vector") == dim)

    sample_df = vectors.filter(lot("vec_id") < 2 * sample_size / num_vectors).orderBy(
        lot("vec_id"), "vector"
    )
    sample = l2_normalize(
        _to_scaled_matrix(
            sample_df.limit(sample_size).toArrow()["vector"].combine_chunks()
        )
    )
    centroids = fit_balanced_centroids(
        sample, min(ceil(num_vectors / list_size), max_lists, len(sample))
    )

    def assign_vectors(batches: Batches) -> Iterator[Columns]:
        for block in _iter_row_blocks(batches):
            points = l2_normalize(_to_scaled_matrix(block["vector"]))
            row_idx, list_idx, is_primary = assign_posting_lists(
                points, centroids, replicas, boundary_ratio
            )
            yield [*block.take(row_idx).columns, list_idx, is_primary]

    schema = "vec_id long, vector array<double>, list long, is_home boolean"
    assignments = staged(map_arrow_batches(vectors, assign_vectors, schema))
    # One row per list. Drop lists that are not the nearest for any vector: they hold only replicas.
    list_stats = staged(
        assignments.groupBy("list")
        .agg(
            F.ceil(count("*") / shard_size).alias("shards"),
            F.max("is_home").alias("needed"),
        )
        .filter("needed")
    )
    shard = (shiftleft("list", 32) + pmod(xxhash64("vec_id"), "shards")).alias("shard")
    postings = assignments.join(broadcast(list_stats), "list").select(
        shard, *vectors.columns
    )
    stats_table = list_stats.toArrow().sort_by("list")
    list_ids = stats_table["list"].to_numpy()
    shard_counts = stats_table["shards"].to_numpy()
    return VectorIndex(
        postings, CentroidGraph(centroids[list_ids]), list_ids << 32, shard_counts
    )


def search(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int = 5,
    distance_ratio: float = 1.35,
    min_lists: int | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output has ``query_id``, ``rank``, ``vec_id`` and the cosine ``score``. A query probes all
    lists within ``distance_ratio`` of its nearest, and at least ``min_lists``. That defaults to
    twice the square root of the number of lists, which works even for unclustered vectors. A query
    never matches its own id, and gets fewer than ``k`` results only if there are no more vectors.
    Scores are exact in double precision, and ties go to the smaller id.

    Invalid queries (see ``build_index``) produce no rows. Rows that share an id are deduplicated,
    keeping the best score. Other columns are ignored. The result is empty if there are no queries
    or ``index`` is None.
    """
    if index is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    graph = index.graph
    first_shards = index.first_shards
    shard_counts = index.shard_counts
    num_lists, dim = graph.centroids.shape
    beam_width = max(min_lists or ceil(2 * num_lists**0.5), k + 1)

    def route_queries(batches: Batches) -> Iterator[Columns]:
        for block in _iter_row_blocks(batches):
            row_idx, list_idx = graph.search(
                l2_normalize(_to_scaled_matrix(block["vector"])),
                beam_width,
                distance_ratio,
            )
            counts = shard_counts[list_idx]
            for low, high in chunk_by_weight(counts, _PAIRS_PER_BLOCK):
                shards = concat_ranges(
                    first_shards[list_idx[low:high]], counts[low:high]
                )
                yield [
                    shards,
                    *block.take(row_idx[low:high].repeat(counts[low:high])).columns,
                ]

    queries = _filter_valid_vectors(queries).filter(size("vector") == dim)
    probes = map_arrow_batches(
        queries, route_queries, "shard long, vec_id long, vector array<double>"
    )
    schema = "query_id long, vec_id long, score double"
    candidates = probe_shards(
        index.postings, probes, partial(_search_shard, k=k), schema
    )
    scores = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 5
) -> float:
    """Return the recall@k of ``results`` against a blockwise brute-force search."""
    ground_truth = search(build_index(vectors, max_lists=1), queries, k)
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    typed = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    return typed.filter(col("vec_id").isNotNull() & is_valid)


def _iter_row_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            yield batch[start : start + _ROWS_PER_BLOCK]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as rows, each scaled by a power of two to avoid overflow losslessly."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _search_shard(stored: pa.RecordBatch, probes: Batches, k: int) -> Iterator[Columns]:
    ids = stored["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(stored["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    # Duplicate ids can occupy several top-k slots, so emit one extra candidate per duplicate.
    limit = min(k + len(ids) - len(np.unique(ids)), len(ids))
    for block in _iter_row_blocks(probes):
        query_ids, queries = block["vec_id"].to_numpy(), _to_scaled_matrix(
            block["vector"]
        )
        norm_products = np.linalg.norm(queries, axis=1)[:, None] * norms
        not_self = query_ids[:, None] != ids
        approx_scores = np.where(not_self, queries @ vectors.T / norm_products, -np.inf)
        threshold = np.partition(approx_scores, -limit, axis=1)[:, -limit, None]
        query_idx, vector_idx = np.nonzero(
            not_self & (approx_scores >= threshold - 1e-9)
        )

        # Rounding in a matrix product depends on position. Identical vectors must tie, so rescore
        # the top candidates.
        chunks = np.array_split(
            np.arange(len(query_idx)), len(query_idx) // _PAIRS_PER_BLOCK + 1
        )
        dots = [
            (queries[query_idx[chunk]] * vectors[vector_idx[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
        scores = np.concatenate(dots) / norm_products[query_idx, vector_idx]
        order = np.lexsort((ids[vector_idx], -scores, query_idx))
        top = order[concat_ranges(0, np.diff(find_run_offsets(query_idx))) < limit]
        yield [query_ids[query_idx[top]], ids[vector_idx[top]], scores[top]]
