"""Clique detection in large clusters of near-duplicates, using one comparison per document.

Take any shingle set C as a *centroid*. If two sets lack m and m' of its shingles and have e and e'
extra shingles, their Jaccard similarity is at least (|C| - m - m') / (|C| + e + e'). So all sets with

    m + t * e  <  (1 - t) * |C| / 2

have a pairwise similarity above the threshold t. They form a *clique*, whose edges can be counted
without enumerating pairs. The choice of centroid affects only the size of the clique, never which
pairs are near-duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from prizeledger.llm.batches import (
    Batches,
    Columns,
    map_arrow_batches,
    probe_shards,
    split_batches_by_key,
    split_text_batches,
    align_batches_to_groups,
)
from prizeledger.llm.corpus import lot, staged, materialize_ids
from prizeledger.llm.minhash import compute_shingle_sets
from prizeledger.operators.components import connected_components
from prizeledger.operators.skew import join_on

# Members sampled per cluster. The centroid holds the shingles found in a majority of the sample.
_CENTROID_SAMPLE_SIZE = 15
_SETS_PER_SHARD = 250


def find_cliques(
    docs: DataFrame, bucket_members: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return each clique member's ``doc_id``, ``root`` (smallest id) and ``links`` (edge count).

    ``bucket_members`` lists each distinct shingle set's ``doc_id`` and ``copies`` once per
    oversized ``bucket``, and ``docs`` provides the texts. ``links`` counts the copies of the other
    sets in the clique, excluding the set's own. Each cluster is compared with its centroid in small
    shards, so clusters can be arbitrarily large.
    """
    clusters = staged(_group_overlapping_buckets(bucket_members))
    shard_counts = staged(
        clusters.groupBy("crowd").agg(
            ceil(count("*") / _SETS_PER_SHARD).alias("shards")
        )
    )
    shard_key = xxhash64("crowd", "number").alias("shard")

    centroids = _compute_centroids(docs, clusters, width).join(shard_counts, "crowd")
    centroids = centroids.withColumn(
        "number", explode(sequence(lit(0), col("shards") - 1))
    )
    salted_members = clusters.join(shard_counts, "crowd")
    salted_members = salted_members.withColumn(
        "number", pmod(xxhash64("doc_id"), "shards")
    )
    clique_members = staged(
        probe_shards(
            centroids.select(shard_key, "crowd", "centre"),
            docs.join(
                materialize_ids(salted_members.select(shard_key, "doc_id", "copies")),
                "doc_id",
            ),
            partial(_match_to_centroids, threshold=threshold, width=width),
            "doc_id long, copies long, crowd long",
        )
    )
    totals = clique_members.groupBy("crowd").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("all")
    )
    edge_count = (col("all") - col("copies")).alias("links")
    return staged(
        join_on(clique_members, totals, ["crowd"]).select("doc_id", "root", edge_count)
    )


def is_clique_member(
    shingles: np.ndarray, centroid: np.ndarray, threshold: float
) -> bool:
    """Return whether a shingle set belongs to the centroid's clique. The bound is exclusive."""
    num_common = len(np.intersect1d(shingles, centroid, assume_unique=True))
    num_missing = len(centroid) - num_common
    num_extra = len(shingles) - num_common
    return len(centroid) - 2 * num_missing > threshold * (len(centroid) + 2 * num_extra)


def _group_overlapping_buckets(bucket_members: DataFrame) -> DataFrame:
    """Merge buckets that share a set, returning one row per set with its cluster id (``crowd``)."""
    sets = bucket_members.groupBy("doc_id", "copies").agg(
        collect_list("bucket").alias("buckets")
    )
    sets = staged(sets.withColumn("node", array_min("buckets")))
    components = connected_components(
        sets.select("node", explode("buckets")).toDF("a", "b")
    )
    return sets.join(components, "node").select(
        "doc_id", "copies", col("component").alias("crowd")
    )


def _compute_centroids(docs: DataFrame, clusters: DataFrame, width: int) -> DataFrame:
    def select_majority_shingles(batches: Batches) -> Iterator[Columns]:
        for cluster in split_batches_by_key(
            align_batches_to_groups(batches, "crowd"), "crowd"
        ):
            chunks = (
                compute_shingle_sets(chunk["text"], width)
                for chunk in split_text_batches([cluster])
            )
            all_shingles = np.concatenate(
                [shingles for chunk in chunks for shingles in chunk]
            )
            shingles, counts = np.unique(all_shingles, return_counts=True)
            yield [
                cluster["crowd"][:1],
                [shingles[2 * counts > len(cluster)].tobytes()],
            ]

    row_num = row_number().over(
        Window.partitionBy("crowd").orderBy(lot("doc_id"), "doc_id")
    )
    sample_ids = clusters.select("doc_id", "crowd", row_num.alias("place")).filter(
        col("place") <= _CENTROID_SAMPLE_SIZE
    )
    sample_docs = docs.join(materialize_ids(sample_ids), "doc_id").repartition("crowd")
    return map_arrow_batches(
        sample_docs.sortWithinPartitions("crowd"),
        select_majority_shingles,
        "crowd long, centre binary",
    )


def _match_to_centroids(
    stored: pa.RecordBatch, probes: Batches, threshold: float, width: int
) -> Iterator[Columns]:
    cluster_id = stored["crowd"][0].as_py()
    centroid = np.frombuffer(stored["centre"][0].as_py(), np.uint64)
    for batch in split_text_batches(probes):
        shingle_sets = compute_shingle_sets(batch["text"], width)
        matches = batch.filter(
            [
                is_clique_member(shingles, centroid, threshold)
                for shingles in shingle_sets
            ]
        )
        yield [matches["doc_id"], matches["copies"], np.full(len(matches), cluster_id)]
