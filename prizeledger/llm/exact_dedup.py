"""Exact deduplication of a corpus that grows by immutable snapshots.

Each batch is indexed once: its digests are grouped into exact buckets, and static binary fuse
filters are built over them. Later batches are prefiltered with those filters. Only the positives
are joined to the buckets, and only documents that then share a digest are compared byte for byte.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import groupby
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    translate,
    unhex,
    when,
    xxhash64,
)

from prizeledger.llm.batches import (
    Batches,
    Columns,
    map_arrow_batches,
    probe_shards,
    split_batches_by_key,
)
from prizeledger.llm.corpus import (
    deduplicate_by_doc_id,
    staged,
    materialize_ids,
    select_id_and_text,
)
from prizeledger.llm.fuse_filter import FuseFilter
from prizeledger.operators.skew import join_on
from prizeledger.sources.folders import create_temp_folder

ColumnTransform = Callable[[Column], Column]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as 32 bytes."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class Snapshot:
    """An immutable batch of documents and the folder that stores its index.

    The index has three tables: ``members`` (digest per document), ``buckets`` (document count per
    digest) and ``filters`` (one fuse filter per digest shard). It does not store any text.
    """

    docs: DataFrame
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named index table."""
        return self.docs.sparkSession.read.parquet(f"{self.folder}/{name}")


def build_snapshot(
    docs: DataFrame,
    folder: str,
    normalize: ColumnTransform = ascii_lower,
    digest: ColumnTransform = sha256,
    shard_keys: int = 250_000,
) -> Snapshot:
    """Index a batch in a new folder. Each filter holds about ``shard_keys`` digests."""
    snapshot = Snapshot(deduplicate_by_doc_id(select_id_and_text(docs)), folder)
    members = snapshot.docs.select(
        "doc_id", digest(normalize(col("text"))).alias("digest")
    )
    members.write.parquet(f"{folder}/members")
    snapshot.table("members").groupBy("digest").count().write.parquet(
        f"{folder}/buckets"
    )

    def build_filters(batches: Batches) -> Iterator[Columns]:
        for shard, chunks in groupby(
            split_batches_by_key(batches, "shard"),
            lambda chunk: chunk["shard"][0].as_py(),
        ):
            fuse_filter = FuseFilter.of(
                np.concatenate([chunk["key"].to_numpy() for chunk in chunks])
            )
            yield [[value] for value in (shard, num_shards, *astuple(fuse_filter))]

    buckets = snapshot.table("buckets")
    num_shards = max(ceil(buckets.count() / shard_keys), 1)
    keys = _assign_shards(buckets, num_shards).drop("digest").repartition("shard")
    schema = "shard long, shards long, seed int, segment int, table binary"
    filters = map_arrow_batches(
        keys.sortWithinPartitions("shard"), build_filters, schema
    )
    filters.write.parquet(f"{folder}/filters")
    return snapshot


def prefilter_digests(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each ``digest`` that may be in the snapshot.

    There are no false negatives, and the false positive rate is 1 in 256.
    """

    def probe_filter(
        filter_batch: pa.RecordBatch, probe_batches: Batches
    ) -> Iterator[Columns]:
        fuse_filter = FuseFilter(
            **filter_batch.select(["seed", "segment", "table"]).to_pylist()[0]
        )
        for batch in probe_batches:
            yield [
                batch["digest"].filter(fuse_filter.may_hold(batch["key"].to_numpy()))
            ]

    filters = snapshot.table("filters")
    num_shards = filters.agg(F.max("shards")).first()[0] or 1
    return probe_shards(
        filters, _assign_shards(digests, num_shards), probe_filter, "digest binary"
    )


def deduplicate_batch(
    batch: Snapshot,
    previous_snapshots: Sequence[Snapshot],
    normalize: ColumnTransform = ascii_lower,
) -> DataFrame:
    """Return deduplication results for a new batch and for the earlier documents it affects.

    Returns ``doc_id``, ``digest``, ``keep_id`` (the largest id among identical texts across these
    snapshots) and ``group_size``. An id may occur in only one snapshot, and all snapshots must use
    the same normalization and digest. Different texts with colliding digests are not merged.
    """
    buckets = batch.table("buckets")
    shared_digests = buckets.filter(col("count") > 1).select("digest")
    for snapshot in previous_snapshots:
        matched = prefilter_digests(buckets, snapshot).join(
            snapshot.table("buckets"), "digest"
        )
        shared_digests = shared_digests.union(matched.select("digest"))
    shared_digests = staged(shared_digests.distinct())

    unique_docs = batch.table("members").join(shared_digests, "digest", "left_anti")
    unique_docs = unique_docs.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    results = _verify_duplicates(
        [batch, *previous_snapshots], shared_digests, normalize
    ).unionByName(unique_docs)
    return results.select("doc_id", "digest", "keep_id", "group_size")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: ColumnTransform = ascii_lower,
    digest: ColumnTransform = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for a whole table.

    The lower half of the id range is indexed first and the upper half is deduplicated against it;
    the result does not depend on the split. Among identical texts, the largest id is kept.

    Null text is treated as empty, and long texts are compared in full. Null and duplicate ids are
    handled by ``corpus.deduplicate_by_doc_id``. Other columns are ignored, and empty input returns
    an empty result.
    """
    docs = select_id_and_text(docs)
    folder = create_temp_folder(docs.sparkSession, "snapshots")
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    is_older = col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2
    older = build_snapshot(docs.filter(is_older), f"{folder}/older", normalize, digest)
    newer = build_snapshot(docs.filter(~is_older), f"{folder}/newer", normalize, digest)

    results = deduplicate_batch(older, [], normalize).union(
        deduplicate_batch(newer, [older], normalize)
    )
    latest = results.groupBy("doc_id", "digest").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
    )
    return latest.withColumn("kept", col("doc_id") == col("keep_id"))


def _verify_duplicates(
    snapshots: Sequence[Snapshot], shared_digests: DataFrame, normalize: ColumnTransform
) -> DataFrame:
    """Return deduplication results for documents whose digest is in ``shared_digests``.

    Identical texts are aggregated map-side, so each text is shuffled once per task regardless of
    its number of copies. If a digest maps to a single text, the result is joined back on the digest
    alone. Only documents with a digest collision also need the text as a join key.
    """

    def filter_members(snapshot: Snapshot, digests: DataFrame) -> DataFrame:
        return snapshot.table("members").join(digests, "digest")

    def fetch_texts(digests: DataFrame) -> DataFrame:
        dfs = [
            snapshot.docs.join(
                materialize_ids(filter_members(snapshot, digests)), "doc_id"
            )
            for snapshot in snapshots
        ]
        return reduce(DataFrame.unionByName, dfs).withColumn(
            "text", normalize(col("text"))
        )

    def group_duplicates(docs: DataFrame) -> DataFrame:
        agg_exprs = F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        return docs.groupBy("digest", "text").agg(*agg_exprs)

    groups = staged(group_duplicates(fetch_texts(shared_digests)).drop("text"))
    all_members = reduce(
        DataFrame.unionByName, [snapshot.table("members") for snapshot in snapshots]
    )
    colliding_digests = (
        groups.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    if colliding_digests.isEmpty():
        return all_members.join(groups, "digest")
    colliding_docs = staged(fetch_texts(colliding_digests))
    by_text = join_on(
        colliding_docs, group_duplicates(colliding_docs), ["digest", "text"]
    ).drop("text")
    by_digest = join_on(
        all_members, groups.join(colliding_digests, "digest", "left_anti"), ["digest"]
    )
    return by_digest.unionByName(by_text)


def _assign_shards(digests: DataFrame, num_shards: int) -> DataFrame:
    key = xxhash64("digest")
    return digests.select(
        pmod(key, lit(num_shards)).alias("shard"), key.alias("key"), "digest"
    )
