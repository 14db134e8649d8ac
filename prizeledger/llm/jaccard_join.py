"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match in a band of their MinHash signatures share an LSH bucket. Large
   buckets are split into blocks, and each pair of blocks forms a *tile*, which bounds the size of
   the groups a task processes.
3. Within each tile, signatures are compared incrementally, and a pair is pruned as soon as its
   posterior probability of reaching the threshold falls below the tolerance.
4. Texts are fetched only for documents with a remaining candidate pair, to verify those pairs.

Pairs are never shuffled. A tile emits each document's link count and one document it is connected
to, which is enough to compute the counts and classes. Hot buckets skip redundant comparisons:
``jaccard_join`` skips pairs that are already proven links (see ``cliques``), and
``jaccard_classes`` skips all pairs that cannot change a class.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from prizeledger.llm import arrays, minhash
from prizeledger.llm.batches import (
    Batches,
    Columns,
    map_arrow_batches,
    map_text_column,
    split_batches_by_key,
    split_text_batches,
    align_batches_to_groups,
)
from prizeledger.llm.cliques import find_cliques
from prizeledger.llm.corpus import (
    deduplicate_by_doc_id,
    staged,
    materialize_ids,
    select_id_and_text,
)
from prizeledger.operators.components import connected_components
from prizeledger.operators.skew import join_on

# A row's side within its tile. Each row is paired with all later rows, except for left-left and
# right-right pairs. A block that is compared with itself has only _BOTH rows.
_LEFT, _BOTH, _RIGHT = range(3)
# For block sizing, a document with this many shingles counts as two empty documents.
_SHINGLES_PER_PLACE = 500
# Buckets with more blocks than this are treated as hot buckets.
_FEW_BLOCKS = 2
_PAIRS_AT_ONCE = 50_000


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tolerance: float = 1e-6,
    block_size: int = 1_000,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets (see
    ``minhash.compute_shingle_sets``) reaches the threshold; exact duplicates are linked too. A
    class is a connected component of the links, identified by its smallest id. There are no false
    positives. With the defaults, a pair exactly at the threshold is missed about once in a million
    times, and more similar pairs far less often. The LSH bands suit thresholds of 0.7 and above.

    Null, empty and blank texts are duplicates of each other, and long texts are not truncated. Null
    and duplicate ids are handled by ``corpus.deduplicate_by_doc_id``. Other columns are ignored,
    and empty input returns an empty result.
    """
    corpus = _sketch_corpus(docs, threshold, width, tolerance)
    buckets = corpus.shared_buckets(block_size)
    hot_buckets = buckets.filter(col("blocks") > _FEW_BLOCKS)
    if hot_buckets.isEmpty():
        links = corpus.links(_build_all_pair_tiles(corpus.members(buckets)))
    else:
        hot_members = staged(corpus.members(hot_buckets))
        other_members = corpus.members(buckets.filter(col("blocks") <= _FEW_BLOCKS))
        clique_links = find_cliques(corpus.docs, hot_members, threshold, width)
        hot_members, other_members = (
            _with_class_ids(sets, clique_links.drop("links"))
            for sets in (hot_members, other_members)
        )
        tiles = _build_cross_class_tiles(hot_members, block_size).unionByName(
            _build_all_pair_tiles(other_members)
        )
        links = corpus.links(tiles).unionByName(clique_links)

    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    results = _with_class_ids(
        corpus.sets.join(link_counts, "doc_id", "left"), _find_component_roots(links)
    )
    return corpus.for_all_copies(
        results.withColumn("n_links", n_links), "class_id", "n_links"
    )


def jaccard_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tolerance: float = 1e-6,
    block_size: int = 1_000,
) -> DataFrame:
    """Return each ``doc_id`` with the same ``class_id`` as ``jaccard_join``, including edge cases.

    The cost of a large cluster of near-duplicates is linear in its size rather than quadratic. The
    first pass compares each block only with itself and adjacent blocks, which connects such a
    cluster. The second compares the sets outside their bucket's largest class with the whole
    bucket. Every skipped pair is already in the same class.
    """
    corpus = _sketch_corpus(docs, threshold, width, tolerance)
    buckets = corpus.shared_buckets(block_size)
    block_id = _hash_block_id("blocks")
    adjacent_range = greatest(block_id - 1, lit(0)), F.least(
        block_id + 1, col("blocks") - 1
    )
    roots = _find_component_roots(
        corpus.links(
            _replicate_to_tiles(corpus.members(buckets), block_id, *adjacent_range)
        )
    )

    hot_buckets = buckets.filter(col("blocks") > _FEW_BLOCKS)
    if not hot_buckets.isEmpty():
        members = staged(_with_class_ids(corpus.members(hot_buckets), roots))
        links = corpus.links(_build_cross_class_tiles(members, block_size))
        if not links.isEmpty():
            roots = _find_component_roots(roots.unionByName(links.drop("links")))
    return corpus.for_all_copies(_with_class_ids(corpus.sets, roots), "class_id")


@dataclass(frozen=True)
class _SketchedCorpus:
    """Documents, their sketches, and the distinct shingle ``sets`` keyed by smallest ``doc_id``."""

    docs: DataFrame
    sketches: DataFrame
    sets: DataFrame
    threshold: float
    width: int
    least: list[int]

    def shared_buckets(self, block_size: int) -> DataFrame:
        """Return each ``bucket`` that contains more than one set, with its number of ``blocks``."""
        bucket_sizes = self._banded().groupBy("bucket")
        bucket_sizes = bucket_sizes.agg(
            count("*").alias("sets"), _num_blocks(block_size).alias("blocks")
        )
        return staged(bucket_sizes.filter(col("sets") > 1).drop("sets"))

    def members(self, buckets: DataFrame) -> DataFrame:
        """Return one row per bucket and set, with each set initially in its own class."""
        memberships = self._banded().drop("size").join(buckets, "bucket")
        sets = memberships.join(self.sets.drop("digest"), "doc_id")
        return sets.withColumn("class_id", col("doc_id"))

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return, per tile, each ``doc_id`` with cross-class ``links`` and its local ``root``."""
        prune = partial(_prune_tiles, least=self.least)
        candidates = staged(map_arrow_batches(_by_tile(tiles), prune, tiles.schema))
        candidate_docs = self.docs.join(
            materialize_ids(candidates.select("doc_id").distinct()), "doc_id"
        )
        verify = partial(
            _verify_pairs, least=self.least, threshold=self.threshold, width=self.width
        )
        schema = "doc_id long, root long, links long"
        return staged(
            map_arrow_batches(
                _by_tile(candidates.join(candidate_docs, "doc_id")), verify, schema
            )
        )

    def for_all_copies(self, results: DataFrame, *columns: str) -> DataFrame:
        """Join the given per-set result columns back to every document with that shingle set."""
        return self.sketches.join(results.drop("doc_id"), "digest").select(
            "doc_id", *columns
        )

    def _banded(self) -> DataFrame:
        band_bytes = minhash.HASHES_PER_BAND * minhash.SIGNATURE_DTYPE.itemsize
        band = explode(sequence(lit(0), lit(minhash.NUM_BANDS - 1))).alias("band")
        band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
        bucket = xxhash64("band", band_values).alias("bucket")
        return self.sets.select("*", band).select("doc_id", "size", "band", bucket)


def _sketch_corpus(
    docs: DataFrame, threshold: float, width: int, tolerance: float
) -> _SketchedCorpus:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    docs = deduplicate_by_doc_id(select_id_and_text(docs))

    def compute_sketches(texts: pa.Array) -> Columns:
        sets = minhash.compute_shingle_sets(texts, width)
        return [
            list(map(func, sets))
            for func in (xxhash.xxh3_128_digest, len, minhash.signature)
        ]

    sketches = staged(
        map_text_column(
            docs, compute_sketches, "digest binary, size int, signature binary"
        )
    )
    distinct_sets = sketches.groupBy("digest", "size", "signature").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    min_matches = minhash.compute_min_matches(threshold, tolerance)
    return _SketchedCorpus(
        docs, sketches, staged(distinct_sets), threshold, width, min_matches
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with the smallest id in its connected component as ``root``."""
    components = connected_components(links.select("doc_id", "root").toDF("a", "b"))
    return components.select("node", "component").toDF("doc_id", "root")


def _with_class_ids(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots, "doc_id", "left")
    return joined.withColumn("class_id", coalesce("root", "doc_id")).drop("root")


def _num_blocks(block_size: int, condition: Column | None = None) -> Column:
    """Return the number of blocks needed for a group's sets, optionally filtered by ``condition``."""
    size = col("size") if condition is None else when(condition, col("size"))
    total_weight = count(size) + F.sum(size) / _SHINGLES_PER_PLACE
    return F.least(count(size), ceil(total_weight / block_size))


def _hash_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks_col)


def _replicate_to_tiles(
    members: DataFrame, block_id: Column, first: Column, last: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing its block with blocks ``first`` to ``last``."""
    other_block_id = col("other")
    tile = xxhash64(
        "bucket", F.least(block_id, other_block_id), greatest(block_id, other_block_id)
    ).alias("tile")
    side = (
        when(block_id < other_block_id, _LEFT)
        .when(block_id > other_block_id, _RIGHT)
        .otherwise(_BOTH)
        .alias("part")
    )
    replicated = members.withColumn("other", explode(sequence(first, last)))
    return replicated.select(
        tile, "band", side, "doc_id", "class_id", "size", "signature", "copies"
    )


def _build_all_pair_tiles(members: DataFrame) -> DataFrame:
    return _replicate_to_tiles(
        members, _hash_block_id("blocks"), lit(0), col("blocks") - 1
    )


def _build_cross_class_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles for all pairs that include a minority set (outside its bucket's largest class)."""
    class_sizes = members.groupBy("bucket", "class_id").count()
    largest_class = F.max(struct("count", "class_id"))["class_id"].alias("largest")
    bucket_stats = class_sizes.groupBy("bucket").agg(
        largest_class, count("*").alias("classes")
    )
    members = join_on(members, bucket_stats.filter(col("classes") > 1), ["bucket"])

    is_minority = col("class_id") != col("largest")
    block_counts = members.groupBy("bucket").agg(
        _num_blocks(block_size, is_minority).alias("strays"),
        _num_blocks(block_size, ~is_minority).alias("others"),
    )
    # Minority blocks ("strays") are numbered first and paired with every block in the bucket.
    # The remaining blocks are paired only with minority blocks.
    block_id = when(is_minority, _hash_block_id("strays")).otherwise(
        col("strays") + _hash_block_id("others")
    )
    last_block_id = col("strays") + when(is_minority, col("others")).otherwise(0) - 1
    return _replicate_to_tiles(
        members.join(staged(block_counts), "bucket"), block_id, lit(0), last_block_id
    )


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile", "part", "doc_id")


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, least: list[int]
) -> Iterator[np.ndarray]:
    """Yield chunks of cross-class pairs that pass the Bayesian test. Tiles must be complete."""
    sides, bands, class_ids = (
        tiles[name].to_numpy() for name in ("part", "band", "class_id")
    )
    signature_bytes, _ = arrays.to_byte_buffer(tiles["signature"])
    signatures = signature_bytes.view(minhash.SIGNATURE_DTYPE).reshape(len(tiles), -1)
    tile_offsets = arrays.find_run_offsets(tiles["tile"].to_numpy())
    tile_sizes = np.diff(tile_offsets)
    row_indices = np.arange(len(tiles))
    left_ends = tile_offsets[:-1] + np.add.reduceat(
        sides == _LEFT, tile_offsets[:-1], dtype=np.int64
    )
    pair_starts = np.maximum(row_indices + 1, left_ends.repeat(tile_sizes))
    pair_counts = np.where(
        sides == _RIGHT, 0, tile_offsets[1:].repeat(tile_sizes) - pair_starts
    )
    for start, end in arrays.chunk_by_weight(pair_counts, _PAIRS_AT_ONCE):
        counts = pair_counts[start:end]
        left = row_indices[start:end].repeat(counts)
        right = arrays.concat_ranges(pair_starts[start:end], counts)
        is_cross_class = class_ids[left] != class_ids[right]
        pairs = np.column_stack([left[is_cross_class], right[is_cross_class]])
        yield minhash.filter_candidate_pairs(signatures, bands, pairs, least)


def _prune_tiles(batches: Batches, least: list[int]) -> Iterator[Columns]:
    for tiles in align_batches_to_groups(batches, "tile"):
        has_pair = np.zeros(len(tiles), bool)
        for pairs in _iter_candidate_pairs(tiles, least):
            has_pair[pairs] = True
        yield tiles.filter(has_pair).columns


def _verify_pairs(
    batches: Batches, least: list[int], threshold: float, width: int
) -> Iterator[Columns]:
    def compute_tile_links(tile: pa.RecordBatch) -> np.ndarray:
        set_chunks = (
            minhash.compute_shingle_sets(batch["text"], width)
            for batch in split_text_batches([tile])
        )
        sets = [shingles for chunk in set_chunks for shingles in chunk]
        pairs = np.concatenate(list(_iter_candidate_pairs(tile, least)))
        intersection_sizes = minhash.compute_intersection_sizes(sets, pairs)
        pairs = pairs[
            intersection_sizes
            / (tile["size"].to_numpy()[pairs].sum(axis=1) - intersection_sizes)
            >= threshold
        ]

        doc_ids = tile["doc_id"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(
            link_counts,
            pairs.ravel(),
            tile["copies"].to_numpy()[pairs[:, ::-1]].ravel(),
        )
        return np.stack(
            [doc_ids, doc_ids[_find_local_roots(len(tile), pairs)], link_counts]
        )[:, link_counts > 0]

    for tiles in align_batches_to_groups(batches, "tile"):
        yield np.concatenate(
            [
                compute_tile_links(tile)
                for tile in split_batches_by_key([tiles], "tile")
            ],
            axis=1,
        )


def _find_local_roots(size: int, pairs: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(size)
    while len(pairs := pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]):
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=1), pair_roots.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
