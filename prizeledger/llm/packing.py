"""Packing documents into training sequences by bounded-space online best fit."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from prizeledger.llm.arrays import lengths_to_offsets, from_byte_buffer, concat_ranges
from prizeledger.llm.batches import (
    Batches,
    Columns,
    extend_schema,
    map_arrow_batches,
    split_batches_by_key,
    split_text_batches,
)
from prizeledger.llm.corpus import select_id_and_text
from prizeledger.llm.tokenizing import (
    ID_TYPE,
    PORTION_BYTES,
    encode,
    read_tokenizer_json,
)

SEQUENCE_LENGTH = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and
    ``ids`` as little-endian uint32 values. Every piece of a document except the last is full.

    All rows are processed, including duplicates (a mix repeats rows on purpose) and rows with a
    null id. A null or empty text produces only ``end_id``. Other columns are ignored, and empty
    input gives empty output.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_file)

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, PORTION_BYTES):
            ids, offsets = encode(tokenizer_json, batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece = concat_ranges(0, piece_counts)
            length = np.minimum(doc_lengths[row_idx] - piece * capacity, capacity)
            data = from_byte_buffer(ids, lengths_to_offsets(length) * ID_TYPE.itemsize)
            yield [batch["doc_id"].take(row_idx), piece, piece * capacity, length, data]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_arrow_batches(select_id_and_text(docs), chunk_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    expected: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = 4_096,
    stream_pieces: int = 16_384,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0.

    Pieces are hash-partitioned into streams of about ``stream_pieces``, and each stream is packed
    in one pass with at most ``open_bins`` sequences open. A stream is processed in buckets of about
    ``open_bins`` pieces, longest first, so that short pieces can fill gaps in bins that are still
    open. The ``expected`` piece count is only used to size the streams, so the document count is a
    good enough estimate and nothing has to be tokenized twice or persisted. If there are more
    streams than shuffle partitions, a task packs several streams sequentially.

    Ties are broken by ``doc_id`` and ``piece``, so the result is deterministic across partitionings
    and task retries. Other columns are passed through; existing columns named like the added ones
    are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_stream")
    num_streams = max(ceil(expected / stream_pieces), 1)
    buckets_per_stream = max(ceil(expected / num_streams / open_bins), 1)
    num_partitions = min(
        num_streams, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def pack_streams(batches: Batches) -> Iterator[Columns]:
        for stream_id, stream_batches in groupby(
            split_batches_by_key(batches, "_stream"), lambda batch: batch["_stream"][0]
        ):
            bins = OpenBins(capacity, open_bins)
            for batch in stream_batches:
                bin_id, offset = np.array(
                    [bins.place(n) for n in batch["length"].to_pylist()]
                ).T
                sequence_id = bin_id * num_streams + stream_id.as_py()
                yield [*batch.drop_columns("_stream").columns, sequence_id, offset]

    bucket = pmod(xxhash64("doc_id", "piece"), lit(num_streams * buckets_per_stream))
    sorted_pieces = (
        pieces.withColumn("_stream", (bucket % num_streams).cast("int"))
        .repartitionById(num_partitions, "_stream")
        .sortWithinPartitions("_stream", bucket, desc("length"), "doc_id", "piece")
    )
    return map_arrow_batches(
        sorted_pieces,
        pack_streams,
        extend_schema(pieces, "sequence_id long, offset long"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins, indexed by a bitset of their free space."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._spaces = self._open = self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, and return the bin id and the item's offset.

        If no open bin has room, open a new one, closing the fullest if needed to stay in the limit.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit into {self._capacity}."
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit_index(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._made
            self._made += 1
        if remaining := free_space - length:
            if self._open == self._limit:
                self._take(_lowest_set_bit_index(self._spaces))
            self._by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
