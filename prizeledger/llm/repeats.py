"""Substring deduplication using a suffix order built from a prefix-free parse.

Suffixes only need to be sorted up to the repeat length, and only among phrases that end in the same
trigger (see ``prefix_free``). The work is therefore partitioned by trigger and done in two steps:

1. Sort the parse by fingerprint, without shuffling any text. A phrase with the same context as an
   earlier occurrence is a full duplicate, and a phrase with a unique trigger is new. This resolves
   nearly all of a corpus, however repetitive, using one row per phrase.
2. Where distinct contexts share a trigger, fetch the first occurrence of each. The suffix orders of
   their dictionary and their parse combine into the suffix order of the corpus, in which equal
   substrings are adjacent.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lag,
    lit,
    sequence,
    struct,
    substring,
)

from prizeledger.llm import arrays, prefix_free
from prizeledger.llm.batches import (
    Batches,
    Columns,
    map_arrow_batches,
    split_text_batches,
    align_batches_to_groups,
)
from prizeledger.llm.corpus import deduplicate_by_doc_id, staged, select_id_and_text
from prizeledger.operators.skew import join_on

_SPAN_SCHEMA = "doc_id long, start int, size int"
_SLICE_BYTES = 2**20

# Phrase state after map-side pre-aggregation of one corpus slice: unresolved, shares its trigger
# with other contexts, or known duplicate.
_OPEN, _CONTESTED, _REPEATED = range(3)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, hot_contexts: int = 100_000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings may overlap, never span documents, and are matched against the original input.
    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of UTF-8 bytes, and the ``kept``
    bytes, which may end in the middle of a character.

    Full contexts are compared by two 64-bit fingerprints, and partial matches by their bytes. To
    handle skew, a trigger with more than ``hot_contexts`` distinct contexts is distributed across
    the cluster by substring, with the same result.

    A null text is treated as empty, and texts shorter than ``length`` are unchanged. Long texts are
    parsed in slices. Null and duplicate ids are handled by ``corpus.deduplicate_by_doc_id``. Other
    columns are ignored, and empty input gives empty output.
    """
    prefix_free.max_trigger_width(length)
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    schema = f"key long, context long, {_SPAN_SCHEMA}, state byte"
    # Sort so that a retried task produces the same slices and emits the same rows.
    phrases = map_arrow_batches(
        docs.sortWithinPartitions("doc_id"),
        partial(_parse_batches, length=length),
        schema,
    )

    key_window = Window.partitionBy("key").orderBy("context", "doc_id", "start")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state, context = col("state"), col("context")
    is_repeated = (state == _REPEATED) | lag(context).over(key_window).eqNullSafe(
        context
    )
    shares_trigger = (state == _CONTESTED) | (
        F.min(context).over(full_window) != F.max(context).over(full_window)
    )
    flagged = staged(
        phrases.select(
            "doc_id",
            "start",
            "size",
            is_repeated.alias("repeated"),
            shares_trigger.alias("open"),
        )
        .filter(col("repeated") | col("open"))
        .drop("open")
    )

    candidate_docs = docs.join(
        _group_spans_by_document(flagged.filter(~col("repeated"))), "doc_id"
    )
    schema = "trigger long, doc_id long, start int, lead int, context binary"
    contexts = staged(
        map_arrow_batches(
            candidate_docs, partial(_extract_span_bytes, length=length), schema
        )
    )
    spans = flagged.filter("repeated").drop("repeated")
    spans = spans.unionByName(_find_repeated_spans(contexts, length, hot_contexts))

    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return map_arrow_batches(
        docs.join(_group_spans_by_document(spans), "doc_id", "left"),
        _remove_spans,
        schema,
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "size")).alias("spans")
    )


def _find_repeated_spans(
    contexts: DataFrame, length: int, hot_contexts: int
) -> DataFrame:
    def find_spans_in_batches(batches: Batches) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, "trigger"):
            rows = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            data, offsets = arrays.to_byte_buffer(rows["context"])
            trigger_offsets = rows["lead"].to_numpy()
            repeated_idx, start, end = prefix_free.find_repeated_spans(
                data, offsets, trigger_offsets, length
            )
            yield [
                rows["doc_id"].take(repeated_idx),
                rows["start"].to_numpy()[repeated_idx] + start,
                end - start,
            ]

    def find_spans_by_trigger(df: DataFrame) -> DataFrame:
        partitioned = df.repartition("trigger").sortWithinPartitions("trigger")
        return map_arrow_batches(partitioned, find_spans_in_batches, _SPAN_SCHEMA)

    hot_triggers = staged(
        contexts.groupBy("trigger").count().filter(col("count") > hot_contexts)
    )
    if hot_triggers.isEmpty():
        return find_spans_by_trigger(contexts)

    offset = explode(sequence(lit(0), F.length("context") - length)).alias("offset")
    substrings = contexts.join(hot_triggers, "trigger", "left_semi").select("*", offset)
    substrings = substrings.select(
        substring("context", col("offset") + 1, length).alias("string"),
        struct("doc_id", (col("start") + col("offset")).alias("start")).alias("place"),
    )
    first_occurrences = substrings.groupBy("string").agg(
        F.min("place").alias("earliest")
    )
    duplicates = join_on(substrings, first_occurrences, ["string"]).filter(
        col("place") > col("earliest")
    )
    hot_spans = duplicates.select("place.*", lit(length).alias("size"))
    return find_spans_by_trigger(
        contexts.join(hot_triggers, "trigger", "left_anti")
    ).unionByName(hot_spans)


def _parse_batches(batches: Batches, length: int) -> Iterator[Columns]:
    width = prefix_free.max_trigger_width(length)
    for batch in batches:
        batch_data, batch_offsets = arrays.to_byte_buffer(batch["text"])
        for slice_start in range(0, len(batch_data) - length + 1, _SLICE_BYTES):
            data = batch_data[slice_start : slice_start + _SLICE_BYTES + length - 1]
            offsets = np.clip(batch_offsets - slice_start, 0, len(data))
            text_idx, triggers, starts, ends = prefix_free.parse_phrases(
                data, offsets, length
            )
            hasher = arrays.SpanHasher(data)
            yield from _preaggregate_slice(
                hasher(triggers, triggers + width).view(np.int64),
                hasher(starts, ends).view(np.int64),
                batch["doc_id"].to_numpy()[text_idx],
                starts + slice_start - batch_offsets[text_idx],
                ends - starts,
            )


def _preaggregate_slice(
    trigger: np.ndarray,
    context: np.ndarray,
    doc_id: np.ndarray,
    start: np.ndarray,
    size: np.ndarray,
) -> Iterator[Columns]:
    """Deduplicate a slice map-side so that it shuffles at most two rows under any trigger key."""
    order = np.lexsort((start, doc_id, context, trigger))
    is_first = arrays.is_run_start(trigger[order], context[order])
    first = order[is_first]
    duplicates = np.sort(order[~is_first])

    # Two distinct contexts are enough to show that a trigger is shared. Any others only need to be
    # grouped with their own duplicates, so key them by context.
    is_extra = (
        arrays.concat_ranges(0, np.diff(arrays.find_run_offsets(trigger[first]))) >= 2
    )
    key = np.where(is_extra, context[first], trigger[first])
    state = np.where(is_extra, _CONTESTED, _OPEN)
    yield [key, context[first], doc_id[first], start[first], size[first], state]

    doc_id, start, end = _merge_spans(
        doc_id[duplicates], start[duplicates], start[duplicates] + size[duplicates]
    )
    salt = arrays.splitmix64((doc_id << 32 ^ start).view(np.uint64)).view(np.int64)
    yield [salt, salt, doc_id, start, end - start, np.full(len(doc_id), _REPEATED)]


def _merge_spans(
    group_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group.

    The input must be grouped by ``group_id`` and sorted by ``start``.
    """
    shift = np.cumsum(arrays.is_run_start(group_id)) << 32
    max_end = np.maximum.accumulate(end + shift)
    is_new_span = start + shift > np.append(0, max_end)[:-1]
    return (
        group_id[is_new_span],
        start[is_new_span],
        (max_end - shift)[np.roll(is_new_span, -1)],
    )


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and size of all ``spans`` in the batch."""
    row_idx = np.repeat(
        np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
    )
    spans = batch["spans"].flatten()
    return row_idx, spans.field("start").to_numpy(), spans.field("size").to_numpy()


def _extract_span_bytes(batches: Batches, length: int) -> Iterator[Columns]:
    width = prefix_free.max_trigger_width(length)
    for batch in batches:
        text, text_offsets = arrays.to_byte_buffer(batch["text"])
        spans = _flatten_spans(batch)
        for low, high in arrays.chunk_by_weight(spans[2], _SLICE_BYTES):
            row_idx, start, size = (column[low:high] for column in spans)
            data = text[arrays.concat_ranges(text_offsets[row_idx] + start, size)]
            offsets = arrays.lengths_to_offsets(size)
            triggers = prefix_free.find_triggers(data, length)
            trigger_starts = triggers[np.searchsorted(triggers, offsets[:-1])]
            trigger_hashes = arrays.SpanHasher(data)(
                trigger_starts, trigger_starts + width
            ).view(np.int64)
            contexts = arrays.from_byte_buffer(data, offsets)
            yield [
                trigger_hashes,
                batch["doc_id"].take(row_idx),
                start,
                trigger_starts - offsets[:-1],
                contexts,
            ]


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in split_text_batches(batches):
        data, offsets = arrays.to_byte_buffer(batch["text"])
        row_idx, start, size = _flatten_spans(batch)
        order = np.lexsort((start, row_idx))
        row_idx, start, end = _merge_spans(
            row_idx[order], start[order], (start + size)[order]
        )

        boundaries = np.column_stack([start, end]).ravel() + offsets[row_idx].repeat(2)
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        kept_bytes = arrays.from_byte_buffer(
            data[keep_mask],
            offsets - arrays.lengths_to_offsets(end - start)[span_offsets],
        )
        spans = pa.StructArray.from_arrays(
            [start.astype(np.int64), end], ["start", "end"]
        )
        removed_spans = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
        yield [batch["doc_id"], np.diff(offsets), removed_spans, kept_bytes]
