"""Mixing sources to target weights by subset-sum budget fitting.

Each source reaches its target with full passes over its documents plus one partial pass. The
partial pass is planned on a histogram of exact document lengths rather than on the documents: most
of the budget is allocated proportionally, to avoid length bias, and the remainder by a bounded
knapsack. Seeded sampling then selects the documents of each length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from prizeledger.llm.arrays import lengths_to_offsets
from prizeledger.llm.batches import (
    Batches,
    Columns,
    map_arrow_batches,
    split_batches_by_key,
    align_batches_to_groups,
)
from prizeledger.llm.corpus import (
    deduplicate_by_doc_id,
    lot,
    staged,
    materialize_ids,
    text_or_empty,
)
from prizeledger.operators.ordering import rank_all_rows, with_running_sums
from prizeledger.operators.skew import join_on

# Minimum share of a partial pass's budget, in words, that is reserved for the knapsack solver.
_KNAPSACK_RESERVE = 16_384


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the word count of each document.

    Words are delimited by ASCII whitespace, and a null text has size 0. Null and duplicate ids are
    handled by ``corpus.deduplicate_by_doc_id``; other columns are ignored.
    """
    docs = deduplicate_by_doc_id(
        docs.select("doc_id", col("source").cast("string"), text_or_empty())
    )
    word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return staged(docs.select("doc_id", "source", word_count.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, with nulls last.
    """
    ranked = rank_all_rows(
        sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[(col("place") - 1) % len(pattern)].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_passes: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``.

    A budget of ``budget_ratio`` times the corpus size is split across sources by weight. Each
    target is capped at ``max_passes`` times the source size, and the excess is redistributed. A
    source without a weight gets a target of 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = staged(join_on(totals, weights, ["source"], "left"))
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_passes

    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining = F.sum("source_size") * budget_ratio - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            break
        scale = next_scale
    return sources.select(
        "source", "source_size", least(cap, weight * scale).alias("target")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.5,
    max_passes: int = 2,
    seed: int = 0,
    band_docs: int = 100_000,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` to ``compute_word_counts`` output.

    ``weights`` has a ``weight`` per ``source``; a null source is treated like any other. Documents
    are never split and are included at most ``max_passes`` times, so a source misses its rounded
    target only when the knapsack finds no exact sum. Empty documents are never selected, and empty
    input gives empty output.

    The result depends on the seed, not on the partitioning. The planning task for a source receives
    one row per length, and documents of the same length are sampled in buckets of about
    ``band_docs`` rows.
    """
    targets = compute_source_targets(sizes, weights, budget_ratio, max_passes)
    histogram = join_on(sizes.groupBy("source", "size").count(), targets, ["source"])
    histogram = histogram.withColumn("key", xxhash64(lit(seed), "source"))

    def compute_quotas(batches: Batches) -> Iterator[Columns]:
        for group in split_batches_by_key(
            align_batches_to_groups(batches, "key"), "key"
        ):
            first_row = group[:1].to_pylist()[0]
            size = group["size"].to_numpy()
            count = group["count"].to_numpy()
            passes, remainder = divmod(
                round(first_row["target"]), max(first_row["source_size"], 1)
            )
            rng = np.random.default_rng(first_row["key"] % 2**64)
            yield [
                *group.columns,
                passes * (size > 0),
                fit_budget(size, count, remainder, rng),
            ]

    schema = (
        "source string, size long, count long, source_size long, target double, key long, "
        "passes long, quota long"
    )
    sorted_histogram = histogram.repartition("key").sortWithinPartitions("key", "size")
    quotas = staged(map_arrow_batches(sorted_histogram, compute_quotas, schema))

    sample_key = lot("doc_id", seed)
    candidates = join_on(
        sizes.select("doc_id", "source", "size"), quotas, ["source", "size"]
    )
    candidates = candidates.withColumns(
        {"length": struct("key", "size"), "lot": struct(sample_key, "doc_id")}
    )
    bucket = floor(sample_key * ceil(col("count") / band_docs))
    ranked = with_running_sums(candidates, "length", "lot", bucket, {"place": lit(1)})
    copies = col("passes") + (col("place") <= col("quota")).cast("long")
    base_columns = ["doc_id", "source", "size", "source_size", "target"]
    selected_size = copies * col("size")
    return ranked.select(
        *base_columns, copies.alias("copies"), selected_size.alias("taken")
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` in ``mix``, leaving its columns unchanged."""
    copies = materialize_ids(mix.filter(col("copies") > 0).select("doc_id", "copies"))
    rows = (
        deduplicate_by_doc_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(copies, "doc_id")
    )
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select for a total closest to ``budget``."""
    counts = counts * (sizes > 0)
    if not budget:
        return np.zeros_like(counts)
    offset, reserve = rng.random(), _KNAPSACK_RESERVE
    while True:
        # Round the quotas by systematic sampling so that rare lengths can also be selected.
        fraction = max(budget - reserve, 0) / (sizes @ counts)
        quotas = np.diff(
            np.floor(lengths_to_offsets(counts) * fraction + offset)
        ).astype(np.int64)
        remaining = budget - int(sizes @ quotas)
        if remaining >= min(budget, _KNAPSACK_RESERVE):
            return quotas + _solve_knapsack(sizes, counts - quotas, remaining, rng)
        reserve *= 2


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-size counts, bounded by ``counts``, whose total is closest to ``budget``.

    Ties go to the lower total.
    """
    items = []
    for index in np.flatnonzero((sizes < 2 * budget) & (counts > 0)):
        remaining = min(counts[index], 2 * budget // sizes[index])
        quantity = 1
        while remaining:
            items.append((index, min(quantity, remaining)))
            remaining = remaining - min(quantity, remaining)
            quantity = 2 * quantity

    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for item_index in rng.permutation(len(items)):
        index, quantity = items[item_index]
        item_size = sizes[index] * quantity
        new_sums = (
            np.flatnonzero(reachable[:-item_size] & ~reachable[item_size:]) + item_size
        )
        reachable[new_sums], backpointers[new_sums] = True, item_index
        if reachable[budget]:
            break

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        index, quantity = items[backpointers[total]]
        quotas[index] += quantity
        total -= sizes[index] * quantity
    return quotas
