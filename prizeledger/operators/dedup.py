"""Deduplicate staged payouts. This runs before cleaning, on the raw loaded values.

There are two passes: the first drops exact duplicates, and the second resolves conflicting
versions of a payout. A player's rows within a tournament are compared by a 64-bit content hash.
This keeps the denormalized name columns, more than half of a row's bytes, out of the shuffle
unless the caller selects them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lag,
    lit,
    lower,
    sha2,
    shiftright,
    struct,
    unhex,
    upper,
    when,
)

from prizeledger.functions.codes import UNKNOWN_COUNTRY, parse_team_flag
from prizeledger.functions.hashing import digest
from prizeledger.operators.ordering import with_running_sums
from prizeledger.operators.skew import (
    Transform,
    get_first_row_per_key,
    hot_key_condition,
    transform_per_group,
)
from prizeledger.schemas import PAYOUT_SCHEMA, PAYOUT_KEY
from prizeledger.sizing import repartition_if_large, shuffled_by

_NAMES = ("game_name", "tournament_name")

# Hot fingerprints are numbered in buckets of 2^18 row_seq values, which bounds the rows per task.
_BAND_BITS = 18


def count_exact_duplicates(payouts: DataFrame) -> DataFrame:
    """Return the first of each set of rows equal except for ``row_seq``, with a ``copies`` count."""
    value_columns = [
        name for name in payouts.columns if name not in ("row_seq", *_NAMES)
    ]
    return (
        payouts.groupBy(*value_columns, digest(*_NAMES))
        .agg(
            F.min("row_seq").alias("row_seq"),
            count("*").alias("copies"),
            *[any_value(name).alias(name) for name in _NAMES],
        )
        .select(*payouts.columns, "copies")
    )


def dedup_exact(payouts: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_seq``, keeping the row that was loaded first."""
    return _repartition_by_tournament(payouts, _drop_exact_duplicates)


def ranking_columns(sequence_column: str = "row_seq") -> list[Column]:
    """Return the columns that rank conflicting payout versions. Higher is better; nulls rank last."""
    return [
        coalesce("prize_usd", lit(-1)),
        upper("country_code") != UNKNOWN_COUNTRY,
        col("end_date"),
        parse_team_flag(),
        col(sequence_column),
    ]


def ranking_order() -> list[Column]:
    """Return ``ranking_columns`` as a sort order, best first."""
    return [column.desc_nulls_last() for column in ranking_columns()]


def deduplicate_by_rank(payouts: DataFrame) -> DataFrame:
    """Keep the best row by ``ranking_columns`` per tournament, player, game and stage."""
    return _repartition_by_tournament(payouts, best_versions)


def best_versions(payouts: DataFrame) -> DataFrame:
    """Like ``deduplicate_by_rank``, for input whose partitions are already small enough to sort."""
    # The last three columns never affect the ranking. Sorting by them prevents column pruning, so
    # callers that select different columns of the result still reuse one shuffle.
    order = [*ranking_order(), "country_code", "teamplay", "region_tag"]
    return get_first_row_per_key(payouts, PAYOUT_KEY, order)


def both_passes(
    payouts: DataFrame, keep_unnamed: bool = False, colocated: bool = False
) -> DataFrame:
    """Drop exact duplicates, then keep the best-ranked version of each payout.

    Unnamed roster slots (null ``player_id``) look like duplicates of one player and are merged,
    which loses their prize money. ``keep_unnamed`` exempts them from deduplication. Each pass
    pre-aggregates rows before shuffling by key; ``colocated`` assumes that every tournament fits
    in one task, so both passes can share a single sort.
    """
    if keep_unnamed:
        is_unnamed = isnull("player_id")
        named_payouts = both_passes(payouts.filter(~is_unnamed), colocated=colocated)
        return named_payouts.unionByName(payouts.filter(is_unnamed))
    if colocated:
        return _in_one_sort(payouts)
    return best_versions(
        _drop_exact_duplicates(repartition_if_large(payouts, "row_seq"))
    )


def deduplicate(payouts: DataFrame, keep_unnamed: bool = False) -> DataFrame:
    """Apply ``both_passes``, using a single shuffle for all but the hot tournaments."""
    dedup_fn = partial(both_passes, keep_unnamed=keep_unnamed)
    return transform_per_group(
        payouts, "tournament_id", dedup_fn, colocated=partial(dedup_fn, colocated=True)
    )


def deduplicate_and_count(payouts: DataFrame, keep_unnamed: bool = False) -> DataFrame:
    """Deduplicate and add ``key_rows``, the number of rows left per key, which should be one.

    The count reuses the partitioning from deduplication, so it needs no extra shuffle.
    Unnamed slots retained by ``keep_unnamed`` have no key and get a null count.
    """
    is_exempt = isnull("player_id") & lit(keep_unnamed)
    rows_per_key = count("*").over(Window.partitionBy(*PAYOUT_KEY))

    def dedup_with_counts(df: DataFrame, colocated: bool = False) -> DataFrame:
        deduplicated = both_passes(df.filter(~is_exempt), colocated=colocated)
        with_counts = deduplicated.withColumn("key_rows", rows_per_key)
        return with_counts.unionByName(df.filter(is_exempt), allowMissingColumns=True)

    return transform_per_group(
        payouts,
        "tournament_id",
        dedup_with_counts,
        colocated=partial(dedup_with_counts, colocated=True),
    )


def _drop_exact_duplicates(payouts: DataFrame) -> DataFrame:
    return count_exact_duplicates(payouts).select(payouts.columns)


def _repartition_by_tournament(payouts: DataFrame, dedup_fn: Transform) -> DataFrame:
    """Repartition, then apply ``dedup_fn``, which would otherwise sort a whole file split per task."""
    return transform_per_group(
        payouts,
        "tournament_id",
        spread=lambda df: dedup_fn(repartition_if_large(df, "row_seq")),
        colocated=lambda df: dedup_fn(shuffled_by(df, "tournament_id")),
    )


def _in_one_sort(payouts: DataFrame) -> DataFrame:
    """Run both deduplication passes with a single sort by key and content hash.

    In that order, exact duplicates follow their first occurrence and conflicting versions are
    adjacent. Most rows have no conflict, so their rank is never computed.
    """
    content_hash = col("content")
    player_id = col("player_id")
    window = Window.partitionBy("tournament_id").orderBy(
        *PAYOUT_KEY[1:], content_hash, "row_seq"
    )
    matches_previous, matches_next = (
        player_id.eqNullSafe(lag(player_id, offset).over(window)) for offset in (1, -1)
    )
    value_columns = [name for name in PAYOUT_SCHEMA.names if name not in _NAMES]
    return (
        payouts.withColumn("names", digest(*_NAMES))
        .transform(shuffled_by, "tournament_id")
        .withColumn("content", digest(*value_columns, "names"))
        .withColumns(
            {
                "previous": lag(content_hash).over(window),
                "has_rival": matches_previous | matches_next,
            }
        )
        .filter(~(col("has_rival") & content_hash.eqNullSafe(col("previous"))))
        .withColumn("rank", when(col("has_rival"), struct(*ranking_columns())))
        .withColumn("best", F.max("rank").over(Window.partitionBy(*PAYOUT_KEY)))
        .filter(col("rank").eqNullSafe(col("best")))
        .select(payouts.columns)
    )


def row_fingerprint(payouts: DataFrame) -> DataFrame:
    """Compute each row's ``fingerprint``: the SHA-256 of its non-null values, joined by '|'."""
    concatenated = concat_ws(
        "|", *[col(name).cast("string") for name in PAYOUT_SCHEMA.names]
    )
    return payouts.select("row_seq", sha2(concatenated, 256).alias("fingerprint"))


def number_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Add ``copy_no``, the row number within each fingerprint in load order.

    Hot fingerprints are detected first, so that all others need only a single shuffle.
    """
    # A binary fingerprint is half the size of its hex string, which shrinks the shuffle.
    binary_fingerprints = fingerprints.withColumn("fingerprint", unhex("fingerprint"))
    bucket = shiftright("row_seq", _BAND_BITS)
    is_hot = hot_key_condition(binary_fingerprints, "fingerprint")
    numbered = with_running_sums(
        binary_fingerprints,
        "fingerprint",
        "row_seq",
        bucket,
        {"copy_no": lit(1)},
        is_hot,
    )
    return numbered.withColumn("fingerprint", lower(F.hex("fingerprint")))
