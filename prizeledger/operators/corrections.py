"""Apply the feed of late results and corrections to stored payouts.

A *pull* is all feed rows that share a tournament and a ``pulled_at``: a full snapshot of that
tournament's payouts. Rows may be redelivered under the same ``update_id``, and pulls may arrive
out of order.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from prizeledger.defaults import TOLERANCE
from prizeledger.functions.money import zero_if_null, recon_status, total
from prizeledger.functions.periods import month_start
from prizeledger.operators.dedup import deduplicate
from prizeledger.operators.quality import union_with_labels
from prizeledger.operators.reconcile import (
    clean_payouts,
    sum_payouts_by_tournament,
    get_published_prize_pools,
)
from prizeledger.operators.skew import get_first_row_per_key, join_on
from prizeledger.schemas import ID, TIMESTAMP, PAYOUT_SCHEMA, PAYOUT_KEY
from prizeledger.sources.tables import broadcast_if_small, checkpoint_to_storage

SUMMARY_CELL = ("month_start", "game_id", "country_code")
RESTATED_VALUES = ("end_date", "country_code", "prize_usd")

# About 100 MB as a hash table.
_MAX_BROADCAST_IDS = 2_000_000


class AffectedTournaments:
    """The tournaments referenced by a batch of updates.

    A daily batch references only a few, so their ids are broadcast and the stored table is
    filtered without a shuffle. For a larger batch, the table is shuffled by tournament.
    """

    def __init__(self, updates: DataFrame) -> None:
        ids = updates.select("tournament_id").dropna().distinct()
        self._ids = broadcast_if_small(ids, _MAX_BROADCAST_IDS)

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to an affected tournament."""
        return join_on(df, self._ids, ["tournament_id"], "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to an affected tournament."""
        return join_on(df, self._ids, ["tournament_id"], "left_anti")

    def replace(self, stored: DataFrame, pulls: DataFrame) -> DataFrame:
        """Return ``stored`` with the affected tournaments' rows replaced by ``pulls``."""
        return self.outside(stored).unionByName(pulls.select(stored.columns))


def to_feed_schema(payouts: DataFrame) -> DataFrame:
    """Convert loaded payouts to the feed schema, with a null ``update_id`` and ``pulled_at``.

    The null timestamp sorts them before any pull.
    """
    return payouts.select(
        lit(None).cast(ID).alias("update_id"),
        lit(None).cast(TIMESTAMP).alias("pulled_at"),
        *PAYOUT_SCHEMA.names,
    )


def filter_new_unique_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the first update for each key that is not already stored.

    As with a unique index, a key containing a null id never conflicts. Such rows are matched on
    ``update_id`` instead, which keeps redelivery idempotent.
    """
    has_key = isnotnull("tournament_id") & isnotnull("player_id") & isnotnull("game_id")
    first_updates = get_first_row_per_key(
        updates.filter(has_key), PAYOUT_KEY, ["update_id"]
    )
    null_key_updates = updates.filter(~has_key).distinct()
    existing = AffectedTournaments(updates).inside(stored.filter(has_key))
    return join_on(first_updates, existing, PAYOUT_KEY, "left_anti").unionByName(
        null_key_updates.join(stored.filter(~has_key), "update_id", "left_anti")
    )


def merge_corrections(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates, returning one row per key from its latest pull with the merge ``outcome``.

    Stored rows retain their ``pulled_at`` and are ranked alongside the updates, so a stale or
    replayed batch is a no-op. The merge is one aggregation; pass only the affected tournaments.
    """
    value_columns = [name for name in updates.columns if name not in PAYOUT_KEY]
    recency = struct("pulled_at", "prize_usd", "update_id")
    stored_values = when(col("side") == "stored", struct(*RESTATED_VALUES))
    outcome = (
        when(isnull("was"), "inserted")
        .when(col("was") == struct(*RESTATED_VALUES), "unchanged")
        .otherwise("updated")
    )
    return (
        union_with_labels("side", {"stored": stored, "update": updates})
        .filter(isnotnull("tournament_id"))
        .groupBy(*PAYOUT_KEY)
        .agg(
            max_by(struct(*value_columns), recency).alias("winner"),
            F.max(stored_values).alias("was"),
        )
        .select(*PAYOUT_KEY, "winner.*", "was")
        .select(*updates.columns, outcome.alias("outcome"))
    )


def get_latest_pulls(updates: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Return the distinct rows of each tournament's latest pull, with ``update_id`` as ``row_seq``.

    ``applied`` holds the output of earlier calls for the same tournaments. Including it means a
    stale pull never overwrites a newer one, and a pull may span several batches.
    """
    pulls = updates.filter(isnotnull("tournament_id")).withColumnRenamed(
        "update_id", "row_seq"
    )
    if applied is not None:
        pulls = pulls.unionByName(applied)
    latest = pulls.groupBy("tournament_id").agg(F.max("pulled_at").alias("pulled_at"))
    return join_on(
        pulls, latest, ["tournament_id", "pulled_at"], "left_semi"
    ).distinct()


def resolve_incoming_pulls(
    updates: DataFrame, applied: DataFrame
) -> tuple[AffectedTournaments, DataFrame]:
    """Return the affected tournaments and their latest pulls across ``updates`` and ``applied``."""
    affected = AffectedTournaments(updates)
    return affected, checkpoint_to_storage(
        get_latest_pulls(updates, affected.inside(applied))
    )


def build_replacement_report(
    before: DataFrame, pulls: DataFrame, affected: AffectedTournaments
) -> DataFrame:
    """Report the effect of ``AffectedTournaments.replace`` on each tournament.

    Includes the row counts before and after, and the number of players removed.
    """
    is_old = col("side") == "old"
    is_new = col("side") == "new"
    combined = union_with_labels(
        "side", {"old": before, "new": pulls.select(before.columns)}
    )
    is_repulled = bool_or(is_new)
    tournament_stats = (
        combined.filter(isnotnull("tournament_id"))
        .groupBy("tournament_id")
        .agg(
            is_repulled.alias("repulled"),
            count_if(is_old).alias("rows_before"),
            when(is_repulled, count_if(is_new))
            .otherwise(count("*"))
            .alias("rows_after"),
            when(is_repulled, total(where=is_new))
            .otherwise(total())
            .alias("prize_usd"),
        )
    )
    removed_counts = (
        affected.inside(combined.filter(isnotnull("player_id")))
        .groupBy("tournament_id", "player_id")
        .agg(bool_or(is_new).alias("stays"))
        .groupBy("tournament_id")
        .agg(count_if(~col("stays")).alias("players_removed"))
    )
    return tournament_stats.join(removed_counts, "tournament_id", "left").fillna(
        {"players_removed": 0}
    )


def correction_impact(
    staged: DataFrame,
    updates: DataFrame,
    tournaments: DataFrame,
    tolerance: Decimal = TOLERANCE,
    keep_unnamed: bool = False,
) -> DataFrame:
    """Compare each tournament's prize total and reconciliation status before and after its pull."""
    pulls = checkpoint_to_storage(get_latest_pulls(updates))
    before = sum_payouts_by_tournament(
        deduplicate(AffectedTournaments(pulls).inside(staged), keep_unnamed),
        "prize_before",
    )
    return (
        sum_payouts_by_tournament(deduplicate(pulls, keep_unnamed), "prize_after")
        .join(before, "tournament_id", "left")
        .join(get_published_prize_pools(tournaments), "tournament_id", "left")
        .select(
            "tournament_id",
            "pool_usd",
            "prize_before",
            "prize_after",
            recon_status("prize_before", "pool_usd", tolerance).alias("status_before"),
            recon_status("prize_after", "pool_usd", tolerance).alias("status_after"),
        )
    )


def monthly_summary(
    staged: DataFrame,
    tournaments: DataFrame,
    tolerance: Decimal = TOLERANCE,
    keep_unnamed: bool = False,
) -> DataFrame:
    """Aggregate cleaned payouts into a count and prize total per month, game and country."""
    return (
        clean_payouts(staged, tournaments, tolerance, keep_unnamed)
        .groupBy(month_start(), "game_id", "country_code")
        .agg(count("*").alias("payouts"), zero_if_null(total()).alias("prize_usd"))
    )


def restate_summary(
    summary: DataFrame, retracted: DataFrame, added: DataFrame
) -> DataFrame:
    """Update a summary incrementally: subtract ``retracted``, add ``added`` and drop empty cells.

    Every cleaning rule is scoped to a single tournament, so restating whole tournaments this way
    is equivalent to a full rebuild.
    """
    negated = retracted.withColumns(
        {name: -col(name) for name in ("payouts", "prize_usd")}
    )
    return (
        summary.unionByName(negated)
        .unionByName(added)
        .groupBy(*SUMMARY_CELL)
        .agg(F.sum("payouts").alias("payouts"), total().alias("prize_usd"))
        .filter(col("payouts") > 0)
    )


def diff_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the cells that differ between two summaries, treating a missing cell as 0."""
    summaries = {"before": before, "after": after}
    aggregations = [
        zero_if_null(sum_fn(when(col("side") == side, col(name)))).alias(
            f"{prefix}_{side}"
        )
        for name, prefix, sum_fn in (
            ("payouts", "payouts", F.sum),
            ("prize_usd", "prize", total),
        )
        for side in summaries
    ]
    cells = (
        union_with_labels("side", summaries).groupBy(*SUMMARY_CELL).agg(*aggregations)
    )
    return cells.filter(
        "payouts_before != payouts_after OR prize_before != prize_after"
    )
