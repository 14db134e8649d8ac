"""Audits that explain how deduplication and reconciliation affect the staged payouts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    sha2,
    struct,
    trim,
    when,
)

from prizeledger.defaults import AS_OF, TOLERANCE, TRAILING_DAYS
from prizeledger.functions.codes import is_known_country, normalize_country_code
from prizeledger.functions.money import (
    exceeds_pool_tolerance,
    null_if_zero,
    zero_if_null,
    recon_status,
    total,
)
from prizeledger.functions.periods import is_recent, month_start
from prizeledger.operators.cleaning import deduplicate_listings
from prizeledger.operators.dedup import (
    ranking_order,
    best_versions,
    count_exact_duplicates,
    deduplicate,
)
from prizeledger.operators.reconcile import (
    sum_payouts_by_tournament,
    get_published_prize_pools,
)
from prizeledger.operators.skew import join_on, transform_per_group
from prizeledger.schemas import MONEY_SUM, PAYOUT_KEY
from prizeledger.sizing import repartition_if_large, shuffled_by
from prizeledger.sources.tables import checkpoint_to_storage

_MAX_BROADCAST_IDS = 1_000_000


def cleaning_waterfall(
    staged: DataFrame,
    tournaments: DataFrame,
    as_of: date = AS_OF,
    tolerance: Decimal = TOLERANCE,
    keep_unnamed: bool = False,
) -> DataFrame:
    """Report the rows, tournaments and prize money left after each step from load to reporting."""
    copies = col("copies")
    is_best = col("is_best")
    is_recent_best = is_best & is_recent("end_date", as_of, TRAILING_DAYS)
    subset_filters = {
        "distinct": copies > 0,
        "best": is_best,
        "recent": is_recent_best,
        "known": is_recent_best & is_known_country(normalize_country_code()),
    }
    is_dedup_exempt = isnull("player_id") & lit(keep_unnamed)
    versions = _count_row_versions(staged.filter(~is_dedup_exempt))
    exempt_rows = staged.filter(is_dedup_exempt).withColumns(
        {"copies": lit(1), "is_best": lit(True)}
    )
    tournament_totals = (
        versions.union(exempt_rows.select(versions.columns))
        .groupBy("tournament_id")
        .agg(
            F.sum(copies).alias("loaded_rows"),
            total(col("prize_usd") * copies).alias("loaded_usd"),
            *[
                count_if(condition).alias(f"{name}_rows")
                for name, condition in subset_filters.items()
            ],
            *[
                total(null_if_zero(), condition).alias(f"{name}_usd")
                for name, condition in subset_filters.items()
            ],
        )
    )

    has_tournament_id = isnotnull("tournament_id")
    is_reconciled = has_tournament_id & ~exceeds_pool_tolerance(
        "best_usd", "pool_usd", tolerance
    )
    steps = [
        _step_counts("loaded", "loaded", lit(True)),
        _step_counts("exact_copies", "distinct", lit(True)),
        _step_counts("best_rows", "best", lit(True)),
        _step_counts("with_tournament", "best", has_tournament_id),
        _step_counts("reconciled", "best", is_reconciled),
        _step_counts(f"last_{TRAILING_DAYS}_days", "recent", is_reconciled),
        _step_counts("known_country", "known", is_reconciled),
    ]
    previous_step = get("steps", greatest(col("position") - 1, lit(0)))
    return (
        tournament_totals.join(
            get_published_prize_pools(tournaments), "tournament_id", "left"
        )
        .agg(array(*steps).alias("steps"))
        .select("steps", posexplode("steps").alias("position", "step"))
        .select(
            (col("position") + 1).alias("step_no"),
            "step.*",
            (previous_step["row_count"] - col("step.row_count")).alias("rows_removed"),
        )
    )


def _count_row_versions(staged: DataFrame) -> DataFrame:
    """Return distinct rows with their count (``copies``) and ``is_best`` for each key's top row."""

    def flag_best_rows(rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*PAYOUT_KEY).orderBy(*ranking_order())
        )
        return count_exact_duplicates(shuffled_by(rows, "tournament_id")).withColumn(
            "is_best", row_number == 1
        )

    def append_best_rows(rows: DataFrame) -> DataFrame:
        """Append each key's best row with ``copies`` = 0, as a hot key is too large to rank."""
        versions = count_exact_duplicates(repartition_if_large(rows, "row_seq"))
        best_rows = best_versions(versions).withColumns(
            {"copies": lit(0), "is_best": lit(True)}
        )
        return versions.withColumn("is_best", lit(False)).unionByName(best_rows)

    return transform_per_group(
        staged, "tournament_id", spread=append_best_rows, colocated=flag_best_rows
    )


def _step_counts(name: str, column_prefix: str, tournament_filter: Column) -> Column:
    row_count = when(tournament_filter, col(f"{column_prefix}_rows"))
    return struct(
        lit(name).alias("step_name"),
        zero_if_null(F.sum(row_count)).alias("row_count"),
        count_if((row_count > 0) & isnotnull("tournament_id")).alias("tournaments"),
        zero_if_null(total(f"{column_prefix}_usd", where=tournament_filter)).alias(
            "prize_usd"
        ),
    )


def unknown_slot_loss(
    staged: DataFrame, tournaments: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare prize totals and reconciliation results with unnamed slots deduplicated and kept.

    Returns one row per tournament that has unnamed slots.
    """
    is_unnamed = isnull("player_id")
    slot_totals = checkpoint_to_storage(
        staged.filter(is_unnamed & isnotnull("tournament_id"))
        .groupBy("tournament_id")
        .agg(count("*").alias("slots_loaded"), total(null_if_zero()).alias("slot_usd"))
    )
    # Pre-filtering to the affected tournaments is only worthwhile as a broadcast join, which needs
    # no shuffle. Otherwise the inner join to the slot totals drops the other tournaments later.
    payouts = staged.filter(isnotnull("tournament_id"))
    if slot_totals.count() <= _MAX_BROADCAST_IDS:
        affected_ids = broadcast(slot_totals.select("tournament_id"))
        payouts = payouts.join(affected_ids, "tournament_id", "left_semi")
    deduplicated_totals = (
        deduplicate(payouts)
        .groupBy("tournament_id")
        .agg(
            count_if(is_unnamed).alias("slots_merged"),
            total(null_if_zero()).alias("prize_merged"),
            total(null_if_zero(), where=~is_unnamed).alias("named_usd"),
        )
    )
    prize_with_all_slots = coalesce(
        col("named_usd") + col("slot_usd"), "named_usd", "slot_usd"
    )
    return (
        deduplicated_totals.join(slot_totals, "tournament_id")
        .join(get_published_prize_pools(tournaments), "tournament_id", "left")
        .select(
            "tournament_id",
            "slots_loaded",
            "slots_merged",
            "prize_merged",
            prize_with_all_slots.cast(MONEY_SUM).alias("prize_kept"),
            exceeds_pool_tolerance("prize_merged", "pool_usd", tolerance).alias(
                "fails_merged"
            ),
            exceeds_pool_tolerance(prize_with_all_slots, "pool_usd", tolerance).alias(
                "fails_kept"
            ),
        )
    )


def find_listing_mismatches(staged: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Find tournaments whose payouts differ from the listing in denormalized date, game or name."""
    compared_fields = {
        "date": col("end_date"),
        "game": col("game_id"),
        "name": trim("tournament_name"),
    }
    field_columns = [value.alias(field) for field, value in compared_fields.items()]
    # Aggregate before joining: even a large tournament has few distinct combinations of values.
    versions = staged.groupBy("tournament_id", *field_columns).agg(
        count("*").alias("payouts")
    )
    listings = deduplicate_listings(tournaments).select(
        "tournament_id", struct(*field_columns).alias("listed")
    )

    def count_mismatches(field: str) -> Column:
        is_match = col(field).eqNullSafe(col("listed")[field])
        return F.sum(when(is_match, 0).otherwise(col("payouts"))).alias(
            f"{field}_mismatches"
        )

    return (
        join_on(versions, listings, ["tournament_id"])
        .groupBy("tournament_id")
        .agg(F.sum("payouts").alias("payouts"), *map(count_mismatches, compared_fields))
        .filter(greatest(*[f"{field}_mismatches" for field in compared_fields]) > 0)
    )


def reconcile_listings_by_month(
    listings: DataFrame, payouts: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return each listing's month and its ``recon_status`` against the deduplicated payouts."""
    status = recon_status("prize_players", "total_usd_prize", tolerance)
    listings_with_totals = listings.join(
        sum_payouts_by_tournament(payouts), "tournament_id", "left"
    )
    return listings_with_totals.select(
        "tournament_id", month_start(), status.alias("recon_status")
    )


def get_latest_reviewed_causes(reviews: DataFrame) -> DataFrame:
    """Return each tournament's ``reviewed_cause`` from its latest closed review."""
    latest_cause = max_by("cause", struct("reviewed_at", "review_id")).alias(
        "reviewed_cause"
    )
    return reviews.filter(isnotnull("cause")).groupBy("tournament_id").agg(latest_cause)


def unresolved_mismatches(
    statuses: DataFrame, reviews: DataFrame, target: float
) -> DataFrame:
    """Count flagged tournaments with no known cause per month; check their share is below target."""
    is_flagged = col("recon_status") == "flagged"
    is_unexplained = coalesce("reviewed_cause", lit("none")) == "none"
    return (
        statuses.join(get_latest_reviewed_causes(reviews), "tournament_id", "left")
        .groupBy("month_start")
        .agg(
            count("*").alias("tournaments"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & is_unexplained).alias("unresolved"),
        )
        .withColumn("unresolved_share", col("unresolved") / col("tournaments"))
        .withColumn("on_target", col("unresolved_share") < target)
    )


def audit_sample(
    statuses: DataFrame, per_stratum: int = 5, seed: str = "audit"
) -> DataFrame:
    """Draw a reproducible sample of ``reconcile_listings_by_month``, stratified by month and status.

    Tournaments are ranked by a hash of the seed and their id, so row order doesn't affect the sample.
    """
    stratum_key = ["month_start", "recon_status"]
    population = checkpoint_to_storage(statuses)
    sample_hash = sha2(
        concat(lit(f"{seed}:"), col("tournament_id").cast("string")), 256
    )
    sample_rank = F.row_number().over(
        Window.partitionBy(*stratum_key).orderBy(sample_hash)
    )
    sample = population.withColumn("draw_no", sample_rank).filter(
        col("draw_no") <= per_stratum
    )
    stratum_sizes = population.groupBy(stratum_key).agg(
        count("*").alias("stratum_size")
    )
    return join_on(sample, stratum_sizes, stratum_key).select(
        *population.columns, "stratum_size", "draw_no"
    )
