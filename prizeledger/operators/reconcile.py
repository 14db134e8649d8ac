"""Reconcile the sum of each tournament's payouts against its published prize pool."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
)

from prizeledger.defaults import TOLERANCE
from prizeledger.functions.money import (
    money_difference,
    exceeds_pool_tolerance,
    null_if_zero,
    zero_if_null,
    money_ratio,
    total,
)
from prizeledger.operators.cleaning import normalize_payouts
from prizeledger.operators.dedup import both_passes
from prizeledger.operators.ordering import rank_all_rows
from prizeledger.operators.skew import join_on, transform_per_group
from prizeledger.schemas import PAYOUT_SCHEMA
from prizeledger.sources.tables import checkpoint_to_storage


def get_published_prize_pools(tournaments: DataFrame) -> DataFrame:
    """Return each staged tournament's ``pool_usd``, taken from the first row loaded for its ID."""
    prize_pool = min_by("total_usd_prize", "row_seq").alias("pool_usd")
    return (
        tournaments.filter(isnotnull("tournament_id"))
        .groupBy("tournament_id")
        .agg(prize_pool)
    )


def sum_payouts_by_tournament(
    payouts: DataFrame, name: str = "prize_players"
) -> DataFrame:
    """Sum player payouts per tournament. The sum is null if every prize is zero or null."""
    return payouts.groupBy("tournament_id").agg(total(null_if_zero()).alias(name))


def prize_recon(tournaments: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compare each cleaned tournament's prize pool with the sum of its deduplicated payouts."""
    delta = money_difference("prize_players", "total_usd_prize")
    return tournaments.join(
        sum_payouts_by_tournament(payouts), "tournament_id", "left"
    ).select(
        "tournament_id",
        "game_name",
        "tournament_name",
        col("total_usd_prize").alias("prize_tournament"),
        "prize_players",
        delta.alias("delta_abs"),
        money_ratio(delta, "total_usd_prize").alias("delta_pct"),
    )


def unreconciled(recon: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return ``prize_recon`` rows whose payouts differ from the pool by more than ``tolerance``."""
    return recon.filter(_is_flagged(tolerance))


def flag_unreconciled_payouts(
    staged_payouts: DataFrame,
    tournaments: DataFrame,
    tolerance: Decimal = TOLERANCE,
    keep_unnamed: bool = False,
) -> DataFrame:
    """Deduplicate and clean staged payouts, flagging those whose tournament is ``unreconciled``.

    Tournaments that are missing from ``tournaments``, have no prize pool or paid nothing cannot
    be checked and are not flagged. All steps share one shuffle by tournament; only hot keys need
    additional shuffles.
    """
    prize_pools = get_published_prize_pools(tournaments)
    is_unreconciled = exceeds_pool_tolerance(
        "prize_players", "pool_usd", tolerance
    ).alias("unreconciled")

    def deduplicate_and_clean(df: DataFrame, colocated: bool) -> DataFrame:
        return normalize_payouts(
            both_passes(df, keep_unnamed, colocated).select(PAYOUT_SCHEMA.names)
        )

    def flag_with_window(df: DataFrame) -> DataFrame:
        payout_total = F.sum("prize_usd").over(Window.partitionBy("tournament_id"))
        with_totals = deduplicate_and_clean(df, colocated=True).withColumn(
            "prize_players", payout_total
        )
        return with_totals.join(prize_pools, "tournament_id", "left").select(
            *PAYOUT_SCHEMA.names, is_unreconciled
        )

    def flag_with_join(df: DataFrame, broadcast: bool = False) -> DataFrame:
        payouts = deduplicate_and_clean(df, colocated=False)
        tournament_totals = sum_payouts_by_tournament(payouts).join(
            prize_pools, "tournament_id", "left"
        )
        flags = tournament_totals.select("tournament_id", is_unreconciled)
        return join_on(
            payouts, F.broadcast(flags) if broadcast else flags, ["tournament_id"]
        )

    keyed_payouts = staged_payouts.filter(isnotnull("tournament_id"))
    return transform_per_group(
        keyed_payouts,
        "tournament_id",
        flag_with_join,
        flag_with_window,
        partial(flag_with_join, broadcast=True),
    )


def filter_reconciled(flagged_payouts: DataFrame) -> DataFrame:
    """Keep the rows from ``flag_unreconciled_payouts`` that are not flagged, and drop the flag."""
    return flagged_payouts.filter(~col("unreconciled")).drop("unreconciled")


def clean_payouts(
    staged_payouts: DataFrame,
    tournaments: DataFrame,
    tolerance: Decimal = TOLERANCE,
    keep_unnamed: bool = False,
) -> DataFrame:
    """Deduplicate, clean and reconcile staged payouts into the fact table used by every KPI."""
    return filter_reconciled(
        flag_unreconciled_payouts(staged_payouts, tournaments, tolerance, keep_unnamed)
    )


def recon_triage(recon: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Rank unreconciled tournaments in ``place``, largest relative discrepancy first."""
    # Checkpoint because a global sort reads its input twice, once to sample the range boundaries.
    discrepancies = checkpoint_to_storage(unreconciled(recon, tolerance))
    ranked = rank_all_rows(discrepancies, [F.abs("delta_pct").desc(), "tournament_id"])
    return ranked.select("tournament_id", "place", *recon.drop("tournament_id").columns)


def recon_summary(
    recon: DataFrame, threshold_pcts: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Summarize the tournaments and prize money flagged at each percentage tolerance."""

    def summarize_threshold(threshold_pct: int) -> Column:
        is_flagged = _is_flagged(Decimal(threshold_pct) / 100)
        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            count("*").alias("tournaments"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & (col("delta_abs") > 0)).alias("overpaid"),
            try_divide(count_if(is_flagged), count("*")).alias("flagged_share"),
            zero_if_null(total("prize_players", where=is_flagged)).alias(
                "flagged_prize_usd"
            ),
        )

    return recon.agg(
        array(*map(summarize_threshold, threshold_pcts)).alias("tiles")
    ).select(inline("tiles"))


def _is_flagged(tolerance: Decimal) -> Column:
    return exceeds_pool_tolerance("prize_players", "prize_tournament", tolerance)
