"""Transformations for the streaming jobs. Each works on both streaming and batch DataFrames.

Results can arrive months late and none may be dropped, so there are no watermarks. To compensate,
state is limited to a few fixed-size values per key, and no output depends on arrival order.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from prizeledger.defaults import AS_OF, PERIOD_DAYS, TOLERANCE
from prizeledger.functions.hashing import row_hash_128
from prizeledger.functions.money import (
    money_difference,
    equal_share,
    exceeds_pool_tolerance,
    null_if_zero,
    money_ratio,
    record_prize_amount,
    total,
)
from prizeledger.functions.periods import is_recent
from prizeledger.operators import allocation, cleaning, dedup, views
from prizeledger.operators.skew import drop_repeats
from prizeledger.schemas import PAYOUT_SCHEMA, PAYOUT_KEY, TEAM_KEY
from prizeledger.sources import payloads


def validate_responses(responses: DataFrame) -> DataFrame:
    """Filter to result endpoints and add a failure ``reason``, which is null for valid responses."""
    results_df = responses.filter(col("endpoint").isin(*payloads.RESULT_ENDPOINTS))
    return results_df.withColumn("reason", payloads.get_failure_reason())


def aggregate_request_states(validated_responses: DataFrame) -> DataFrame:
    """Return the response count, failure count and latest valid body for each request."""
    is_valid = isnull("reason")
    response_states_df = validated_responses.select(
        "endpoint",
        "request_key",
        lit(1).alias("responses"),
        (~is_valid).cast("int").alias("failures"),
        when(is_valid, col("response_id")).alias("current_response_id"),
        when(is_valid, payloads.record_count()).alias("record_count"),
        when(is_valid, col("body")).alias("body"),
    )
    return merge_request_states(response_states_df)


def merge_request_states(states: DataFrame) -> DataFrame:
    """Merge ``aggregate_request_states`` outputs computed over disjoint sets of responses."""
    return states.groupBy("endpoint", "request_key").agg(
        F.sum("responses").alias("responses"),
        F.sum("failures").alias("failures"),
        F.max("current_response_id").alias("current_response_id"),
        max_by("record_count", "current_response_id").alias("record_count"),
        max_by("body", "current_response_id").alias("body"),
    )


def clean_updates(updates: DataFrame, games: DataFrame) -> DataFrame:
    """Drop updates with a null ``tournament_id``, normalize values and look up the game name."""
    valid_df = updates.filter(isnotnull("tournament_id")).drop(
        "pulled_at", "game_name", "tournament_name", "region_tag", "stage_tag"
    )
    return views.add_game_name(cleaning.normalize_payouts(valid_df), games)


def best_payouts(updates: DataFrame) -> DataFrame:
    """Return the highest-ranked update per payout key, using the batch deduplication ranking."""
    value_cols = ["end_date", "country_code", "prize_usd", "teamplay"]
    best_update = max_by(
        struct("update_id", *value_cols), struct(*dedup.ranking_columns("update_id"))
    )
    deduplicated_df = (
        updates.groupBy(*PAYOUT_KEY)
        .agg(best_update.alias("best"))
        .select(*PAYOUT_KEY, "best.*")
    )
    return deduplicated_df.select("update_id", *PAYOUT_KEY, *value_cols)


def team_shares(team_results: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return each team's highest prize, player counts and per-player share.

    The two streams are unioned and aggregated. A stream-stream join would keep every row of both
    in state indefinitely, whereas this keeps three numbers per team.
    """
    result_struct = struct(
        record_prize_amount().alias("team_prize"),
        allocation.unknown_players().alias("unknown_players"),
    )
    unioned_df = team_results.select(
        *TEAM_KEY, result_struct.alias("result")
    ).unionByName(rosters.select(*TEAM_KEY), allowMissingColumns=True)
    team_size = col("known_players") + col("result.unknown_players")
    return (
        unioned_df.groupBy(*TEAM_KEY)
        .agg(
            F.max("result").alias("result"),
            count_if(isnull("result")).alias("known_players"),
        )
        .filter(isnotnull("result"))
        .select(
            *TEAM_KEY,
            "result.team_prize",
            "known_players",
            "result.unknown_players",
            equal_share("result.team_prize", team_size).alias("share_usd"),
        )
    )


def aggregate_sliding_prizes(
    payouts: DataFrame, days: int = PERIOD_DAYS, slide_days: int = 30
) -> DataFrame:
    """Count and sum payouts per game over ``days``-day windows starting every ``slide_days`` days.

    Exact duplicates are counted once; the state stores a hash of each row rather than the full
    row. Windows are computed in days since 1970-01-01, so they ignore the session time zone.
    """
    if not 0 < slide_days <= days:
        raise ValueError("The slide must be above zero and no longer than the window.")
    digest_cols = dict(
        zip(("digest_1", "digest_2"), row_hash_128(*PAYOUT_SCHEMA.names))
    )
    epoch_day = unix_date("end_date")
    window_starts = sequence(
        epoch_day - pmod(epoch_day, slide_days), epoch_day - days + 1, lit(-slide_days)
    )
    return (
        payouts.dropna(subset=["tournament_id", "end_date"])
        .withColumns(digest_cols)
        .select("game_id", "end_date", "prize_usd", *digest_cols)
        .transform(drop_repeats, list(digest_cols))
        .withColumn("start", explode(window_starts))
        .groupBy(
            "game_id",
            date_from_unix_date("start").alias("window_start"),
            date_from_unix_date(col("start") + days).alias("window_end"),
        )
        .agg(count("*").alias("payouts"), total().alias("prize_usd"))
    )


def reconcile_pulls(
    updates: DataFrame, pools: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare each pull's running prize total to the published pool; set ``alert`` on a mismatch."""
    return (
        updates.filter(isnotnull("tournament_id"))
        .select("update_id", "tournament_id", "pulled_at", "prize_usd")
        .transform(drop_repeats, ["update_id"])
        .groupBy("tournament_id", "pulled_at")
        .agg(
            F.min("update_id").alias("first_update_id"),
            total(null_if_zero()).alias("prize_players"),
        )
        .join(pools, "tournament_id")
        .withColumn(
            "delta_pct",
            money_ratio(money_difference("prize_players", "pool_usd"), "pool_usd"),
        )
        .withColumn(
            "alert", exceeds_pool_tolerance("prize_players", "pool_usd", tolerance)
        )
    )


def country_activations(payouts: DataFrame) -> DataFrame:
    """Return the first and last date with a positive payout for each game and known country."""
    paid_df = payouts.filter(col("prize_usd") > 0).dropna(
        subset=["game_id", "end_date"]
    )
    return (
        views.filter_known_countries(cleaning.normalize_country(paid_df))
        .groupBy("game_id", "country_code")
        .agg(
            F.min("end_date").alias("first_paid"), F.max("end_date").alias("last_paid")
        )
    )


def flag_new_activations(
    activations: DataFrame, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Add ``newly_activated``, true if the first payout was at most ``days`` before ``as_of``."""
    return activations.withColumn(
        "newly_activated", is_recent("first_paid", as_of, days)
    )
