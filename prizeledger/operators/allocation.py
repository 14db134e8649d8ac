"""Convert solo and team results into one payout per player.

``events`` are tournaments with a numeric ``teamplay``: 0 or null is solo, anything else is a team
event. Their other columns are copied to each payout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from prizeledger.functions.codes import UNKNOWN_COUNTRY
from prizeledger.functions.money import equal_share, record_prize_amount, weighted_share
from prizeledger.operators.listings import tag_region_stage
from prizeledger.operators.skew import join_on
from prizeledger.schemas import ID, PAYOUT_SCHEMA, TEAM_KEY

# Generate slots in blocks so that an extreme count does not end up in a single array or task.
_SLOT_BLOCK_SIZE = 10_000


def unknown_players() -> Column:
    """Return a team result's number of unnamed roster slots; null and negative counts become 0."""
    return greatest("unknown_player_count", lit(0))


def build_solo_payouts(events: DataFrame, solo_results: DataFrame) -> DataFrame:
    """Return one payout per result record of a solo event."""
    solo_events = events.filter(coalesce("teamplay", lit(0)) == 0).withColumn(
        "teamplay", lit(0)
    )
    payouts = solo_results.select(
        "tournament_id",
        "player_id",
        "country_code",
        record_prize_amount().alias("prize_usd"),
    )
    return join_on(payouts, solo_events, ["tournament_id"])


def team_shares(team_results: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return each team result with its ``unknown_players`` and per-player ``prize_usd``.

    The share is rounded to cents and the remainder is not redistributed.
    """
    return _with_roster_stats(team_results, rosters).select(
        *TEAM_KEY, "unknown_players", "prize_usd"
    )


def expand_unknown_slots(shares: DataFrame) -> DataFrame:
    """Explode ``team_shares`` into one row per unnamed slot, with no player and unknown country."""
    remaining = sequence("unknown_players", lit(1), lit(-_SLOT_BLOCK_SIZE))
    block = array_repeat("prize_usd", least("remaining", lit(_SLOT_BLOCK_SIZE)))
    return (
        shares.filter(col("unknown_players") > 0)
        .withColumn("remaining", explode(remaining))
        # An explicit partition count stops Spark from coalescing these few rows into one partition.
        .repartition(
            shares.sparkSession.sparkContext.defaultParallelism, *TEAM_KEY, "remaining"
        )
        .select(
            *TEAM_KEY,
            lit(None).cast(ID).alias("player_id"),
            lit(UNKNOWN_COUNTRY).alias("country_code"),
            explode(block).alias("prize_usd"),
        )
    )


def split_team_prize(
    events: DataFrame, team_results: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Split each team's prize equally over its roster and its unnamed slots (``unknown_slot``)."""
    shares = team_shares(team_results, rosters)
    members = rosters.select(*TEAM_KEY, "player_id", "country_code")
    member_payouts = join_on(members, shares.drop("unknown_players"), TEAM_KEY)
    return _build_team_payouts(events, member_payouts, expand_unknown_slots(shares))


def weighted_team_split(
    events: DataFrame,
    team_results: DataFrame,
    rosters: DataFrame,
    roster_shares: DataFrame,
) -> DataFrame:
    """Split prizes like ``split_team_prize``, using published weights if available (``weighted``).

    Each player's latest weight is used. A team's weights apply if every member has one, none is
    negative and not all are zero. Its members then divide the sum of their equal shares by weight.
    Unnamed slots always keep an equal share.
    """
    member_key = [*TEAM_KEY, "player_id"]
    latest_weight = max_by("share_weight", "share_id").alias("weight")
    weights = (
        roster_shares.dropna(subset="player_id").groupBy(member_key).agg(latest_weight)
    )
    members = join_on(
        rosters.select(*member_key, "country_code"), weights, member_key, "left"
    )

    has_valid_weights = (count_if(col("weight") >= 0) == count("*")) & (
        F.sum("weight") > 0
    )
    total_weight = when(has_valid_weights, F.sum("weight")).alias("all_weights")
    shares = _with_roster_stats(team_results, members, total_weight)
    is_weighted = isnotnull("all_weights")
    weighted_prize = weighted_share(
        "amount", "known_players", "heads", "weight", "all_weights"
    )
    prize = when(is_weighted, weighted_prize).otherwise(col("prize_usd"))
    member_payouts = join_on(members, shares, TEAM_KEY).select(
        *member_key,
        "country_code",
        prize.alias("prize_usd"),
        is_weighted.alias("weighted"),
    )
    slot_payouts = expand_unknown_slots(shares).withColumn("weighted", lit(False))
    return _build_team_payouts(events, member_payouts, slot_payouts)


def build_player_payouts(
    events: DataFrame,
    solo_results: DataFrame,
    team_results: DataFrame,
    rosters: DataFrame,
) -> DataFrame:
    """Union solo and team payouts, tagged with region and stage, in the payout table's schema."""
    tagged_events = tag_region_stage(events)
    solo_payouts = build_solo_payouts(tagged_events, solo_results).select(
        PAYOUT_SCHEMA.names
    )
    return solo_payouts.unionByName(
        split_team_prize(tagged_events, team_results, rosters).select(
            PAYOUT_SCHEMA.names
        )
    )


def _with_roster_stats(
    team_results: DataFrame, rosters: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each result's ``amount``, team size (``heads``), equal share and roster aggregates."""
    # A struct join key forces a new shuffle when the shares are later joined to the rosters.
    # Adaptive query execution needs that shuffle to split a skewed roster partition.
    team_key = struct(*TEAM_KEY).alias("team")
    roster_stats = rosters.groupBy(*TEAM_KEY).agg(
        team_key, count("*").alias("known_players"), *extra_aggs
    )
    results = team_results.select(
        *TEAM_KEY,
        team_key,
        record_prize_amount().alias("amount"),
        unknown_players().alias("unknown_players"),
    )
    return (
        results.join(roster_stats.drop(*TEAM_KEY), "team", "left")
        .withColumn("heads", coalesce("known_players", lit(0)) + col("unknown_players"))
        .withColumn("prize_usd", equal_share("amount", "heads"))
    )


def _build_team_payouts(
    events: DataFrame, member_payouts: DataFrame, slot_payouts: DataFrame
) -> DataFrame:
    payouts = member_payouts.withColumn("unknown_slot", lit(False)).unionByName(
        slot_payouts.withColumn("unknown_slot", lit(True))
    )
    team_events = events.filter(col("teamplay") != 0).withColumn("teamplay", lit(1))
    return join_on(payouts, team_events, ["tournament_id"])
