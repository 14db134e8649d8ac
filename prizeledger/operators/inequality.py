"""Inequality metrics for the distribution of prize money among each game's players."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    struct,
)

from prizeledger.functions.money import to_cents, total
from prizeledger.operators.ordering import with_running_sums
from prizeledger.operators.skew import join_on
from prizeledger.schemas import MONEY_SUM

# Running sums are computed in log-scale buckets, each spanning about 1.5% in earnings.
_BANDS_PER_LOG_UNIT = 64


def player_concentration(fact: DataFrame) -> DataFrame:
    """Compute each game's top 1% share, number of players earning 80% of prizes, and Gini index.

    All three are exact and derived from running sums over the distinct earnings in descending
    order, which avoids both sorting a game in a single task and comparing players pairwise.
    """
    amount = col("amount")
    earners = col("earners")
    level_total = (amount * earners).cast(MONEY_SUM)
    earnings_levels = (
        fact.filter(isnotnull("player_id"))
        .groupBy("game_id", "player_id")
        .agg(total().alias("amount"))
        .filter(amount > 0)
        .groupBy("game_id", "amount")
        .agg(count("*").alias("earners"))
    )
    game_totals = earnings_levels.groupBy("game_id").agg(
        F.sum(earners).alias("players"), total(level_total).alias("prize_usd")
    )
    cumulative_levels = with_running_sums(
        earnings_levels.withColumn("game", struct("game_id")),
        group="game",
        order=amount.desc(),
        band=-floor(log(amount) * _BANDS_PER_LOG_UNIT),
        sums={"earners_so_far": earners, "money_so_far": level_total},
    )

    def clamp_to_level_size(player_count: Column) -> Column:
        return greatest(lit(0), least(earners, player_count))

    players_above = col("earners_so_far") - earners
    players_below = col("players") - col("earners_so_far")
    top_1pct_players = clamp_to_level_size(ceil(col("players") / 100) - players_above)
    # How far the higher earners fall short of 80% of the total, scaled by 5 to stay in whole cents.
    scaled_shortfall = 4 * col("prize_usd") - 5 * (
        col("money_so_far").cast(MONEY_SUM) - level_total
    )
    players_needed = call_function(
        "div", scaled_shortfall + 5 * amount - lit(Decimal("0.01")), 5 * amount
    )
    gini_numerator = F.sum(to_cents(level_total) * (players_below - players_above))
    return (
        join_on(cumulative_levels, game_totals, ["game_id"])
        .groupBy("game_id", "players", "prize_usd")
        .agg(
            (F.sum(to_cents(amount) * top_1pct_players) / to_cents("prize_usd")).alias(
                "top1pct_share"
            ),
            F.sum(clamp_to_level_size(players_needed)).alias("players_for_80pct"),
            (gini_numerator / (col("players") * to_cents("prize_usd"))).alias("gini"),
        )
    )
