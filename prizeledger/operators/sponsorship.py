"""Game selection, market scoring and budget allocation for sponsors."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    try_divide,
    when,
)

from prizeledger.defaults import AS_OF
from prizeledger.functions.money import zero_if_null, money_ratio, total
from prizeledger.operators import views
from prizeledger.schemas import MONEY_SUM
from prizeledger.sources.tables import checkpoint_to_storage


def select_games_by_coverage(game_country: DataFrame, max_games: int = 10) -> DataFrame:
    """Greedily select the game with the largest marginal gain in portfolio value at each step.

    Portfolio value is the sum over countries of the largest prize total among the selected games.
    """
    prize = col("prize_usd")
    markets = checkpoint_to_storage(
        game_country.filter(isnotnull("game_id") & (prize > 0))
    )
    country_window = Window.partitionBy("country_code")
    marginal_gain = total(greatest(prize - zero_if_null("covered_usd"), lit(0))).alias(
        "gain_usd"
    )

    selected_ids: list[int] = []
    while len(selected_ids) < max_games:
        covered_prize = F.max(when(col("game_id").isin(selected_ids), prize)).over(
            country_window
        )
        game_gains = (
            markets.withColumn("covered_usd", covered_prize)
            .groupBy("game_id")
            .agg(marginal_gain)
        )
        best_game = (
            game_gains.filter(col("gain_usd") > 0)
            .orderBy(desc("gain_usd"), "game_id")
            .first()
        )
        if best_game is None:
            break
        selected_ids.append(best_game["game_id"])

    pick_no = array_position(
        lit(selected_ids).cast("array<bigint>"), col("game_id")
    ).cast("int")
    preceding_window = country_window.orderBy("pick_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_window = Window.orderBy("pick_no")
    return (
        markets.filter(col("game_id").isin(selected_ids))
        .withColumn("pick_no", pick_no)
        .withColumn("covered_usd", F.max(prize).over(preceding_window))
        .groupBy("pick_no", "game_id")
        .agg(marginal_gain, count_if(isnull("covered_usd")).alias("new_countries"))
        .withColumn(
            "portfolio_usd", F.sum("gain_usd").over(cumulative_window).cast(MONEY_SUM)
        )
        .withColumn("countries_covered", F.sum("new_countries").over(cumulative_window))
        .drop("new_countries")
    )


def score_sponsor_markets(
    fact: DataFrame, as_of: date = AS_OF, reach_weight: float = 0.5
) -> DataFrame:
    """Compute a sponsor ``appeal`` score for each game and known country with recent prize money.

    The score is a weighted average of the market's share of all paid players (weighted by
    ``reach_weight``) and its share of all prize money.
    """
    global_window = Window.partitionBy()
    player_share = try_divide("players", F.sum("players").over(global_window))
    prize_share = money_ratio("prize_usd", F.sum("prize_usd").over(global_window))
    return (
        views.filter_known_countries(views.filter_trailing_window(fact, as_of))
        .filter(isnotnull("game_id"))
        .groupBy("game_id", "country_code")
        .agg(total().alias("prize_usd"), count_distinct("player_id").alias("players"))
        .filter(col("prize_usd") > 0)
        .withColumn(
            "appeal",
            reach_weight * zero_if_null(player_share)
            + (1 - reach_weight) * prize_share,
        )
    )


def allocate_budget(
    markets: DataFrame, budget: Decimal, saturation: Decimal
) -> DataFrame:
    """Allocate a budget across markets to maximize the sum of appeal * ln(1 + spend / saturation).

    ``saturation`` is the spend at which a market's marginal return falls to half its initial value.
    The optimum has a closed form (water-filling): markets are funded in descending order of appeal
    until their marginal returns are equal. Returns only the funded markets, whose ``budget_usd``
    values sum to the budget to the cent.
    """
    if budget <= 0 or saturation <= 0:
        raise ValueError("The budget and the saturation must be above zero.")
    saturation_usd = float(saturation)
    appeal = col("appeal")
    appeal_window = Window.orderBy(appeal.desc(), "game_id", "country_code")
    full_window = appeal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_spend(funded_window: WindowSpec) -> Column:
        adjusted_budget = float(budget) + saturation_usd * count("*").over(
            funded_window
        )
        return (
            appeal * adjusted_budget / F.sum(appeal).over(funded_window)
            - saturation_usd
        )

    # Round the running total rather than each allocation so the sum stays exact.
    cumulative_spend = F.sum("spend").over(appeal_window).cast(MONEY_SUM)
    allocation = col("spent_so_far") - zero_if_null(
        lag("spent_so_far").over(appeal_window)
    )
    return (
        markets.filter(appeal > 0)
        .withColumn("spend_as_last", compute_spend(appeal_window))
        .filter(col("spend_as_last") > 0)
        .withColumn("spend", compute_spend(full_window))
        .withColumn("spent_so_far", cumulative_spend)
        .select(*markets.columns, allocation.cast(MONEY_SUM).alias("budget_usd"))
        .withColumn("budget_share", money_ratio("budget_usd", lit(budget)))
    )
