"""Scouting and sponsorship analytics: player networks, approximate reach and game selection."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from prizeledger.defaults import AS_OF
from prizeledger.operators import network, sketches, sponsorship, views
from prizeledger.plans.model import read_fact, read_staged
from prizeledger.sources.folders import resolve_output_folder
from prizeledger.sources.tables import materialize, read_table


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph and the country diversity of each."""
    return network.find_teammate_components(read_table(spark, data_dir, "team_rosters"))


def player_influence_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each player's centrality in the teammate graph using weighted PageRank."""
    rosters_df = read_table(spark, data_dir, "team_rosters")
    return network.compute_player_influence(rosters_df, iterations, damping)


def approx_player_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players and tournaments by game and country, directly from staging."""
    return sketches.estimate_player_reach(
        read_staged(spark, data_dir, "player_results")
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, months: int = 12
) -> DataFrame:
    """Write sketches of paid players per game and month, then estimate rolling distinct counts."""
    sketches_df = sketches.monthly_player_sketches(
        read_staged(spark, data_dir, "player_results")
    )
    materialized_df = materialize(
        sketches_df,
        resolve_output_folder(spark, out_dir, "reach"),
        "monthly_player_sketches",
    )
    return sketches.estimate_rolling_reach(materialized_df, months)


def approx_payout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payout quantiles per game and year, to track growth in typical and top payouts."""
    return sketches.estimate_payout_quantiles(read_fact(spark, data_dir))


def sponsor_coverage_picks(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, max_picks: int = 10
) -> DataFrame:
    """Greedily select games to maximize prize-weighted country coverage."""
    markets_df = views.game_country(read_fact(spark, data_dir), as_of)
    return sponsorship.select_games_by_coverage(markets_df, max_picks)


def sponsor_budget_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    budget: Decimal = Decimal(1_000_000),
    saturation: Decimal = Decimal(5_000),
    reach_weight: float = 0.5,
) -> DataFrame:
    """Allocate a budget across games and countries to maximize reach and prize-weighted impact.

    Returns diminish: a market's marginal return halves after ``saturation`` dollars of spend.
    ``reach_weight``, from 0 to 1, weights the number of paid players relative to prize money.
    """
    markets_df = sponsorship.score_sponsor_markets(
        read_fact(spark, data_dir), as_of, reach_weight
    )
    return sponsorship.allocate_budget(markets_df, budget, saturation)
