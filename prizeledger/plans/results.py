"""Filter staged tournaments and build payouts from their flat result records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prizeledger.defaults import AS_OF, TRAILING_DAYS
from prizeledger.functions.text import normalize_name
from prizeledger.operators import allocation, cleaning, listings
from prizeledger.plans.model import read_staged
from prizeledger.schemas import PAYOUT_SCHEMA
from prizeledger.sources.tables import read_table

# Default value of the games option, as raw (unnormalized) user input.
FOLLOWED_GAMES = " vexmoor crown tactics,SK\u00d6LDRIFT, Turbo P\u00e9tanque Rumble ,,Marrowgate,Wyrmtender\u2019s Gambit"

_WHO_GETS_WHAT = ("player_id", "country_code", "prize_usd")
_TEAM_PAYOUT = (
    "tournament_id",
    "team_id",
    "game_id",
    "end_date",
    *_WHO_GETS_WHAT,
    "unknown_slot",
)


def filter_tournaments(
    spark: SparkSession,
    data_dir: str,
    *,
    games: str = FOLLOWED_GAMES,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Return recent tournaments for a comma-separated list of games."""
    recent_df = listings.filter_recent(
        filter_games(spark, data_dir, games=games), as_of, days
    )
    return recent_df.select(
        "row_seq",
        "tournament_id",
        normalize_name("game_name").alias("game_key"),
        listings.event_date(recent_df).alias("event_date"),
    )


def filter_games(
    spark: SparkSession, data_dir: str, *, games: str = FOLLOWED_GAMES
) -> DataFrame:
    """Return staged tournaments for a comma-separated list of games, regardless of date."""
    return listings.filter_games(read_staged(spark, data_dir, "tournaments"), games)


def solo_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one payout per result record of each listed solo tournament."""
    results_df = read_table(spark, data_dir, "solo_results")
    return allocation.build_solo_payouts(
        _read_tournaments(spark, data_dir), results_df
    ).select(
        "tournament_id",
        "game_id",
        "tournament_name",
        "end_date",
        *_WHO_GETS_WHAT,
        "teamplay",
    )


def split_team_prize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each team's prize in a listed team tournament across its players and unknown roster slots."""
    payouts_df = allocation.split_team_prize(
        _read_tournaments(spark, data_dir), *_read_team_tables(spark, data_dir)
    )
    return payouts_df.select(*_TEAM_PAYOUT)


def weighted_team_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each team's prize by its official share weights, falling back to an equal split."""
    weights_df = read_table(spark, data_dir, "roster_shares")
    input_dfs = (
        _read_tournaments(spark, data_dir),
        *_read_team_tables(spark, data_dir),
        weights_df,
    )
    return allocation.weighted_team_split(*input_dfs).select(*_TEAM_PAYOUT, "weighted")


def expand_unknown_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prize share of each unknown roster slot in the team results."""
    return allocation.expand_unknown_slots(
        allocation.team_shares(*_read_team_tables(spark, data_dir))
    )


def player_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine solo and team results into one payout table with region and stage tags."""
    solo_df = read_table(spark, data_dir, "solo_results")
    return allocation.build_player_payouts(
        _read_tournaments(spark, data_dir), solo_df, *_read_team_tables(spark, data_dir)
    )


def _read_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    tournaments_df = cleaning.deduplicate_listings(
        read_staged(spark, data_dir, "tournaments")
    )
    payout_columns = [
        name for name in PAYOUT_SCHEMA.names if name in tournaments_df.columns
    ]
    return cleaning.normalize_teamplay(tournaments_df.select(payout_columns))


def _read_team_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "team_results"), read_table(
        spark, data_dir, "team_rosters"
    )
