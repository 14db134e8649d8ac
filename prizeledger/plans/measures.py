"""Queries that compute the report's measures.

``by`` lists the grouping columns, from the cleaned fact table or the date dimension. ``selection``
holds the slicer filters, all of which are applied to the payouts before aggregation.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prizeledger.defaults import AS_OF, PERIOD_DAYS, TOP_COUNTRIES
from prizeledger.operators import measures, star
from prizeledger.operators.star import EVERYTHING, Selection
from prizeledger.plans.model import open_model, read_selected_payouts

Grain = tuple[str, ...]

PER_GAME = ("game_id",)

# Default slicer selections for the report.
FOCUS_GAMES = (
    "Vexmoor Crown Tactics",
    "Ironquill Arena",
    "Sköldrift",
    "Pocket Quoralis",
    "Rustpetal Derby",
)
FOCUS_COUNTRIES = ("US", "BR", "DE", "KR", "IN")
FOCUS_YEARS = (2024, 2025)
FOCUS_MONTHS = (4, 5, 6, 7, 8, 9)


def star_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    games: tuple[str, ...] = FOCUS_GAMES,
    countries: tuple[str, ...] = FOCUS_COUNTRIES,
    years: tuple[int, ...] = FOCUS_YEARS,
    months: tuple[int, ...] = FOCUS_MONTHS,
) -> DataFrame:
    """Query the star schema for a slicer selection.

    All filters apply to payouts; only the game filter applies to tournaments.
    """
    model = open_model(spark, data_dir)
    selection = Selection(games, countries, years, months)
    return star.star_slice(
        model.fact(), model.listings(), model.staged("games"), selection
    )


def core_measures_cube(
    spark: SparkSession, data_dir: str, *, selection: Selection = EVERYTHING
) -> DataFrame:
    """Compute prize, tournament and country measures as a cube over game, year and country."""
    return measures.core_measures_cube(
        read_selected_payouts(spark, data_dir, selection)
    )


def concentration_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = ("tournament_id",),
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Compute the top-five country measures, including ties, and the Herfindahl index."""
    measure_names = ["known_prize", "top_country_prize", "top_country_share", "hhi"]
    measures_df = measures.compute_measures(
        read_selected_payouts(spark, data_dir, selection), by, measure_names
    )
    return measures_df.toDF(*by, "known_prize", "top5_prize", "top5_share", "hhi")


def total_prize(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Sum all prize money, including payouts with an unknown country."""
    return measures.compute_measures(
        read_selected_payouts(spark, data_dir, selection), by, ["total_prize"]
    )


def known_prize(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Sum the prize money of payouts with a known country."""
    return measures.compute_measures(
        read_selected_payouts(spark, data_dir, selection), by, ["known_prize"]
    )


def country_count(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Count distinct known countries, regardless of prize amount."""
    return measures.compute_measures(
        read_selected_payouts(spark, data_dir, selection), by, ["country_count"]
    )


def top_country_prize(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
    top: int = TOP_COUNTRIES,
) -> DataFrame:
    """Sum the prize money of the ``top`` highest-earning known countries, including ties."""
    fact_df = read_selected_payouts(spark, data_dir, selection)
    return measures.compute_measures(fact_df, by, ["top_country_prize"], top=top)


def top_country_share(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
    top: int = TOP_COUNTRIES,
) -> DataFrame:
    """Compute the ``top`` countries' share of known-country prize money."""
    fact_df = read_selected_payouts(spark, data_dir, selection)
    return measures.compute_measures(fact_df, by, ["top_country_share"], top=top)


def hhi(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Compute the Herfindahl index of the known countries' prize shares, from 0 to 1."""
    return measures.compute_measures(
        read_selected_payouts(spark, data_dir, selection), by, ["hhi"]
    )


def prize_last(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Sum known-country prize money over the ``days`` days ending on ``as_of``."""
    fact_df = read_selected_payouts(spark, data_dir, selection)
    return measures.compute_measures(fact_df, by, ["prize_last"], as_of, days)


def prize_prev(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Sum known-country prize money over the ``days`` days before the latest period."""
    fact_df = read_selected_payouts(spark, data_dir, selection)
    return measures.compute_measures(fact_df, by, ["prize_prev"], as_of, days)


def prize_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Compute the period-over-period change in known-country prize money."""
    fact_df = read_selected_payouts(spark, data_dir, selection)
    return measures.compute_measures(fact_df, by, ["prize_delta"], as_of, days)


def countries_last(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Count distinct known countries over the ``days`` days ending on ``as_of``."""
    fact_df = read_selected_payouts(spark, data_dir, selection)
    return measures.compute_measures(fact_df, by, ["countries_last"], as_of, days)


def countries_prev(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Count distinct known countries over the ``days`` days before the latest period."""
    fact_df = read_selected_payouts(spark, data_dir, selection)
    return measures.compute_measures(fact_df, by, ["countries_prev"], as_of, days)


def countries_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Compute the period-over-period change in the number of known countries."""
    fact_df = read_selected_payouts(spark, data_dir, selection)
    return measures.compute_measures(fact_df, by, ["countries_delta"], as_of, days)


def tournament_count(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Count distinct tournaments that have payouts."""
    return measures.tournament_count(
        read_selected_payouts(spark, data_dir, selection), by
    )


def prize_by_country(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = ("game_id", "country_code"),
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Sum prize money for groups that contain exactly one country, provided it is known."""
    return measures.compute_measures(
        read_selected_payouts(spark, data_dir, selection), by, ["prize_by_country"]
    )


def country_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Compute the dense rank by prize money of each country with winnings."""
    return _compute_pareto_measure(spark, data_dir, by, selection, "prize_rank")


def cumulative_prize(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Compute the Pareto curve in USD: for a country ranked N, the total of the top N countries."""
    return _compute_pareto_measure(spark, data_dir, by, selection, "cumulative_prize")


def cumulative_share(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Grain = PER_GAME,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Compute the Pareto curve as a share of known-country prize money."""
    return _compute_pareto_measure(spark, data_dir, by, selection, "cumulative_share")


def _compute_pareto_measure(
    spark: SparkSession, data_dir: str, by: Grain, selection: Selection, name: str
) -> DataFrame:
    """Compute the named Pareto measure per country.

    Ranks and denominators cover all countries; the country filter affects only the cumulative sums.
    """
    fact_df = read_selected_payouts(spark, data_dir, replace(selection, countries=()))
    return measures.country_pareto(fact_df, by, selection.countries).select(
        *by, "country_code", name
    )
