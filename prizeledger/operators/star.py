"""Star schema with two fact tables and game, country and date dimensions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_format,
    explode,
    isnotnull,
    lit,
    month,
    sequence,
    trim,
    year,
)

from prizeledger.functions.codes import is_in_countries, normalize_country_code
from prizeledger.functions.money import total
from prizeledger.operators.cleaning import normalize_payouts, trim_text
from prizeledger.operators.views import ending_within
from prizeledger.schemas import GAME, PAYOUT_SCHEMA


@dataclass(frozen=True)
class Selection:
    """Filter values from a report's slicers. An empty slicer applies no filter.

    Games are matched by name, and countries by code, ignoring case and padding. The date range
    is inclusive.
    """

    games: tuple[str, ...] = ()
    countries: tuple[str, ...] = ()
    years: tuple[int, ...] = ()
    months: tuple[int, ...] = ()
    first_day: date | None = None
    last_day: date | None = None


EVERYTHING = Selection()


def fact_player_result(deduplicated_payouts: DataFrame) -> DataFrame:
    """Return the normalized payouts that have a tournament ID, before reconciliation."""
    return normalize_payouts(
        deduplicated_payouts.filter(isnotnull("tournament_id")).select(
            PAYOUT_SCHEMA.names
        )
    )


def dim_game(games: DataFrame, fact_tournament: DataFrame) -> DataFrame:
    """Build the game dimension from games that have at least one tournament."""
    tournament_game_ids = fact_tournament.select("game_id").distinct()
    return trim_text(games.select(GAME.names)).join(tournament_game_ids, "game_id")


def dim_country(deduplicated_payouts: DataFrame) -> DataFrame:
    """Build the country dimension from the distinct normalized country codes, including 'ZZ'."""
    return deduplicated_payouts.select(
        normalize_country_code().alias("country_code")
    ).distinct()


def dim_date(payouts: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day from the earliest to the latest ``end_date``."""
    date_bounds = payouts.agg(
        F.min("end_date").alias("first"), F.max("end_date").alias("last")
    )
    date_spine = date_bounds.select(
        explode(sequence("first", "last")).alias("end_date")
    )
    return add_calendar_columns(date_spine).drop("end_date")


def add_calendar_columns(df: DataFrame) -> DataFrame:
    """Derive the ``dim_date`` columns directly from ``end_date``, without a join."""
    end_date = col("end_date")
    return df.withColumns(
        {
            "calendar_date": end_date,
            "calendar_year": year(end_date),
            "month_name": date_format(end_date, "MMMM"),
            "month_number": month(end_date),
            "year_month": year(end_date) * 100 + month(end_date),
        }
    )


def get_selected_game_ids(games: DataFrame, selection: Selection) -> DataFrame:
    """Return the IDs of the games that match the selection."""
    return games.filter(_isin_or_all(trim("game_name"), selection.games)).select(
        "game_id"
    )


def filter_by_game(
    fact: DataFrame, games: DataFrame, selection: Selection
) -> DataFrame:
    """Apply the game slicer, the only one that also filters the tournament fact table."""
    if not selection.games:
        return fact
    return fact.join(get_selected_game_ids(games, selection), "game_id", "left_semi")


def filter_by_date(df: DataFrame, selection: Selection) -> DataFrame:
    """Apply the calendar slicers to ``end_date``."""
    if selection.years:
        min_year = min(selection.years)
        max_year = max(selection.years)
        df = ending_within(df, date(min_year, 1, 1), date(max_year, 12, 31))
    return ending_within(df, selection.first_day, selection.last_day).filter(
        _isin_or_all(year("end_date"), selection.years)
        & _isin_or_all(month("end_date"), selection.months)
    )


def filter_payouts(
    fact: DataFrame, games: DataFrame, selection: Selection
) -> DataFrame:
    """Apply all slicers to the payout fact table. Any measure can be computed on the result."""
    filtered_payouts = filter_by_game(filter_by_date(fact, selection), games, selection)
    return filtered_payouts.filter(is_in_countries(selection.countries))


def star_slice(
    fact: DataFrame, fact_tournament: DataFrame, games: DataFrame, selection: Selection
) -> DataFrame:
    """Aggregate filtered payouts and unfiltered listings per selected game that has tournaments."""
    payout_totals = (
        filter_payouts(fact, games, selection)
        .groupBy("game_id")
        .agg(
            total().alias("prize_usd"),
            count_distinct("tournament_id").alias("paid_tournaments"),
            count_distinct("country_code").alias("countries"),
        )
    )
    listing_totals = fact_tournament.groupBy("game_id").agg(
        count("*").alias("listed_tournaments"),
        total("total_usd_prize").alias("listed_pool_usd"),
    )
    return (
        get_selected_game_ids(games, selection)
        .join(payout_totals, "game_id", "left")
        .join(listing_totals, "game_id")
        .fillna(0, ["paid_tournaments", "countries"])
    )


def _isin_or_all(value: Column, allowed_values: tuple) -> Column:
    return value.isin(*allowed_values) if allowed_values else lit(True)
