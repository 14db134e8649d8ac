"""Queries for the report pages: KPI cards, drivers, map and drill-downs."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prizeledger.defaults import AS_OF, PERIOD_DAYS, TOP_COUNTRIES
from prizeledger.operators import (
    inequality,
    quality,
    regions,
    reports,
    selections,
    star,
    views,
)
from prizeledger.operators.star import EVERYTHING, Selection
from prizeledger.plans.measures import FOCUS_GAMES
from prizeledger.plans.model import open_model, read_fact, read_selected_payouts
from prizeledger.sources.folders import resolve_output_folder
from prizeledger.sources.tables import checkpoint_to_storage, materialize, read_table

# Default selection that the interactive report compares with the whole market.
FOCUS = Selection(
    games=FOCUS_GAMES,
    countries=("US", "BR", "DE", "CN", "KR", "FR", "JP", "IN"),
    first_day=date(2024, 4, 1),
    last_day=AS_OF,
)


def kpi_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = EVERYTHING,
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
    top: int = TOP_COUNTRIES,
) -> DataFrame:
    """Compute the six overview KPIs for the selected payouts, overall and per game."""
    return reports.kpi_overview(
        read_selected_payouts(spark, data_dir, selection), as_of, days, top
    )


def report_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    selection: Selection = FOCUS,
    grains: tuple[str, ...] = selections.GRAINS,
    days: int = PERIOD_DAYS,
    top: int = TOP_COUNTRIES,
) -> DataFrame:
    """Compute all KPIs for the 'market' and the selected 'focus', in total and by calendar grain.

    The country Pareto curves of both are written to the table ``selection_pareto``.
    """
    model = open_model(spark, data_dir).for_many_reports()
    fact_df = model.fact()
    games_df = model.staged("games")
    dim_date_df = checkpoint_to_storage(star.dim_date(model.staged("player_results")))
    pareto_dfs, kpi_dfs = {}, {}
    for label, filters in {"market": EVERYTHING, "focus": selection}.items():
        pareto_dfs[label] = selections.selection_pareto(fact_df, games_df, filters)
        kpi_dfs[label] = selections.compute_selection_kpis(
            fact_df, games_df, dim_date_df, filters, grains, days, top
        )
    out_dir = resolve_output_folder(spark, out_dir, "reports")
    materialize(
        quality.union_with_labels("selection", pareto_dfs), out_dir, "selection_pareto"
    )
    return quality.union_with_labels("selection", kpi_dfs)


def macro_region_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write ``dim_region``; return prize, reach and velocity by continent and publisher region."""
    dim_region_df = regions.dim_region(read_table(spark, data_dir, "country_regions"))
    dim_region_df = materialize(
        dim_region_df, resolve_output_folder(spark, out_dir, "star"), "dim_region"
    )
    return regions.macro_region_totals(read_fact(spark, data_dir), dim_region_df, as_of)


def game_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return prize, tournament count, reach and concentration per game for the last 365 days."""
    model = open_model(spark, data_dir)
    return views.add_game_name(
        reports.game_scorecard(model.fact(), as_of), model.staged("games")
    )


def country_pareto(
    spark: SparkSession, data_dir: str, *, selection: Selection = EVERYTHING
) -> DataFrame:
    """Rank countries by prize with cumulative prize and share, overall and per game.

    Ranks and denominators use all countries; the country filter only limits what is summed.
    """
    fact_df = read_selected_payouts(spark, data_dir, replace(selection, countries=()))
    return reports.country_pareto(fact_df, selection.countries)


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payouts, tournaments, games, countries and prize pools, overall and per year."""
    return reports.market_snapshot(read_fact(spark, data_dir))


def top_games_share(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, n: int = 5
) -> DataFrame:
    """Return the top ``n`` games by prize money in the last 365 days, with their market share."""
    model = open_model(spark, data_dir)
    shares_df = reports.top_games_share(model.fact(), as_of, n)
    return views.add_game_name(shares_df, model.staged("games"))


def country_prize_map(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each country's prize money and rank in the last 365 days, for the world map."""
    return reports.country_prize_map(read_fact(spark, data_dir), as_of)


def top_countries(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, n: int = TOP_COUNTRIES
) -> DataFrame:
    """Return the top ``n`` known countries by prize money in the last 365 days."""
    return reports.top_countries(
        views.filter_trailing_window(read_fact(spark, data_dir), as_of), n
    )


def unknown_exposure(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the count and total of payouts with an unknown country in the last 365 days."""
    return reports.unknown_exposure(
        views.filter_trailing_window(read_fact(spark, data_dir), as_of)
    )


def dominant_country(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each game's top-earning country and its share of known-country prize money."""
    return reports.dominant_country(read_fact(spark, data_dir), as_of)


def format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prize money by team and solo events, overall and per game."""
    return reports.format_mix(read_fact(spark, data_dir))


def country_lens(
    spark: SparkSession, data_dir: str, *, country: str = "IN", as_of: date = AS_OF
) -> DataFrame:
    """Break down one country's prize money in the last 365 days by game."""
    model = open_model(spark, data_dir)
    prize_by_game_df = reports.country_lens(model.fact(), country, as_of)
    return views.add_game_name(prize_by_game_df, model.staged("games"))


def top_events(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, n: int = 8
) -> DataFrame:
    """Return the top ``n`` tournaments by total player payouts in the last 365 days."""
    model = open_model(spark, data_dir)
    return reports.top_events(model.fact(), model.staged("tournaments"), as_of, n)


def region_stage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the league circuit's prize money and tournament counts by region and stage."""
    return reports.region_stage_breakdown(read_fact(spark, data_dir))


def online_vs_lan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare online and LAN events per game by tournament count, prize and country reach."""
    model = open_model(spark, data_dir)
    return reports.online_vs_lan(model.fact(), model.listings())


def player_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each game's prize money is among its players."""
    return inequality.player_concentration(read_fact(spark, data_dir))
