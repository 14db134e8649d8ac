"""Report tables covering market size, geography and composition.

All functions take the cleaned payout fact table. They aggregate first, so window functions run
over games, countries or months, never over individual payouts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    row_number,
    trim,
    try_divide,
    when,
    year,
)

from prizeledger.defaults import AS_OF, PERIOD_DAYS, TOP_COUNTRIES
from prizeledger.functions.codes import (
    is_known_country,
    count_known_countries,
    normalize_country_code,
    venue_kind,
)
from prizeledger.functions.concentration import (
    country_place,
    herfindahl_index,
    top_countries_share,
)
from prizeledger.functions.money import money_ratio, total
from prizeledger.operators import measures, views
from prizeledger.operators.cleaning import deduplicate_listings
from prizeledger.operators.ordering import rank_top_n
from prizeledger.operators.skew import get_first_row_per_key, join_on
from prizeledger.schemas import MONEY_SUM
from prizeledger.sources.tables import checkpoint_to_storage

_SCOPE_COLS = ("scope", "game_id")


def kpi_overview(
    fact: DataFrame,
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
    top: int = TOP_COUNTRIES,
) -> DataFrame:
    """Compute the six overview KPIs for the whole market and for each game."""
    kpi_aliases = {
        "total_prize": "total_prize",
        "prize_delta": "d_prize",
        "country_count": "countries",
        "countries_delta": "d_countries",
        "hhi": "hhi",
        "top_country_share": "top5_share",
    }
    country_totals = (
        _add_market_placeholder_row(
            _expand_scopes(
                measures.aggregate_by_country(fact, ["game_id"], as_of, days)
            )
        )
        .groupBy(*_SCOPE_COLS, "country_code")
        .agg(
            *[
                F.sum(col_name).alias(col_name)
                for col_name in measures.BASE_MEASURE_COLUMNS
            ]
        )
    )
    return measures.rollup_measures(
        country_totals, _SCOPE_COLS, list(kpi_aliases), top
    ).withColumnsRenamed(kpi_aliases)


def game_scorecard(fact: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each game's recent prize total, tournaments, reach and concentration in one pass."""
    # Each game gets one row per country, plus a null-country row that holds its tournament count.
    grouping_sets = [["game_id", "country_code"], ["game_id", "tournament_id"]]
    country_totals = (
        views.filter_trailing_window(fact, as_of)
        .groupingSets(grouping_sets, "game_id", "country_code", "tournament_id")
        .agg(total().alias("prize_usd"))
        .groupBy("game_id", "country_code")
        .agg(
            total(where=isnull("tournament_id")).alias("prize_usd"),
            count("tournament_id").alias("tourneys"),
        )
    )
    return (
        country_totals.select("*", country_place(["game_id"], keep_ties=False))
        .groupBy("game_id")
        .agg(
            total().alias("prize_usd"),
            F.sum("tourneys").alias("tourneys"),
            count_if(is_known_country()).alias("countries"),
            top_countries_share(TOP_COUNTRIES).alias("top5_country_share"),
            herfindahl_index().alias("hhi"),
        )
    )


def country_pareto(fact: DataFrame, selected: Sequence[str] = ()) -> DataFrame:
    """Compute the Pareto curve overall and per game, accumulating all or the selected countries."""
    country_totals = fact.groupBy("game_id", "country_code").agg(
        total().alias("prize_usd")
    )
    return measures.country_pareto(
        _expand_scopes(country_totals), _SCOPE_COLS, selected
    )


def market_snapshot(fact: DataFrame) -> DataFrame:
    """Compute market summary metrics, overall and per year."""
    # Pre-aggregate by tournament and by country, which is all the distinct counts need.
    grouping_sets = [
        ["end_year", "game_id", col_name]
        for col_name in ("tournament_id", "country_code")
    ]
    is_country_row = isnotnull("country_code")
    yearly_totals = (
        fact.withColumn("end_year", year("end_date"))
        .groupingSets(
            grouping_sets, "end_year", "game_id", "tournament_id", "country_code"
        )
        .agg(count("*").alias("payouts"), total().alias("prize_usd"))
    )
    prize_per_tournament = try_divide(col("total_prize").cast("double"), "tournaments")
    return (
        _add_market_placeholder_row(
            measures.expand_grouping_sets(yearly_totals, "scope", {"year": "end_year"})
        )
        .groupBy("scope", "end_year")
        .agg(
            F.sum(when(is_country_row, col("payouts")).otherwise(0)).alias("payouts"),
            count_distinct("tournament_id").alias("tournaments"),
            count_distinct("game_id").alias("games"),
            count_known_countries().alias("countries"),
            total(where=is_country_row).alias("total_prize"),
        )
        .withColumn("prize_per_tournament", prize_per_tournament)
    )


def top_games_share(fact: DataFrame, as_of: date = AS_OF, n: int = 5) -> DataFrame:
    """Return the top ``n`` games by recent prize money, with their share of the whole market."""
    game_totals = (
        views.game_total(fact, as_of)
        .filter(isnotnull("prize_usd"))
        .withColumn("market_usd", _prize_sum_over())
    )
    cumulative_prize = F.sum("prize_usd").over(Window.orderBy("place"))
    return views.top_games_by_prize(game_totals, n).select(
        "place",
        "game_id",
        "prize_usd",
        money_ratio("prize_usd", "market_usd").alias("market_share"),
        money_ratio(cumulative_prize, "market_usd").alias("cumulative_share"),
    )


def country_prize_map(fact: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each country's recent prize total, share and rank. 'ZZ' is included but unranked."""
    rank_window = Window.orderBy(
        is_known_country().desc(), desc_nulls_last("prize_usd"), "country_code"
    )
    return (
        views.filter_trailing_window(fact, as_of)
        .groupBy("country_code")
        .agg(count("*").alias("payouts"), total().alias("prize_usd"))
        .withColumn("market_share", money_ratio("prize_usd", _prize_sum_over()))
        .withColumn("place", when(is_known_country(), row_number().over(rank_window)))
    )


def top_countries(fact: DataFrame, n: int = TOP_COUNTRIES) -> DataFrame:
    """Return the top ``n`` known countries by prize money."""
    country_totals = (
        views.filter_known_countries(fact)
        .groupBy("country_code")
        .agg(total().alias("prize_usd"))
    )
    return rank_top_n(country_totals, [desc_nulls_last("prize_usd"), "country_code"], n)


def unknown_exposure(fact: DataFrame) -> DataFrame:
    """Compute the count, prize total and market share of payouts with an unknown country."""
    is_unknown_country = ~is_known_country()
    return fact.agg(
        count_if(is_unknown_country).alias("payouts"),
        total(where=is_unknown_country).alias("prize_usd"),
        money_ratio(total(where=is_unknown_country), total()).alias("market_share"),
    )


def dominant_country(fact: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return each game's top country by recent prize money and its share among known countries."""
    country_shares = (
        views.game_country(fact, as_of)
        .filter(isnotnull("prize_usd"))
        .withColumn("known_share", money_ratio("prize_usd", _prize_sum_over("game_id")))
    )
    return get_first_row_per_key(
        country_shares, ["game_id"], [desc("prize_usd"), "country_code"]
    )


def format_mix(fact: DataFrame) -> DataFrame:
    """Break down prize money by team and solo format, overall and per game."""
    teamplay = col("teamplay")
    play_format = (
        when(teamplay == 1, "team").when(teamplay == 0, "solo").otherwise("unknown")
    )
    tournament_totals = fact.groupBy("tournament_id", "game_id", teamplay).agg(
        total().alias("prize_usd")
    )
    return (
        _expand_scopes(tournament_totals)
        .groupBy(*_SCOPE_COLS, play_format.alias("play_format"))
        .agg(
            count_distinct("tournament_id").alias("tournaments"),
            total().alias("prize_usd"),
        )
        .withColumn(
            "prize_share", money_ratio("prize_usd", _prize_sum_over(*_SCOPE_COLS))
        )
    )


def country_lens(fact: DataFrame, country: str, as_of: date = AS_OF) -> DataFrame:
    """Break down one country's recent prize money by game."""
    return (
        views.filter_trailing_window(fact, as_of)
        .filter(col("country_code") == normalize_country_code(lit(country)))
        .groupBy("game_id")
        .agg(total().alias("prize_usd"))
        .withColumn("country_total_usd", _prize_sum_over())
        .withColumn("prize_share", money_ratio("prize_usd", "country_total_usd"))
    )


def top_events(
    fact: DataFrame, staged_tournaments: DataFrame, as_of: date = AS_OF, n: int = 8
) -> DataFrame:
    """Return the top ``n`` recent tournaments by prize, with names from ``staged_tournaments``."""
    tournament_totals = (
        views.filter_trailing_window(fact, as_of)
        .groupBy("tournament_id")
        .agg(total().alias("prize_usd"), count("*").alias("payouts"))
        .filter(isnotnull("prize_usd"))
    )
    top_tournaments = checkpoint_to_storage(
        rank_top_n(tournament_totals, [desc("prize_usd"), "tournament_id"], n)
    )
    listings = deduplicate_listings(
        staged_tournaments.join(top_tournaments, "tournament_id", "left_semi")
    )
    tournament_name = trim("tournament_name").alias("tournament_name")
    return top_tournaments.join(listings, "tournament_id", "left").select(
        "place", "tournament_id", "game_id", tournament_name, "prize_usd", "payouts"
    )


def region_stage_breakdown(fact: DataFrame) -> DataFrame:
    """Aggregate league payouts, tournaments and prize money by region and stage."""
    return (
        fact.filter(isnotnull("region_tag") | isnotnull("stage_tag"))
        .groupBy("region_tag", "stage_tag")
        .agg(
            count("*").alias("payouts"),
            count_distinct("tournament_id").alias("tournaments"),
            total().alias("prize_usd"),
        )
    )


def online_vs_lan(fact: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare online and LAN events per game. ``listings`` must have one row per tournament."""
    tournament_country_totals = fact.groupBy(
        "tournament_id", "game_id", "country_code"
    ).agg(total().alias("prize_usd"))
    venues = listings.select("tournament_id", venue_kind().alias("venue_kind"))
    return (
        join_on(tournament_country_totals, venues, ["tournament_id"], "left")
        .fillna({"venue_kind": "unknown"})
        .groupBy("game_id", "venue_kind")
        .agg(
            count_distinct("tournament_id").alias("tournaments"),
            count_known_countries().alias("countries"),
            total().alias("prize_usd"),
        )
        .withColumn("prize_share", money_ratio("prize_usd", _prize_sum_over("game_id")))
    )


def _expand_scopes(df: DataFrame) -> DataFrame:
    return measures.expand_grouping_sets(df, "scope", {"game": "game_id"})


def _add_market_placeholder_row(df: DataFrame) -> DataFrame:
    """Add a row of nulls to the 'all' scope so that empty input still produces a market row."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("scope")
    )
    return df.unionByName(placeholder, allowMissingColumns=True)


def _prize_sum_over(*partition_cols: str) -> Column:
    return F.sum("prize_usd").over(Window.partitionBy(*partition_cols)).cast(MONEY_SUM)
