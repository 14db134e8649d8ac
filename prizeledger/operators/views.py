"""Per-game analysis views over the cleaned payout fact table, and their top-N rankings.

Games are grouped by ID only, so name variants never split a game; ``add_game_name`` joins the
name afterwards. Rows with a null ID form their own group.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    greatest,
    trim,
    when,
)

from prizeledger.defaults import AS_OF, PERIOD_DAYS, TOP_COUNTRIES, TRAILING_DAYS
from prizeledger.functions.codes import is_known_country, count_known_countries
from prizeledger.functions.concentration import (
    country_place,
    herfindahl_index,
    top_countries_share,
)
from prizeledger.functions.money import money_difference, zero_if_null, total
from prizeledger.functions.periods import Period
from prizeledger.operators.ordering import rank_top_n
from prizeledger.schemas import END_MONTH


def ending_within(
    fact: DataFrame, first: date | None, last: date | None = None
) -> DataFrame:
    """Filter to payouts whose ``end_date`` is in the inclusive range. ``None`` means unbounded.

    If the table is partitioned by month, that column is also filtered to enable partition pruning.
    """
    for col_name in (
        ("end_date", END_MONTH) if END_MONTH in fact.columns else ("end_date",)
    ):
        if first:
            fact = fact.filter(
                col(col_name)
                >= (first.replace(day=1) if col_name == END_MONTH else first)
            )
        if last:
            fact = fact.filter(col(col_name) <= last)
    return fact


def filter_trailing_window(
    fact: DataFrame, as_of: date = AS_OF, days: int = TRAILING_DAYS
) -> DataFrame:
    """Filter to payouts ending on or after ``as_of`` minus ``days``, with no upper bound."""
    return ending_within(fact, as_of - timedelta(days))


def filter_known_countries(fact: DataFrame) -> DataFrame:
    """Filter to payouts with a known country."""
    return fact.filter(is_known_country())


def add_game_name(df: DataFrame, games: DataFrame) -> DataFrame:
    """Look up the trimmed ``game_name`` in ``games`` and insert it after ``game_id``."""
    game_names = games.select("game_id", trim("game_name").alias("game_name"))
    columns = list(df.columns)
    columns.insert(columns.index("game_id") + 1, "game_name")
    return df.join(game_names, "game_id", "left").select(columns)


def aggregate_daily_totals(fact: DataFrame) -> DataFrame:
    """Sum prize money per game, country and day.

    The result's size is bounded by those dimensions. It can replace the fact table in any query
    that does not count rows, players or tournaments.
    """
    return fact.groupBy("game_id", "country_code", "end_date").agg(
        total().alias("prize_usd")
    )


def game_country(
    fact: DataFrame, as_of: date = AS_OF, days: int = TRAILING_DAYS
) -> DataFrame:
    """Sum recent prize money per game and known country."""
    recent_payouts = filter_known_countries(filter_trailing_window(fact, as_of, days))
    return recent_payouts.groupBy("game_id", "country_code").agg(
        total().alias("prize_usd")
    )


def game_total(
    fact: DataFrame, as_of: date = AS_OF, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute each game's recent prize total and tournament count, including unknown countries."""
    return (
        filter_trailing_window(fact, as_of, days)
        .groupBy("game_id")
        .agg(
            total().alias("prize_usd"),
            count_distinct("tournament_id").alias("tourneys"),
        )
    )


def game_breadth(
    fact: DataFrame, as_of: date = AS_OF, days: int = TRAILING_DAYS
) -> DataFrame:
    """Count the known countries with recent payouts per game, regardless of prize amount."""
    return (
        game_country(fact, as_of, days)
        .groupBy("game_id")
        .agg(count("*").alias("countries"))
    )


def game_concentration(
    fact: DataFrame,
    as_of: date = AS_OF,
    days: int = TRAILING_DAYS,
    top: int = TOP_COUNTRIES,
) -> DataFrame:
    """Compute each game's top-country share and HHI. Ties are broken to keep at most ``top``."""
    return (
        game_country(fact, as_of, days)
        .select("*", country_place(["game_id"], keep_ties=False))
        .groupBy("game_id")
        .agg(
            top_countries_share(top).alias(f"top{top}_country_share"),
            herfindahl_index().alias("hhi"),
        )
    )


def assign_periods(
    fact: DataFrame, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Filter to the two comparison periods and label each payout with its ``period``.

    'P1' covers the ``days`` days before ``as_of``, and 'P0' is the preceding period.
    """
    current_period = Period.before(as_of, days)
    period_payouts = ending_within(
        fact, current_period.previous().first, current_period.last
    )
    return period_payouts.withColumn(
        "period", when(current_period.holds(), "P1").otherwise("P0")
    )


def aggregate_period_totals(
    fact: DataFrame,
    as_of: date = AS_OF,
    days: int = PERIOD_DAYS,
    group_col: str = "game_id",
) -> DataFrame:
    """Aggregate prize money, tournaments and known countries per period and ``group_col``."""
    return (
        assign_periods(fact, as_of, days)
        .groupBy("period", group_col)
        .agg(
            total().alias("prize_usd"),
            count_distinct("tournament_id").alias("tourneys"),
            count_known_countries().alias("countries"),
        )
    )


def velocity(
    fact: DataFrame, group_col: str, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compare both periods for groups with prize money in either. A missing period counts as 0."""
    pivoted = _pivot_periods(
        aggregate_period_totals(fact, as_of, days, group_col), group_col
    )
    zero_filled = pivoted.withColumns(
        {col_name: zero_if_null(col_name) for col_name in pivoted.columns[1:]}
    )
    return _add_period_deltas(zero_filled.filter(greatest("prize_p1", "prize_p0") > 0))


def game_velocity(
    fact: DataFrame, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute the period-over-period ``velocity`` of each game."""
    return velocity(fact, "game_id", as_of, days)


def game_velocity_matched(
    fact: DataFrame, as_of: date = AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compare both periods like for like, keeping only games with an ID and payouts in both."""
    pivoted = _pivot_periods(aggregate_period_totals(fact, as_of, days), "game_id")
    return _add_period_deltas(pivoted.dropna(subset=["game_id", "t_p1", "t_p0"]))


def top_games_by_prize(totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` games from ``game_total`` by prize money."""
    return _top_games(totals, n, col("prize_usd"))


def top_games_by_hhi(concentration: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` games by HHI, rounded to nine decimals so float error can't break ties."""
    return _top_games(concentration, n, F.round("hhi", 9))


def top_games_by_breadth(breadth: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` games from ``game_breadth`` by country count."""
    return _top_games(breadth, n, col("countries"))


def top_games_by_velocity(changes: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` games from ``game_velocity`` by country delta, then prize delta."""
    return _top_games(changes, n, col("d_countries"), col("d_prize"))


def game_ranking_order(*scores: Column) -> list[Column]:
    """Build a sort order of descending scores, then ascending game ID, all with nulls last."""
    return [*(score.desc_nulls_last() for score in scores), asc_nulls_last("game_id")]


def _top_games(df: DataFrame, n: int, *scores: Column) -> DataFrame:
    return rank_top_n(df, game_ranking_order(*scores), n)


def _pivot_periods(totals: DataFrame, group_col: str) -> DataFrame:
    prefixes = {"prize_usd": "prize", "tourneys": "t", "countries": "c"}
    pivot_exprs = [
        F.max(when(col("period") == period, col(metric))).alias(
            f"{prefix}_{period.lower()}"
        )
        for metric, prefix in prefixes.items()
        for period in ("P1", "P0")
    ]
    return totals.groupBy(group_col).agg(*pivot_exprs)


def _add_period_deltas(pivoted: DataFrame) -> DataFrame:
    return pivoted.withColumns(
        {
            "d_prize": money_difference("prize_p1", "prize_p0"),
            "d_tourneys": col("t_p1") - col("t_p0"),
            "d_countries": col("c_p1") - col("c_p0"),
        }
    )
