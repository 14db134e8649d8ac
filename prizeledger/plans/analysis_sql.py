"""DuckDB SQL equivalents of the analysis views and their top-N rankings."""

from prizeledger.plans.fragments_sql import (
    IS_KNOWN_COUNTRY,
    P0,
    P1,
    IS_RECENT,
    cast_money_sql,
    add_game_name_sql,
    top_n_sql,
    safe_divide_sql,
    sum_money_sql,
)
from prizeledger.plans.warehouse_sql import CLEAN_PAYOUTS

_ROWS = f"SELECT * EXCLUDE (game_name, tournament_name) FROM ({CLEAN_PAYOUTS})"

TRAILING_WINDOW = f"{_ROWS} WHERE {IS_RECENT}"
KNOWN_ONLY = f"{_ROWS} WHERE {IS_KNOWN_COUNTRY}"
ASSIGN_PERIODS = (
    f"SELECT *, if({P1}, 'P1', 'P0') AS period FROM ({_ROWS}) WHERE {P1} OR {P0}"
)

COUNTRY_SUMS = f"""
SELECT game_id, country_code, {sum_money_sql()} AS prize_usd
FROM ({TRAILING_WINDOW}) WHERE {IS_KNOWN_COUNTRY} GROUP BY ALL"""

GAME_COUNTRY = add_game_name_sql(COUNTRY_SUMS)

GAME_TOTAL = add_game_name_sql(f"""
SELECT game_id, {sum_money_sql()} AS prize_usd, count(DISTINCT tournament_id) AS tourneys
FROM ({TRAILING_WINDOW}) GROUP BY ALL""")

GAME_BREADTH = add_game_name_sql(f"""
SELECT game_id, count(DISTINCT country_code) AS countries
FROM ({TRAILING_WINDOW}) WHERE {IS_KNOWN_COUNTRY} GROUP BY ALL""")

GAME_CONCENTRATION = add_game_name_sql(f"""
SELECT game_id, {safe_divide_sql("list_sum(prizes[1:5])", "known")} AS top5_country_share,
    list_sum([pow({safe_divide_sql("prize", "known")}, 2) FOR prize IN prizes]) AS hhi
FROM (
    SELECT game_id, list(prize_usd ORDER BY prize_usd DESC NULLS LAST) AS prizes,
        {sum_money_sql()} AS known
    FROM ({COUNTRY_SUMS}) GROUP BY ALL)""")

PERIOD_TOTALS = f"""
SELECT period, game_id, {sum_money_sql()} AS prize_usd, count(DISTINCT tournament_id) AS tourneys,
    count(DISTINCT country_code) FILTER ({IS_KNOWN_COUNTRY}) AS countries
FROM ({ASSIGN_PERIODS}) GROUP BY ALL"""


def period_comparison_sql(by: str, default_prize: str = "0") -> str:
    """Build a period-over-period comparison query grouped by the ``by`` column."""
    return f"""
SELECT *, {cast_money_sql("prize_p1 - prize_p0")} AS d_prize, t_p1 - t_p0 AS d_tourneys,
    c_p1 - c_p0 AS d_countries
FROM (
    SELECT {by},
        coalesce({sum_money_sql(P1)}, {default_prize}) AS prize_p1,
        coalesce({sum_money_sql(P0)}, {default_prize}) AS prize_p0,
        count(DISTINCT tournament_id) FILTER ({P1}) AS t_p1,
        count(DISTINCT tournament_id) FILTER ({P0}) AS t_p0,
        count(DISTINCT country_code) FILTER ({P1} AND {IS_KNOWN_COUNTRY}) AS c_p1,
        count(DISTINCT country_code) FILTER ({P0} AND {IS_KNOWN_COUNTRY}) AS c_p0
    FROM ({CLEAN_PAYOUTS}) GROUP BY {by})"""


VELOCITY = f"{period_comparison_sql('game_id')} WHERE greatest(prize_p1, prize_p0) > 0"
GAME_VELOCITY = add_game_name_sql(VELOCITY)
GAME_VELOCITY_MATCHED = f"""
{period_comparison_sql("game_id", "NULL")} WHERE game_id IS NOT NULL AND t_p1 > 0 AND t_p0 > 0"""

TOP_GAMES_BY_PRIZE = top_n_sql(GAME_TOTAL, "prize_usd DESC, game_id", 10)
TOP_GAMES_BY_HHI = top_n_sql(GAME_CONCENTRATION, "round(hhi, 9) DESC, game_id", 10)
TOP_GAMES_BY_BREADTH = top_n_sql(GAME_BREADTH, "countries DESC, game_id", 10)
TOP_GAMES_BY_VELOCITY = top_n_sql(
    GAME_VELOCITY, "d_countries DESC, d_prize DESC, game_id", 10
)

PUBLISH_ANALYSIS_VIEWS = " UNION ALL ".join(
    f"SELECT '{label}' AS board, place, game_id, game_name, {score_col}::DOUBLE AS score FROM ({query})"
    for label, score_col, query in (
        ("prize", "prize_usd", TOP_GAMES_BY_PRIZE),
        ("hhi", "hhi", TOP_GAMES_BY_HHI),
        ("breadth", "countries", TOP_GAMES_BY_BREADTH),
        ("velocity", "d_countries", TOP_GAMES_BY_VELOCITY),
    )
)

PUBLISHED_VIEW_SIZES = " UNION ALL ".join(
    f"SELECT '{view_name}' AS table_name, count(*) AS row_count FROM ({query})"
    for view_name, query in (
        ("v_game_country", GAME_COUNTRY),
        ("v_game_total", GAME_TOTAL),
        ("v_game_concentration", GAME_CONCENTRATION),
        ("v_game_breadth", GAME_BREADTH),
        ("v_game_velocity", GAME_VELOCITY),
    )
)
