"""DuckDB SQL definitions of the report measures."""

from prizeledger.plans.cleaning_sql import CLEAN_TOURNAMENTS
from prizeledger.plans.fragments_sql import (
    IS_KNOWN_COUNTRY,
    cast_money_sql,
    safe_divide_sql,
    sum_money_sql,
)
from prizeledger.plans.warehouse_sql import CLEAN_PAYOUTS

_LAST_PERIOD_FILTER = (
    f"{IS_KNOWN_COUNTRY} AND end_date BETWEEN DATE '2025-03-12' AND DATE '2025-09-07'"
)
_PREV_PERIOD_FILTER = (
    f"{IS_KNOWN_COUNTRY} AND end_date BETWEEN DATE '2024-09-13' AND DATE '2025-03-11'"
)
_SINGLE_COUNTRY_PRIZE_EXPR = f"CASE WHEN count(DISTINCT country_code) = 1 THEN {sum_money_sql(IS_KNOWN_COUNTRY)} END"

PRIZE_DELTA_EXPR = cast_money_sql(
    """CASE WHEN coalesce(prize_last, prize_prev) IS NOT NULL
    THEN coalesce(prize_last, 0) - coalesce(prize_prev, 0) END"""
)


def measures_sql(source_sql: str, group_by: str) -> str:
    """Build a query for all measures, grouped by the comma-separated ``group_by`` columns."""
    return f"""
WITH grouped AS (SELECT *, struct_pack({group_by}) AS grain FROM ({source_sql})),
countries AS (
    SELECT grain, sum(prize_usd) AS prize, sum(sum(prize_usd)) OVER (PARTITION BY grain) AS known,
        rank() OVER (PARTITION BY grain ORDER BY sum(prize_usd) DESC NULLS LAST) AS place
    FROM grouped WHERE {IS_KNOWN_COUNTRY} GROUP BY grain, country_code),
concentration AS (
    SELECT grain, {sum_money_sql("place <= 5", "prize")} AS top_country_prize,
        sum(pow({safe_divide_sql("prize", "known")}, 2)) AS hhi
    FROM countries GROUP BY grain),
totals AS (
    SELECT grain, {group_by}, {sum_money_sql()} AS total_prize, {sum_money_sql(IS_KNOWN_COUNTRY)} AS known_prize,
        {sum_money_sql(_LAST_PERIOD_FILTER)} AS prize_last, {sum_money_sql(_PREV_PERIOD_FILTER)} AS prize_prev,
        count(DISTINCT tournament_id) AS tournament_count,
        count(DISTINCT country_code) FILTER ({IS_KNOWN_COUNTRY}) AS country_count,
        count(DISTINCT country_code) FILTER ({_LAST_PERIOD_FILTER}) AS countries_last,
        count(DISTINCT country_code) FILTER ({_PREV_PERIOD_FILTER}) AS countries_prev,
        {_SINGLE_COUNTRY_PRIZE_EXPR} AS prize_by_country
    FROM grouped GROUP BY grain, {group_by})
SELECT *, {safe_divide_sql("top_country_prize", "known_prize")} AS top_country_share,
    {PRIZE_DELTA_EXPR} AS prize_delta, countries_last - countries_prev AS countries_delta
FROM totals LEFT JOIN concentration USING (grain)"""


def pareto_sql(source_sql: str, group_by: str) -> str:
    """Build a country Pareto curve query, grouped by the comma-separated ``group_by`` columns."""
    return f"""
WITH sums AS (
    SELECT {group_by}, country_code, {sum_money_sql()} AS own FROM ({source_sql}) WHERE {IS_KNOWN_COUNTRY} GROUP BY ALL),
ranked AS (
    SELECT *, (dense_rank() OVER (PARTITION BY {group_by} ORDER BY own DESC))::INT AS prize_rank,
        list_sort(list(own) OVER (PARTITION BY {group_by}), 'DESC', 'NULLS LAST') AS prizes
    FROM sums),
accumulated AS (
    SELECT *,
        {cast_money_sql("list_sum([p FOR p IN prizes IF p >= prizes[prize_rank]])")} AS cumulative_prize,
        {cast_money_sql("list_sum([p FOR p IN prizes IF p >= own])")} AS running_prize
    FROM ranked WHERE own > 0)
SELECT {group_by}, country_code, own AS prize_usd, prize_rank, cumulative_prize, running_prize,
    {safe_divide_sql("cumulative_prize", "list_sum(prizes)")} AS cumulative_share
FROM accumulated"""


_GAME_MEASURES = measures_sql(CLEAN_PAYOUTS, "game_id")
_PARETO = pareto_sql(CLEAN_PAYOUTS, "game_id")

TOTAL_PRIZE = f"SELECT game_id, total_prize FROM ({_GAME_MEASURES})"
KNOWN_PRIZE = f"SELECT game_id, known_prize FROM ({_GAME_MEASURES})"
TOURNAMENT_COUNT = f"SELECT game_id, tournament_count FROM ({_GAME_MEASURES})"
COUNTRY_COUNT = f"SELECT game_id, country_count FROM ({_GAME_MEASURES})"
TOP_COUNTRY_PRIZE = f"SELECT game_id, top_country_prize FROM ({_GAME_MEASURES})"
TOP_COUNTRY_SHARE = f"SELECT game_id, top_country_share FROM ({_GAME_MEASURES})"
HHI = f"SELECT game_id, hhi FROM ({_GAME_MEASURES})"
PRIZE_LAST = f"SELECT game_id, prize_last FROM ({_GAME_MEASURES})"
PRIZE_PREV = f"SELECT game_id, prize_prev FROM ({_GAME_MEASURES})"
PRIZE_DELTA = f"SELECT game_id, prize_delta FROM ({_GAME_MEASURES})"
COUNTRIES_LAST = f"SELECT game_id, countries_last FROM ({_GAME_MEASURES})"
COUNTRIES_PREV = f"SELECT game_id, countries_prev FROM ({_GAME_MEASURES})"
COUNTRIES_DELTA = f"SELECT game_id, countries_delta FROM ({_GAME_MEASURES})"
COUNTRY_RANK = f"SELECT game_id, country_code, prize_rank FROM ({_PARETO})"
CUMULATIVE_PRIZE = f"SELECT game_id, country_code, cumulative_prize FROM ({_PARETO})"
CUMULATIVE_SHARE = f"SELECT game_id, country_code, cumulative_share FROM ({_PARETO})"

PRIZE_BY_COUNTRY = f"""
SELECT game_id, country_code, {_SINGLE_COUNTRY_PRIZE_EXPR} AS prize_by_country
FROM ({CLEAN_PAYOUTS}) GROUP BY game_id, country_code"""

CONCENTRATION_MEASURES = f"""
SELECT tournament_id, known_prize, top_country_prize AS top5_prize, top_country_share AS top5_share,
    hhi
FROM ({measures_sql(CLEAN_PAYOUTS, "tournament_id")})"""

CORE_MEASURES_CUBE = f"""
SELECT ['game_year_country', 'game_year', 'game_country', 'game', 'year_country', 'year', 'country',
        'all'][1 + grouping(game_id, end_year, country_code)] AS grain,
    game_id, end_year, country_code, {sum_money_sql()} AS total_prize, {sum_money_sql(IS_KNOWN_COUNTRY)} AS known_prize,
    count(DISTINCT tournament_id) AS tournaments,
    count(DISTINCT country_code) FILTER ({IS_KNOWN_COUNTRY}) AS countries, {_SINGLE_COUNTRY_PRIZE_EXPR} AS prize_by_country
FROM (SELECT *, year(end_date)::INT AS end_year FROM ({CLEAN_PAYOUTS}))
GROUP BY CUBE (game_id, end_year, country_code) HAVING count(*) > 0"""

STAR_SLICE = f"""
WITH listed AS (
    SELECT game_id, count(*) AS listed_tournaments,
        {sum_money_sql(amount="total_usd_prize")} AS listed_pool_usd
    FROM ({CLEAN_TOURNAMENTS}) GROUP BY ALL),
chosen AS (
    SELECT * FROM ({CLEAN_PAYOUTS}) WHERE country_code IN ('US', 'BR', 'DE', 'KR', 'IN')
    AND year(end_date) IN (2024, 2025) AND month(end_date) BETWEEN 4 AND 9)
SELECT game_id, {sum_money_sql()} AS prize_usd, count(DISTINCT tournament_id) AS paid_tournaments,
    count(DISTINCT country_code) AS countries, listed_tournaments, listed_pool_usd
FROM games JOIN listed USING (game_id) LEFT JOIN chosen USING (game_id)
WHERE trim(games.game_name, ' ') IN
    ('Vexmoor Crown Tactics', 'Ironquill Arena', 'Sköldrift', 'Pocket Quoralis', 'Rustpetal Derby')
GROUP BY ALL"""
