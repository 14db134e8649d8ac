"""DuckDB SQL queries for the star schema and the prize reconciliation."""

from prizeledger.plans.cleaning_sql import (
    CLEAN_TOURNAMENTS,
    DEDUP_PAYOUTS,
    PAYOUT_CLEANING_EXPRS,
    dedup_payouts_sql,
)
from prizeledger.plans.fragments_sql import (
    COUNTRY_CODE_EXPR,
    DEDUP_TOURNAMENTS,
    cast_money_sql,
    pool_mismatch_sql,
    safe_divide_sql,
    sum_money_sql,
)


def _payout_fact_sql(source: str) -> str:
    return f"""
SELECT * EXCLUDE (row_seq) REPLACE ({PAYOUT_CLEANING_EXPRS})
FROM ({dedup_payouts_sql(source)}) WHERE tournament_id IS NOT NULL"""


def tournament_payout_totals_sql(source: str) -> str:
    """Return SQL for the total paid per tournament, given a table or subquery of staged payouts."""
    return f"SELECT tournament_id, {sum_money_sql()} AS paid FROM ({_payout_fact_sql(source)}) GROUP BY ALL"


def reconciled(source: str) -> str:
    """Return SQL that deduplicates, cleans and reconciles a table or subquery of staged payouts."""
    return f"""
SELECT payout.* FROM ({_payout_fact_sql(source)}) payout LEFT JOIN ({DEDUP_TOURNAMENTS}) USING (tournament_id)
QUALIFY NOT {pool_mismatch_sql("sum(prize_usd) OVER (PARTITION BY tournament_id)", "total_usd_prize")}"""


FACT_TOURNAMENT = CLEAN_TOURNAMENTS
FACT_PLAYER_RESULT = _payout_fact_sql("player_results")
CLEAN_PAYOUTS = reconciled("player_results")

DIM_GAME = f"""
SELECT game_id, trim(game_name, ' ') AS game_name
FROM games SEMI JOIN ({DEDUP_TOURNAMENTS}) USING (game_id)"""

DIM_COUNTRY = (
    f"SELECT DISTINCT {COUNTRY_CODE_EXPR} AS country_code FROM ({DEDUP_PAYOUTS})"
)

DIM_DATE = """
SELECT moment::DATE AS calendar_date, year(moment)::INT AS calendar_year,
    monthname(moment) AS month_name, month(moment)::INT AS month_number,
    strftime(moment, '%Y%m')::INT AS year_month
FROM (
    SELECT unnest(generate_series(min(end_date), max(end_date), INTERVAL 1 DAY)) AS moment
    FROM player_results)"""

_ORPHAN_COUNT_EXPR = (
    "count(game_id) FILTER (game_id NOT IN (SELECT game_id FROM played))"
)

BUILD_STAR_SCHEMA = f"""
WITH played AS ({DIM_GAME})
SELECT 'fact_player_result' AS table_name, count(*) AS row_count, {sum_money_sql()} AS prize_usd,
    {_ORPHAN_COUNT_EXPR} AS orphan_rows
FROM ({FACT_PLAYER_RESULT})
UNION ALL SELECT 'fact_tournament', count(*), {sum_money_sql(amount="total_usd_prize")}, {_ORPHAN_COUNT_EXPR}
FROM ({FACT_TOURNAMENT})
UNION ALL SELECT 'dim_game', count(*), NULL, 0 FROM played
UNION ALL SELECT 'dim_country', count(*), NULL, 0 FROM ({DIM_COUNTRY})"""

PRIZE_RECONCILIATION = f"""
SELECT tournament_id, game_name, tournament_name, total_usd_prize AS prize_tournament,
    paid AS prize_players, {cast_money_sql("paid - total_usd_prize")} AS delta_abs,
    {safe_divide_sql("delta_abs", "total_usd_prize")} AS delta_pct
FROM ({CLEAN_TOURNAMENTS}) LEFT JOIN ({tournament_payout_totals_sql("player_results")}) USING (tournament_id)"""

STORE_RECONCILIATION = PRIZE_RECONCILIATION
