"""DuckDB SQL equivalents of the scheduled jobs' outputs."""

from prizeledger.plans import analysis_sql, warehouse_sql
from prizeledger.plans.analysis_sql import TRAILING_WINDOW
from prizeledger.plans.corrections_sql import CORRECTED_STAGING
from prizeledger.plans.fragments_sql import MONTH_START_EXPR, sum_money_sql
from prizeledger.plans.ingest_sql import INGEST_PLAYER_PAYOUTS, INGEST_TOURNAMENTS
from prizeledger.plans.quality_sql import RECON_TRIAGE
from prizeledger.plans.reports_sql import (
    COUNTRY_PARETO,
    COUNTRY_PRIZE_MAP,
    GAME_SCORECARD,
    KPI_OVERVIEW,
)
from prizeledger.plans.staging_sql import (
    LOAD_GAMES_CSV,
    LOAD_PAYOUTS_CSV,
    LOAD_TOURNAMENTS_CSV,
)
from prizeledger.plans.warehouse_sql import DIM_DATE

WAREHOUSE_REBUILD = f"""
WITH tournaments AS ({LOAD_TOURNAMENTS_CSV}), games AS ({LOAD_GAMES_CSV}),
player_results AS ({LOAD_PAYOUTS_CSV})
SELECT * FROM ({GAME_SCORECARD})"""

FULL_REFRESH = f"""
WITH tournaments AS (
    SELECT *, row_number() OVER (ORDER BY response_id, record_no) AS row_seq
    FROM ({INGEST_TOURNAMENTS})),
player_results AS (
    SELECT * REPLACE (teamplay::VARCHAR AS teamplay, nullif(country_code, '') AS country_code),
        row_number() OVER () AS row_seq
    FROM ({INGEST_PLAYER_PAYOUTS}))
SELECT game_id, count(*) AS payouts, count(DISTINCT tournament_id) AS tourneys,
    {sum_money_sql()} AS prize_usd
FROM ({TRAILING_WINDOW}) GROUP BY ALL"""

REPORT_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {control_total_expr} AS control_usd FROM ({query})"
    for name, control_total_expr, query in (
        ("dim_date", "NULL", DIM_DATE),
        ("kpi_overview", sum_money_sql("scope = 'game'", "total_prize"), KPI_OVERVIEW),
        ("game_scorecard", sum_money_sql(), GAME_SCORECARD),
        ("country_prize_map", sum_money_sql(), COUNTRY_PRIZE_MAP),
        ("country_pareto", sum_money_sql("scope = 'all'"), COUNTRY_PARETO),
        ("recon_triage", sum_money_sql(amount="prize_players"), RECON_TRIAGE),
    )
)

WAREHOUSE_UPDATE = f"""
WITH corrected AS {CORRECTED_STAGING}
SELECT * FROM (
    WITH player_results AS (FROM corrected), calendar AS ({DIM_DATE}),
    payouts AS (
        SELECT *, {MONTH_START_EXPR} AS month_start,
            tournament_id IN (SELECT tournament_id FROM ({RECON_TRIAGE})) AS flagged
        FROM ({warehouse_sql.FACT_PLAYER_RESULT}))
    SELECT month_start, count(*) AS payouts, {sum_money_sql()} AS prize_usd,
        count(*) FILTER (NOT flagged) AS clean_rows, {sum_money_sql("NOT flagged")} AS clean_prize_usd,
        count(DISTINCT tournament_id) FILTER (flagged) AS flagged_tournaments,
        (SELECT count(*) FROM calendar WHERE date_trunc('month', calendar_date) = month_start)
            AS calendar_days
    FROM payouts GROUP BY month_start)"""

_MATCHED_GAME_COUNT_EXPR = (
    f"count(*) FILTER (game_id IN (SELECT game_id FROM ({warehouse_sql.DIM_GAME})))"
)

PUBLISH_WAREHOUSE = " UNION ALL ".join(
    f"""SELECT '{name}' AS object_name, count(*) AS row_count,
    {sum_money_sql(amount=amount_expr)} AS control_usd, ({matched_count_expr})::BIGINT AS rows_with_game FROM ({query})"""
    for name, amount_expr, matched_count_expr, query in (
        ("dim_game", "NULL", _MATCHED_GAME_COUNT_EXPR, warehouse_sql.DIM_GAME),
        ("dim_country", "NULL", "NULL", warehouse_sql.DIM_COUNTRY),
        ("dim_date", "NULL", "NULL", DIM_DATE),
        (
            "fact_tournament",
            "total_usd_prize",
            _MATCHED_GAME_COUNT_EXPR,
            warehouse_sql.FACT_TOURNAMENT,
        ),
        (
            "fact_player_result",
            "prize_usd",
            _MATCHED_GAME_COUNT_EXPR,
            warehouse_sql.FACT_PLAYER_RESULT,
        ),
        ("v_prize_recon", "prize_players", "NULL", warehouse_sql.PRIZE_RECONCILIATION),
        (
            "fact_player_result_clean",
            "prize_usd",
            _MATCHED_GAME_COUNT_EXPR,
            warehouse_sql.CLEAN_PAYOUTS,
        ),
        (
            "v_game_country",
            "prize_usd",
            _MATCHED_GAME_COUNT_EXPR,
            analysis_sql.GAME_COUNTRY,
        ),
        (
            "v_game_total",
            "prize_usd",
            _MATCHED_GAME_COUNT_EXPR,
            analysis_sql.GAME_TOTAL,
        ),
        (
            "v_game_concentration",
            "NULL",
            _MATCHED_GAME_COUNT_EXPR,
            analysis_sql.GAME_CONCENTRATION,
        ),
        ("v_game_breadth", "NULL", _MATCHED_GAME_COUNT_EXPR, analysis_sql.GAME_BREADTH),
        (
            "v_game_velocity",
            "prize_p1",
            _MATCHED_GAME_COUNT_EXPR,
            analysis_sql.GAME_VELOCITY,
        ),
    )
)
