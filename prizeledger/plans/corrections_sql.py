"""DuckDB reference queries for the first run of each correction job."""

from prizeledger.plans.cleaning_sql import DEDUP_PAYOUTS, PAYOUT_CLEANING_EXPRS
from prizeledger.plans.fragments_sql import (
    DEDUP_ORDER,
    DEDUP_TOURNAMENTS,
    MONTH_START_EXPR,
    PAYOUT_COLUMNS,
    PAYOUT_KEY,
    pool_mismatch_sql,
    sum_money_sql,
)
from prizeledger.plans.warehouse_sql import (
    CLEAN_PAYOUTS,
    tournament_payout_totals_sql,
    reconciled,
)

_KEY_EXPR = f"struct_pack({PAYOUT_KEY})::VARCHAR"

_LATEST_PULLS = f"""(
SELECT DISTINCT update_id AS row_seq, {PAYOUT_COLUMNS} FROM result_updates
WHERE tournament_id IS NOT NULL
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY tournament_id))"""

CORRECTED_STAGING = f"""(
SELECT * FROM player_results ANTI JOIN {_LATEST_PULLS} USING (tournament_id) UNION ALL FROM {_LATEST_PULLS})"""

CORRECTED_PAYOUTS = reconciled(CORRECTED_STAGING)


def _recon_status_sql(payout_total: str) -> str:
    return f"""CASE WHEN {payout_total} IS NULL OR coalesce(pool_usd, 0) = 0 THEN 'unchecked'
    WHEN {pool_mismatch_sql(payout_total, "pool_usd")} THEN 'flagged' ELSE 'ok' END"""


APPEND_UNIQUE_PAYOUTS = f"""
SELECT update_id, {PAYOUT_COLUMNS} FROM (SELECT DISTINCT * FROM result_updates)
QUALIFY tournament_id IS NULL OR player_id IS NULL OR game_id IS NULL
    OR (update_id = min(update_id) OVER (PARTITION BY {PAYOUT_KEY})
        AND {_KEY_EXPR} NOT IN (SELECT {_KEY_EXPR} FROM player_results))"""

UPSERT_PAYOUT_CORRECTIONS = f"""
WITH versions AS (
    SELECT *, struct_pack(end_date, country_code, prize_usd) AS stated
    FROM (FROM result_updates UNION ALL BY NAME FROM ({DEDUP_PAYOUTS}))
    WHERE tournament_id IS NOT NULL)
SELECT {PAYOUT_KEY}, end_date, country_code, prize_usd,
    CASE WHEN count(row_seq) OVER same_key = 0 THEN 'inserted'
        WHEN stated IS DISTINCT FROM any_value(stated) FILTER (update_id IS NULL) OVER same_key
        THEN 'updated' ELSE 'unchanged' END AS outcome
FROM versions WINDOW same_key AS (PARTITION BY {PAYOUT_KEY})
QUALIFY row_number() OVER (same_key ORDER BY pulled_at DESC, prize_usd DESC, update_id DESC) = 1"""

REPLACE_REPULLED_TOURNAMENTS = f"""
WITH resulting AS {CORRECTED_STAGING},
lost AS (
    SELECT tournament_id, player_id FROM player_results
    EXCEPT SELECT tournament_id, player_id FROM resulting)
SELECT tournament_id, EXISTS (FROM result_updates WHERE tournament_id = own.tournament_id) repulled,
    (SELECT count(*) FROM player_results WHERE tournament_id = own.tournament_id) AS rows_before,
    count(*) AS rows_after, {sum_money_sql()} AS prize_usd,
    (SELECT count(player_id) FROM lost WHERE tournament_id = own.tournament_id) AS players_removed
FROM resulting own WHERE tournament_id IS NOT NULL GROUP BY tournament_id"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT {MONTH_START_EXPR} AS month_start, game_id, country_code,
    count(*) FILTER (NOT restated) AS payouts_before, count(*) FILTER (restated) AS payouts_after,
    coalesce({sum_money_sql("NOT restated")}, 0) AS prize_before,
    coalesce({sum_money_sql("restated")}, 0) AS prize_after
FROM (
    SELECT *, false AS restated FROM ({CLEAN_PAYOUTS})
    UNION ALL SELECT *, true FROM ({CORRECTED_PAYOUTS}))
GROUP BY ALL HAVING payouts_before <> payouts_after OR prize_before <> prize_after"""

CORRECTION_IMPACT = f"""
SELECT *, {_recon_status_sql("prize_before")} AS status_before, {_recon_status_sql("prize_after")} AS status_after
FROM (
    SELECT tournament_id, total_usd_prize AS pool_usd, loaded.paid AS prize_before,
        pulled.paid AS prize_after
    FROM ({tournament_payout_totals_sql(_LATEST_PULLS)}) pulled
    LEFT JOIN ({tournament_payout_totals_sql("player_results")}) loaded USING (tournament_id)
    LEFT JOIN ({DEDUP_TOURNAMENTS}) USING (tournament_id))"""

PAYOUT_HISTORY = f"""
WITH copies AS (
    SELECT min(coalesce(row_seq, update_id)) AS first_seq, pulled_at, {PAYOUT_COLUMNS}
    FROM (FROM player_results UNION ALL BY NAME FROM result_updates)
    WHERE tournament_id IS NOT NULL GROUP BY ALL),
best AS (
    SELECT * FROM copies QUALIFY row_number() OVER (
        PARTITION BY {PAYOUT_KEY}, pulled_at ORDER BY {DEDUP_ORDER}, first_seq DESC) = 1),
held AS (
    SELECT * REPLACE ({PAYOUT_CLEANING_EXPRS}), {_KEY_EXPR} AS payout,
        dense_rank() OVER (PARTITION BY tournament_id ORDER BY pulled_at NULLS FIRST) AS step
    FROM best),
runs AS (
    SELECT payout, {PAYOUT_KEY}, end_date, country_code, prize_usd, island,
        min(step) AS first_step, max(step) + 1 AS next_step
    FROM (
        SELECT *, step - row_number() OVER (
            PARTITION BY payout, end_date, country_code, prize_usd ORDER BY step) AS island
        FROM held)
    GROUP BY ALL),
steps AS (SELECT DISTINCT tournament_id AS id, step, pulled_at::TIMESTAMP AS moment FROM held)
SELECT {PAYOUT_KEY}, (rank() OVER (PARTITION BY payout ORDER BY first_step))::INT AS version,
    end_date, country_code, prize_usd,
    (SELECT moment FROM steps WHERE id = tournament_id AND step = first_step) AS valid_from,
    (SELECT moment FROM steps WHERE id = tournament_id AND step = next_step) AS valid_to,
    CASE WHEN (payout, next_step) IN (SELECT (payout, step) FROM held) THEN 'restated'
        WHEN (tournament_id, next_step) IN (SELECT (id, step) FROM steps) THEN 'removed'
        ELSE 'current' END AS status
FROM runs"""
