"""DuckDB reference queries for each streaming job's output after all input is processed."""

from prizeledger.plans.cleaning_sql import DEDUP_EXACT, NORMALIZE_COUNTRY
from prizeledger.plans.fragments_sql import (
    AMOUNT_EXPR,
    DEDUP_ORDER,
    COUNTRY_CODE_EXPR,
    DEDUP_TOURNAMENTS,
    IS_KNOWN_COUNTRY,
    PAYOUT_KEY,
    TEAM_FLAG_EXPR,
    add_game_name_sql,
    pool_mismatch_sql,
    equal_split_sql,
    safe_divide_sql,
    sum_money_sql,
)
from prizeledger.plans.ingest_sql import judged

STREAM_RESPONSE_INGEST = f"""
SELECT endpoint, request_key, count(*) AS responses, count(reason) AS failures,
    max(response_id) FILTER (reason IS NULL) AS current_response_id,
    (arg_max(len(records), response_id) FILTER (reason IS NULL))::INT AS record_count
FROM ({judged("api_responses")})
WHERE endpoint IN ('solo_results', 'team_results', 'team_players') GROUP BY ALL"""

STREAM_CLEAN_UPDATES = add_game_name_sql(
    f"""
SELECT DISTINCT update_id, tournament_id, game_id, end_date, player_id, {COUNTRY_CODE_EXPR} AS country_code,
    nullif(prize_usd, 0) AS prize_usd, {TEAM_FLAG_EXPR} AS teamplay
FROM result_updates WHERE tournament_id IS NOT NULL""",
    leading="update_id, tournament_id",
)

STREAM_BEST_PAYOUTS = f"""
SELECT update_id, {PAYOUT_KEY}, end_date, country_code, prize_usd, teamplay FROM result_updates
QUALIFY row_number() OVER (PARTITION BY {PAYOUT_KEY} ORDER BY {DEDUP_ORDER}, update_id DESC) = 1"""

STREAM_TEAM_SHARES = f"""
SELECT *, {equal_split_sql("team_prize", "known_players + unknown_players")} AS share_usd
FROM (
    SELECT tournament_id, team_id, {AMOUNT_EXPR} AS team_prize,
        (SELECT count(*) FROM team_rosters WHERE tournament_id = team.tournament_id
            AND team_id IS NOT DISTINCT FROM team.team_id) AS known_players,
        greatest(coalesce(unknown_player_count, 0), 0) AS unknown_players
    FROM team_results team)
QUALIFY row_number() OVER (
    PARTITION BY tournament_id, team_id ORDER BY team_prize DESC, unknown_players DESC) = 1"""

STREAM_SLIDING_PRIZE = f"""
SELECT game_id, end_date - back AS window_start, window_start + 180 AS window_end,
    count(*) AS payouts, {sum_money_sql()} AS prize_usd
FROM (SELECT *, unnest(range(180))::INT AS back FROM ({DEDUP_EXACT}))
WHERE tournament_id IS NOT NULL AND (end_date - back - DATE '1970-01-01') % 30 = 0
GROUP BY game_id, window_start"""

STREAM_RECON_ALERTS = f"""
SELECT first_update_id, tournament_id, total_usd_prize AS pool_usd, prize_players,
    {safe_divide_sql("prize_players - pool_usd", "pool_usd")} AS delta_pct
FROM (
    SELECT tournament_id, pulled_at, min(update_id) AS first_update_id,
        {sum_money_sql("prize_usd <> 0")} AS prize_players
    FROM (SELECT DISTINCT * FROM result_updates) GROUP BY ALL)
JOIN ({DEDUP_TOURNAMENTS}) USING (tournament_id) WHERE {pool_mismatch_sql("prize_players", "pool_usd")}"""

STREAM_COUNTRY_ACTIVATIONS = f"""
SELECT game_id, country_code, min(end_date) AS first_paid, max(end_date) AS last_paid,
    first_paid >= DATE '2025-03-11' AS newly_activated
FROM ({NORMALIZE_COUNTRY})
WHERE {IS_KNOWN_COUNTRY} AND game_id IS NOT NULL AND end_date IS NOT NULL AND prize_usd > 0
GROUP BY game_id, country_code"""
