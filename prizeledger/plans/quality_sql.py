"""DuckDB SQL definitions of the data quality checks and audits."""

from prizeledger.plans.cleaning_sql import DEDUP_EXACT, DEDUP_PAYOUTS
from prizeledger.plans.fragments_sql import (
    DEDUP_TOURNAMENTS,
    IS_KNOWN_COUNTRY,
    MONTH_START_EXPR,
    IS_RECENT,
    pool_mismatch_sql,
    sum_money_sql,
)
from prizeledger.plans.warehouse_sql import (
    CLEAN_PAYOUTS,
    FACT_PLAYER_RESULT,
    PRIZE_RECONCILIATION,
)


def _primary_key_check_sql(table: str, key: str) -> str:
    return f"""
SELECT {key} AS key_value, count(*) AS row_count FROM {table}
GROUP BY ALL HAVING key_value IS NULL OR row_count > 1"""


def _foreign_key_check_sql(child: str, parent: str, key: str) -> str:
    return f"""
SELECT {key} AS key_value, count(*) AS row_count FROM {child} ANTI JOIN {parent} USING ({key})
WHERE {key} IS NOT NULL GROUP BY ALL"""


BAD_DATES = """
SELECT row_seq, tournament_id, tournament_name, start_date, end_date,
    if(end_date IS NULL, 'missing_end', 'end_before_start') AS problem
FROM tournaments WHERE end_date IS NULL OR end_date < start_date"""

DUPLICATE_KEYS = """
SELECT tournament_id, count(*) AS row_count FROM tournaments GROUP BY ALL HAVING row_count > 1"""

CHECK_PRIMARY_KEY = _primary_key_check_sql("tournaments", "tournament_id")
CHECK_FOREIGN_KEY = _foreign_key_check_sql("player_results", "games", "game_id")

KEY_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{check_name}' AS check_name, * FROM ({check_sql})"
    for check_name, check_sql in (
        ("tournaments_pk", CHECK_PRIMARY_KEY),
        ("games_pk", _primary_key_check_sql("games", "game_id")),
        (
            "tournaments_game_fk",
            _foreign_key_check_sql("tournaments", "games", "game_id"),
        ),
        ("payouts_game_fk", CHECK_FOREIGN_KEY),
        (
            "payouts_tournament_fk",
            _foreign_key_check_sql("player_results", "tournaments", "tournament_id"),
        ),
    )
)

NEGATIVE_PRIZES = f"""
SELECT row_seq, tournament_id, game_id, player_id, prize_usd,
    CASE WHEN tournament_id IS NOT NULL THEN (
        SELECT coalesce({sum_money_sql("prize_usd > 0")}, 0) FROM player_results
        WHERE tournament_id = negative.tournament_id) END AS tournament_positive_usd
FROM player_results negative WHERE prize_usd < 0"""

_IS_FLAGGED = pool_mismatch_sql("prize_players", "prize_tournament")
_IS_ABOVE_THRESHOLD = pool_mismatch_sql(
    "prize_players", "prize_tournament", "threshold_pct"
)

RECON_TRIAGE = f"""
SELECT tournament_id, row_number() OVER (ORDER BY abs(delta_pct) DESC, tournament_id) AS place,
    * EXCLUDE (tournament_id)
FROM ({PRIZE_RECONCILIATION}) WHERE {_IS_FLAGGED}"""

RECON_SUMMARY = f"""
SELECT threshold_pct, count(tournament_id) AS tournaments,
    count(*) FILTER ({_IS_ABOVE_THRESHOLD}) AS flagged,
    count(*) FILTER ({_IS_ABOVE_THRESHOLD} AND delta_abs > 0) AS overpaid,
    flagged / nullif(count(tournament_id), 0) AS flagged_share,
    coalesce({sum_money_sql(_IS_ABOVE_THRESHOLD, "prize_players")}, 0) AS flagged_prize_usd
FROM (VALUES (5), (10), (20)) AS thresholds (threshold_pct)
LEFT JOIN ({PRIZE_RECONCILIATION}) ON true GROUP BY threshold_pct"""

_IS_RETAINED = "NOT merged OR player_id IS NOT NULL"

UNKNOWN_SLOT_LOSS = f"""
WITH sums AS (
    SELECT tournament_id, count(*) FILTER (NOT merged) AS slots_loaded,
        count(*) FILTER (merged AND player_id IS NULL) AS slots_merged,
        {sum_money_sql("merged", "nullif(prize_usd, 0)")} AS prize_merged,
        {sum_money_sql(_IS_RETAINED, "nullif(prize_usd, 0)")} AS prize_kept
    FROM (
        SELECT *, true AS merged FROM ({DEDUP_PAYOUTS})
        UNION ALL SELECT *, false FROM player_results WHERE player_id IS NULL)
    WHERE tournament_id IS NOT NULL GROUP BY ALL HAVING slots_loaded > 0)
SELECT sums.*, {pool_mismatch_sql("prize_merged", "total_usd_prize")} AS fails_merged,
    {pool_mismatch_sql("prize_kept", "total_usd_prize")} AS fails_kept
FROM sums LEFT JOIN ({DEDUP_TOURNAMENTS}) USING (tournament_id)"""

_CLEANING_STEPS = {
    "loaded": "player_results",
    "exact_copies": f"({DEDUP_EXACT})",
    "best_rows": f"({DEDUP_PAYOUTS})",
    "with_tournament": f"({FACT_PLAYER_RESULT})",
    "reconciled": "fact",
    "last_365_days": f"fact WHERE {IS_RECENT}",
    "known_country": f"fact WHERE {IS_RECENT} AND {IS_KNOWN_COUNTRY}",
}

_STEP_TOTALS = " UNION ALL ".join(
    f"""SELECT {step_no} AS step_no, '{step_name}' AS step_name, count(*) AS row_count,
    count(DISTINCT tournament_id) AS tournaments, coalesce({sum_money_sql()}, 0) AS prize_usd
FROM {source_sql}"""
    for step_no, (step_name, source_sql) in enumerate(_CLEANING_STEPS.items(), start=1)
)

CLEANING_WATERFALL = f"""
WITH fact AS ({CLEAN_PAYOUTS})
SELECT *, coalesce(lag(row_count) OVER (ORDER BY step_no) - row_count, 0) AS rows_removed
FROM ({_STEP_TOTALS})"""

PAYOUT_ALIGNMENT_AUDIT = f"""
SELECT tournament_id, count(*) AS payouts,
    count(*) FILTER (paid.end_date IS DISTINCT FROM listed.end_date) AS date_mismatches,
    count(*) FILTER (paid.game_id IS DISTINCT FROM listed.game_id) AS game_mismatches,
    count(*) FILTER (trim(paid.tournament_name, ' ')
        IS DISTINCT FROM trim(listed.tournament_name, ' ')) AS name_mismatches
FROM player_results paid JOIN ({DEDUP_TOURNAMENTS}) listed USING (tournament_id)
GROUP BY ALL HAVING date_mismatches + game_mismatches + name_mismatches > 0"""

_RECON_STATUSES = f"""
SELECT tournament_id, {MONTH_START_EXPR} AS month_start,
    if(delta_pct IS NULL, 'unchecked', if({_IS_FLAGGED}, 'flagged', 'ok')) AS recon_status
FROM ({PRIZE_RECONCILIATION}) JOIN ({DEDUP_TOURNAMENTS}) USING (tournament_id)"""

UNRESOLVED_MISMATCHES = f"""
WITH explained AS (
    SELECT tournament_id FROM recon_reviews WHERE cause IS NOT NULL
    GROUP BY ALL HAVING last(cause ORDER BY reviewed_at, review_id) <> 'none')
SELECT *, unresolved / tournaments AS unresolved_share, unresolved_share < 0.01 AS on_target
FROM (
    SELECT month_start, count(*) AS tournaments,
        count(*) FILTER (recon_status = 'flagged') AS flagged,
        count(*) FILTER (recon_status = 'flagged' AND explained.tournament_id IS NULL) AS unresolved
    FROM ({_RECON_STATUSES}) LEFT JOIN explained USING (tournament_id) GROUP BY ALL)"""

AUDIT_SAMPLE = f"""
SELECT *, count(*) OVER stratum AS stratum_size,
    (row_number() OVER (stratum ORDER BY sha256('audit:' || tournament_id)))::INT AS draw_no
FROM ({_RECON_STATUSES})
WINDOW stratum AS (PARTITION BY month_start, recon_status) QUALIFY draw_no <= 5"""

DUPLICATE_LISTINGS = """
WITH entrants AS (
    SELECT DISTINCT tournament_id, player_id, min(game_id) OVER event AS game_id,
        min(end_date) OVER event AS last_day, count(DISTINCT player_id) OVER event AS size
    FROM player_results WINDOW event AS (PARTITION BY tournament_id))
SELECT a.tournament_id AS tournament_a, b.tournament_id AS tournament_b, game_id,
    count(*) AS shared_players, count(*) / (a.size + b.size - count(*)) AS similarity
FROM entrants a JOIN entrants b USING (game_id, player_id)
WHERE a.tournament_id < b.tournament_id AND abs(a.last_day - b.last_day) <= 1
GROUP BY tournament_a, tournament_b, game_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""

DUPLICATE_LISTING_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([tournament_a, tournament_b]) AS here,
        unnest([tournament_b, tournament_a]) AS there
    FROM ({DUPLICATE_LISTINGS})),
reached (tournament_id, here) AS (
    SELECT here, here FROM links
    UNION SELECT tournament_id, there FROM reached JOIN links USING (here))
SELECT tournament_id, min(here) AS canonical_id, count(*) AS group_size,
    tournament_id <> min(here) AS redundant
FROM reached GROUP BY tournament_id"""
