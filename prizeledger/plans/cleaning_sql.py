"""DuckDB reference queries for the deduplication and cleaning jobs."""

from prizeledger.plans.fragments_sql import (
    DEDUP_ORDER,
    COUNTRY_CODE_EXPR,
    DEDUP_TOURNAMENTS,
    PAYOUT_COLUMNS,
    PAYOUT_KEY,
    TEAM_FLAG_EXPR,
)

_TRIMMED_NAME_EXPRS = (
    "trim(game_name, ' ') AS game_name, trim(tournament_name, ' ') AS tournament_name"
)
_TRIMMED_TEXT_EXPRS = (
    f"{_TRIMMED_NAME_EXPRS}, trim(event_location, ' ') AS event_location"
)
_COUNTRY_EXPR = f"{COUNTRY_CODE_EXPR} AS country_code"
_TEAMPLAY_EXPR = f"{TEAM_FLAG_EXPR} AS teamplay"
_PRIZE_EXPR = "nullif(prize_usd, 0) AS prize_usd"
_YEAR_EXPR = "coalesce(year(end_date), event_year)::INT AS event_year"
_LOCATION_EXPR = """if(trim(event_location, ' ') ILIKE 'online', 'Online', event_location)
    AS event_location"""

PAYOUT_CLEANING_EXPRS = (
    f"{_TRIMMED_NAME_EXPRS}, {_COUNTRY_EXPR}, {_TEAMPLAY_EXPR}, {_PRIZE_EXPR}"
)


def _dedup_best_sql(relation: str) -> str:
    return f"""
SELECT * FROM {relation}
QUALIFY row_number() OVER (PARTITION BY {PAYOUT_KEY} ORDER BY {DEDUP_ORDER}, row_seq DESC) = 1"""


def _dedup_exact_sql(relation: str) -> str:
    return (
        f"SELECT min(row_seq) AS row_seq, {PAYOUT_COLUMNS} FROM {relation} GROUP BY ALL"
    )


def dedup_payouts_sql(relation: str) -> str:
    """Build a query that applies exact, then rank-based deduplication to a table or subquery."""
    return _dedup_best_sql(f"({_dedup_exact_sql(relation)})")


def _backfill_game_name_sql(relation: str, lookup_name_expr: str) -> str:
    return f"""
SELECT own.* REPLACE (if(coalesce(own.game_name, '') = '' AND games.game_id IS NOT NULL,
    {lookup_name_expr}, own.game_name) AS game_name)
FROM {relation} own LEFT JOIN games ON games.game_id = own.game_id"""


DEDUP_EXACT = _dedup_exact_sql("player_results")
DEDUP_BEST = _dedup_best_sql("player_results")
DEDUP_PAYOUTS = dedup_payouts_sql("player_results")

NORMALIZE_PAYOUTS = f"SELECT * REPLACE ({PAYOUT_CLEANING_EXPRS}) FROM player_results"
NORMALIZE_COUNTRY = f"SELECT * REPLACE ({_COUNTRY_EXPR}) FROM player_results"
NULLIFY_ZERO_PRIZE = f"SELECT * REPLACE ({_PRIZE_EXPR}) FROM player_results"
TRIM_TEXT = f"SELECT * REPLACE ({_TRIMMED_TEXT_EXPRS}) FROM tournaments"
NORMALIZE_TEAMPLAY = f"SELECT * REPLACE ({_TEAMPLAY_EXPR}) FROM tournaments"
REPAIR_YEAR = f"SELECT * REPLACE ({_YEAR_EXPR}) FROM tournaments"
STANDARDIZE_LOCATION = f"SELECT * REPLACE ({_LOCATION_EXPR}) FROM tournaments"
BACKFILL_GAME_NAME = _backfill_game_name_sql("tournaments", "games.game_name")

CLEAN_TOURNAMENTS = _backfill_game_name_sql(
    f"""(SELECT * EXCLUDE (row_seq) REPLACE ({_TEAMPLAY_EXPR}, {_YEAR_EXPR}, {_LOCATION_EXPR})
    FROM (SELECT * REPLACE ({_TRIMMED_TEXT_EXPRS}) FROM ({DEDUP_TOURNAMENTS})))""",
    "trim(games.game_name, ' ')",
)

ROW_FINGERPRINT = f"""
SELECT row_seq, sha256(concat_ws('|', {PAYOUT_COLUMNS})) AS fingerprint FROM player_results"""

ROW_FINGERPRINTS = f"""
SELECT *, row_number() OVER (PARTITION BY fingerprint ORDER BY row_seq) AS copy_no
FROM ({ROW_FINGERPRINT})"""

CANONICALIZE_NAMES = """
WITH spellings AS (
    SELECT game_id, trim(game_name, ' ') AS spelling, count(*) AS row_count
    FROM (FROM player_results UNION ALL BY NAME FROM tournaments) GROUP BY ALL)
SELECT game_id, spelling AS game_name,
    min(spelling) OVER (PARTITION BY game_id, lower(strip_accents(spelling))) AS canonical_name,
    row_count
FROM spellings WHERE game_id IS NOT NULL AND spelling <> ''"""
