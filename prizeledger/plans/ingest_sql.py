"""DuckDB reference queries for the ingestion jobs."""

from prizeledger.plans.results_sql import TAG_EXPRS, allocate_payouts_sql


def judged(table: str) -> str:
    """Validate responses, adding a failure ``reason`` if invalid or parsed ``records`` if valid."""
    return f"""
SELECT *, CASE WHEN reason IS NULL THEN
    CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') ELSE [document] END
    END AS records
FROM (
    SELECT *, CASE
        WHEN coalesce(json_type(document), '') NOT IN ('ARRAY', 'OBJECT') THEN 'unreadable'
        WHEN list_contains(json_keys(document), 'ErrorCode') THEN 'api_error' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM {table}))"""


def _day(date_expr: str) -> str:
    return f"TRY_CAST(regexp_extract({date_expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)"


_RECORDS = f"""
SELECT response_id, generate_subscripts(records, 1)::INT AS record_no, endpoint, request_key,
    unnest(records) AS record
FROM ({judged("api_responses")})"""

_LISTINGS = f"""
SELECT response_id, record_no,
    (record ->> 'TournamentId')::BIGINT AS tournament_id, (record ->> 'GameId')::BIGINT AS game_id,
    record ->> 'TournamentName' AS tournament_name,
    record ->> 'StartDate' AS start_date, record ->> 'EndDate' AS end_date,
    record ->> 'Location' AS event_location, (record ->> 'Teamplay')::INT AS teamplay,
    (record ->> 'TotalUSDPrize')::DECIMAL(14, 2) AS total_usd_prize
FROM ({_RECORDS}) WHERE endpoint = 'tournaments'"""

_PARSED_DATES = f"{_day('start_date')} AS start_date, {_day('end_date')} AS end_date"

PARSE_PAYLOADS = f"""
SELECT response_id, record_no, endpoint, request_key AS tournament_id,
    (record ->> 'TournamentTeamId')::BIGINT AS team_id,
    (record ->> 'PlayerId')::BIGINT AS player_id, record ->> 'CountryCode' AS country_code,
    (record ->> 'PrizeUSD')::DECIMAL(14, 2) AS prize_usd,
    (record ->> 'Prize')::DECIMAL(14, 2) AS prize,
    (record ->> 'UnknownPlayerCount')::INT AS unknown_player_count
FROM ({_RECORDS}) WHERE endpoint IN ('solo_results', 'team_results', 'team_players')"""

QUARANTINE_PAYLOADS = f"""
SELECT source_table, response_id, endpoint, request_key, reason,
    (document ->> 'ErrorCode')::INT AS error_code, document ->> 'Error' AS error_message
FROM (
    SELECT *, 'api_responses' AS source_table FROM ({judged("api_responses")})
    UNION ALL BY NAME
    SELECT *, 'game_responses' AS source_table, 'game' AS endpoint, game_id AS request_key
    FROM ({judged("game_responses")}))
WHERE reason IS NOT NULL"""

_GAME_NAMES = f"""
SELECT game_id,
    coalesce(nullif(records[1] ->> 'GameName', ''), records[1] ->> 'Name', '') AS game_name
FROM ({judged("game_responses")}) WHERE reason IS NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY game_id) AND len(records) > 0"""

INGEST_GAMES = f"SELECT * FROM ({_GAME_NAMES}) WHERE game_id IN (SELECT game_id FROM ({_LISTINGS}))"

GAME_LOOKUP = (
    f"SELECT * FROM ({_GAME_NAMES}) WHERE game_id IN (SELECT game_id FROM tournaments)"
)

ATTACH_GAME_NAME = f"""
SELECT response_id, record_no, game_id, coalesce(game_name, '') AS game_name
FROM ({_LISTINGS}) LEFT JOIN ({_GAME_NAMES}) USING (game_id)"""

FILTER_RECENT = f"""
SELECT * FROM ({_LISTINGS})
WHERE {_day("coalesce(nullif(end_date, ''), start_date)")} >= DATE '2024-09-07'"""

NORMALIZE_DATES = f"""
SELECT *, year(end_date)::INT AS event_year
FROM (SELECT * REPLACE ({_PARSED_DATES}) FROM ({_LISTINGS}))"""

INGEST_TOURNAMENTS = f"""
SELECT kept.*, coalesce(game_name, '') AS game_name, year(end_date)::INT AS event_year
FROM (SELECT * REPLACE ({_PARSED_DATES}) FROM ({FILTER_RECENT})) kept
LEFT JOIN ({_GAME_NAMES}) USING (game_id)"""

TAG_REGION_STAGE = (
    f"SELECT DISTINCT tournament_id, tournament_name, {TAG_EXPRS} FROM ({_LISTINGS})"
)

INGEST_PLAYER_PAYOUTS = f"""
WITH answers AS (
    SELECT endpoint, request_key, max(response_id) AS response_id
    FROM ({judged("api_responses")}) WHERE reason IS NULL GROUP BY ALL),
answered AS (SELECT * FROM ({PARSE_PAYLOADS}) SEMI JOIN answers USING (response_id)),
solo_results AS (SELECT * FROM answered WHERE endpoint = 'solo_results'),
team_rosters AS (SELECT * FROM answered WHERE endpoint = 'team_players'),
team_results AS (
    SELECT * FROM answered WHERE endpoint = 'team_results'
    AND tournament_id IN (SELECT request_key FROM answers WHERE endpoint = 'team_players'))
SELECT * FROM ({allocate_payouts_sql(INGEST_TOURNAMENTS)})"""

INGEST_RESUME_WORKLIST = f"""
WITH needed AS (
    SELECT DISTINCT tournament_id AS request_key, unnest(CASE WHEN coalesce(teamplay, 0) = 0
        THEN ['solo_results'] ELSE ['team_results', 'team_players'] END) AS endpoint
    FROM ({FILTER_RECENT}) WHERE tournament_id IS NOT NULL)
SELECT endpoint, request_key AS tournament_id, count(response_id) AS attempts,
    coalesce(arg_max(reason, response_id), 'never_fetched') AS state
FROM needed LEFT JOIN ({judged("api_responses")}) USING (endpoint, request_key)
GROUP BY endpoint, request_key HAVING count(reason) = count(response_id)"""
