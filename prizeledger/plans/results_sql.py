"""DuckDB SQL equivalents of the tournament filters and prize allocation."""

from prizeledger.plans.fragments_sql import (
    AMOUNT_EXPR,
    DEDUP_TOURNAMENTS,
    TEAM_FLAG_EXPR,
    equal_split_sql,
)


def _tag_case_sql(*tags: str) -> str:
    when_clauses = " ".join(
        f"WHEN tournament_name ILIKE '%{tag}%' THEN '{tag}'" for tag in tags
    )
    return f"CASE WHEN regexp_matches(tournament_name, '(?i)VALORANT|VCT') THEN CASE {when_clauses} END END"


TAG_EXPRS = f"""{_tag_case_sql("EMEA", "Americas", "Pacific", "China")} AS region_tag,
    {_tag_case_sql("Kickoff", "Masters", "Champions", "Challengers", "Ascension", "Game Changers")}
    AS stage_tag"""

_GAME_KEY_EXPR = r"lower(regexp_replace(game_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))"

_NORMALIZED_TOURNAMENTS = (
    f"SELECT * REPLACE ({TEAM_FLAG_EXPR} AS teamplay) FROM ({DEDUP_TOURNAMENTS})"
)

_TEAM_MEMBER_SHARES = f"""
WITH sized AS (
    SELECT tournament_id, team_id, {AMOUNT_EXPR} AS amount,
        greatest(coalesce(unknown_player_count, 0), 0) AS slots,
        (SELECT count(*) FROM team_rosters member WHERE member.tournament_id = team.tournament_id
            AND member.team_id IS NOT DISTINCT FROM team.team_id) AS members
    FROM team_results team),
shared AS (SELECT *, {equal_split_sql("amount", "members + slots")} AS prize_usd FROM sized)
SELECT team.tournament_id, team.team_id, player_id, country_code, team.prize_usd,
    false AS unknown_slot
FROM shared team JOIN team_rosters member ON member.tournament_id = team.tournament_id
    AND member.team_id IS NOT DISTINCT FROM team.team_id
UNION ALL
SELECT tournament_id, team_id, NULL, 'ZZ', prize_usd, unnest(range(slots)) >= 0 FROM shared"""


def allocate_payouts_sql(tournaments_sql: str) -> str:
    """Build the query for the given tournaments' payouts, with region and stage tags."""
    return f"""
WITH heads AS (
    SELECT tournament_id, player_id, country_code, {AMOUNT_EXPR} AS prize_usd, 0 AS teamplay
    FROM solo_results
    UNION ALL SELECT tournament_id, player_id, country_code, prize_usd, 1 FROM ({_TEAM_MEMBER_SHARES}))
SELECT tournament_id, game_id, game_name, tournament_name, end_date, player_id, country_code,
    prize_usd, heads.teamplay, {TAG_EXPRS}
FROM ({tournaments_sql}) listed JOIN heads USING (tournament_id)
WHERE (coalesce(listed.teamplay, 0) = 0) = (heads.teamplay = 0)"""


FILTER_GAMES = f"""
SELECT * FROM tournaments WHERE {_GAME_KEY_EXPR} IN ('vexmoor crown tactics', 'sk\u00f6ldrift',
    'turbo p\u00e9tanque rumble', 'marrowgate', 'wyrmtender\u2019s gambit')"""

FILTER_TOURNAMENTS = f"""
SELECT row_seq, tournament_id, {_GAME_KEY_EXPR} AS game_key, coalesce(end_date, start_date) AS event_date
FROM ({FILTER_GAMES}) WHERE event_date >= DATE '2024-09-07'"""

PLAYER_PAYOUTS = allocate_payouts_sql(_NORMALIZED_TOURNAMENTS)

SOLO_PAYOUTS = f"""
SELECT * EXCLUDE (game_name, region_tag, stage_tag) FROM ({PLAYER_PAYOUTS}) WHERE teamplay = 0"""

SPLIT_TEAM_PRIZE = f"""
SELECT tournament_id, team_id, game_id, end_date, player_id, country_code, prize_usd, unknown_slot
FROM ({_TEAM_MEMBER_SHARES}) JOIN ({_NORMALIZED_TOURNAMENTS}) USING (tournament_id) WHERE teamplay = 1"""

EXPAND_UNKNOWN_SLOTS = (
    f"SELECT * EXCLUDE (unknown_slot) FROM ({_TEAM_MEMBER_SHARES}) WHERE unknown_slot"
)

WEIGHTED_TEAM_SPLIT = f"""
WITH members AS (
    SELECT *, (
        SELECT (share_weight * 100)::HUGEINT FROM roster_shares given
        WHERE given.tournament_id = own.tournament_id AND given.player_id = own.player_id
            AND given.team_id IS NOT DISTINCT FROM own.team_id
        ORDER BY share_id DESC LIMIT 1) AS weight
    FROM team_rosters own),
teams AS (
    SELECT *, count(*) OVER team AS size, sum(weight) OVER team AS weights,
        bool_and(coalesce(weight >= 0, false)) OVER team AND weights > 0 AS weighted
    FROM members WINDOW team AS (PARTITION BY tournament_id, team_id)),
results AS (
    SELECT tournament_id, team_id AS team, {AMOUNT_EXPR} AS amount,
        greatest(coalesce(unknown_player_count, 0), 0) AS slots
    FROM team_results),
named AS (
    SELECT *, (abs(amount) * 100)::HUGEINT * if(weighted, size * weight, 1) AS part,
        (size + slots) * if(weighted, weights, 1) AS parts
    FROM teams JOIN results USING (tournament_id) WHERE team IS NOT DISTINCT FROM team_id)
SELECT tournament_id, team_id, game_id, end_date, player_id, country_code,
    (sign(amount) * ((2 * part + parts) // (2 * parts))::BIGINT * 0.01)::DECIMAL(14, 2)
        AS prize_usd,
    false AS unknown_slot, weighted
FROM named JOIN ({_NORMALIZED_TOURNAMENTS}) USING (tournament_id) WHERE teamplay = 1
UNION ALL SELECT *, false FROM ({SPLIT_TEAM_PRIZE}) WHERE unknown_slot"""
