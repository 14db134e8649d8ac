"""Shared SQL fragments for the DuckDB reference queries.

Each job module has a matching ``*_sql`` module that computes the same results in plain SQL over
the input tables, with one constant per job. The tests compare the two; no job runs this SQL.
"""

IS_RECENT = "end_date >= DATE '2024-09-07'"
P1 = "end_date BETWEEN DATE '2025-03-11' AND DATE '2025-09-06'"
P0 = "end_date BETWEEN DATE '2024-09-12' AND DATE '2025-03-10'"
IS_KNOWN_COUNTRY = "country_code <> 'ZZ'"
MONTH_START_EXPR = "date_trunc('month', end_date)::DATE"
AMOUNT_EXPR = "coalesce(nullif(prize_usd, 0), prize, 0)::DECIMAL(14, 2)"
PAYOUT_KEY = "tournament_id, player_id, game_id, stage_tag"

PAYOUT_COLUMNS = """tournament_id, game_id, game_name, tournament_name, end_date, player_id,
    country_code, prize_usd, teamplay, region_tag, stage_tag"""

COUNTRY_CODE_EXPR = """CASE WHEN coalesce(upper(trim(country_code, ' ')), '') IN ('', 'NA', 'UNK', 'XX')
    THEN 'ZZ' ELSE upper(trim(country_code, ' ')) END"""

TEAM_FLAG_EXPR = """CASE WHEN lower(trim(teamplay, ' ')) IN ('1', 'true', 'yes', 'y') THEN 1
    WHEN lower(trim(teamplay, ' ')) IN ('0', 'false', 'no', 'n') THEN 0 END"""

DEDUP_ORDER = f"""coalesce(prize_usd, -1) DESC, upper(country_code) <> 'ZZ' DESC NULLS LAST,
    end_date DESC NULLS LAST, {TEAM_FLAG_EXPR} DESC NULLS LAST"""

DEDUP_TOURNAMENTS = """
SELECT * FROM tournaments WHERE tournament_id IS NOT NULL
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY tournament_id)"""


def cast_money_sql(amount: str) -> str:
    """Cast an amount to the decimal type used for monetary totals."""
    return f"({amount})::DECIMAL(24, 2)"


def sum_money_sql(condition: str = "true", amount: str = "prize_usd") -> str:
    """Sum ``amount`` over the rows that match ``condition``."""
    return cast_money_sql(f"sum({amount}) FILTER ({condition})")


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Divide two amounts, yielding null when the denominator is zero."""
    return f"(({numerator}) * 100)::DOUBLE / nullif((({denominator}) * 100)::DOUBLE, 0)"


def pool_mismatch_sql(
    payout_total: str, prize_pool: str, tolerance_pct: str = "5"
) -> str:
    """Check whether the payouts differ from the prize pool by over ``tolerance_pct`` percent."""
    return f"coalesce({prize_pool} <> 0 AND abs({payout_total} - {prize_pool}) * 100 > abs({prize_pool}) * {tolerance_pct}, false)"


def equal_split_sql(amount: str, player_count: str) -> str:
    """Split an amount equally among players, rounding to the nearest cent."""
    share_cents = f"(2 * (abs({amount}) * 100)::BIGINT + {player_count}) // nullif(2 * ({player_count}), 0)"
    return f"(sign({amount}) * ({share_cents}) * 0.01)::DECIMAL(14, 2)"


def add_game_name_sql(query: str, leading: str = "") -> str:
    """Left-join ``game_name`` from the games table.

    The output starts with the optional ``leading`` column, then ``game_id`` and ``game_name``.
    """
    leading_columns = f"{leading}, game_id" if leading else "game_id"
    return f"""
SELECT {leading_columns}, trim(games.game_name, ' ') AS game_name, unnamed.* EXCLUDE ({leading_columns})
FROM ({query}) unnamed LEFT JOIN games USING (game_id)"""


def top_n_sql(query: str, order_by: str, limit: int | str = "ALL") -> str:
    """Select the top ``limit`` rows by ``order_by``, prepending the row number as ``place``."""
    return f"""
SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS place, * FROM ({query})
ORDER BY place LIMIT {limit}"""
