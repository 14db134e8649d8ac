"""DuckDB SQL equivalents of the report page queries."""

from prizeledger.plans.analysis_sql import (
    COUNTRY_SUMS,
    GAME_BREADTH,
    GAME_CONCENTRATION,
    GAME_TOTAL,
    TRAILING_WINDOW,
)
from prizeledger.plans.fragments_sql import (
    DEDUP_TOURNAMENTS,
    IS_KNOWN_COUNTRY,
    P0,
    P1,
    cast_money_sql,
    add_game_name_sql,
    top_n_sql,
    safe_divide_sql,
    sum_money_sql,
)
from prizeledger.plans.measures_sql import (
    PRIZE_DELTA_EXPR,
    STAR_SLICE,
    measures_sql,
    pareto_sql,
)
from prizeledger.plans.warehouse_sql import CLEAN_PAYOUTS, DIM_DATE

_SCOPED_PAYOUTS = f"""
SELECT * REPLACE (CASE WHEN scope = 'game' THEN game_id END AS game_id)
FROM (SELECT *, unnest(['all', 'game']) AS scope FROM ({CLEAN_PAYOUTS}))"""

_DISTINCT_COUNT_EXPRS = f"""count(DISTINCT tournament_id) AS tournaments, count(DISTINCT game_id) AS games,
    count(DISTINCT country_code) FILTER ({IS_KNOWN_COUNTRY}) AS countries"""

KPI_OVERVIEW = f"""
SELECT scope, game_id, total_prize, prize_delta AS d_prize, country_count AS countries,
    countries_delta AS d_countries, hhi, top_country_share AS top5_share
FROM ({measures_sql(f"{_SCOPED_PAYOUTS} UNION ALL BY NAME SELECT 'all' AS scope", "scope, game_id")})"""

GAME_SCORECARD = f"""
SELECT size.*, coalesce(countries, 0) AS countries, top5_country_share, hhi
FROM ({GAME_TOTAL}) size
LEFT JOIN ({GAME_BREADTH}) reach ON reach.game_id IS NOT DISTINCT FROM size.game_id
LEFT JOIN ({GAME_CONCENTRATION}) focus ON focus.game_id IS NOT DISTINCT FROM size.game_id"""

COUNTRY_PARETO = pareto_sql(_SCOPED_PAYOUTS, "scope, game_id")

MARKET_SNAPSHOT = f"""
SELECT if(grouping(end_year) = 1, 'all', 'year') AS scope, end_year, count(*) AS payouts, {_DISTINCT_COUNT_EXPRS},
    {sum_money_sql()} AS total_prize, total_prize::DOUBLE / tournaments AS prize_per_tournament
FROM (SELECT *, year(end_date)::INT AS end_year FROM ({CLEAN_PAYOUTS}))
GROUP BY ROLLUP (end_year)"""

_GAMES_WITH_PRIZES = f"SELECT * FROM ({GAME_TOTAL}) WHERE prize_usd IS NOT NULL"

TOP_GAMES_SHARE = f"""
SELECT * EXCLUDE (tourneys), {safe_divide_sql("prize_usd", "sum(prize_usd) OVER ()")} AS market_share,
    {safe_divide_sql("sum(prize_usd) OVER (ORDER BY place)", "sum(prize_usd) OVER ()")} AS cumulative_share
FROM ({top_n_sql(_GAMES_WITH_PRIZES, "prize_usd DESC, game_id")}) QUALIFY place <= 5"""

COUNTRY_PRIZE_MAP = f"""
SELECT *, {safe_divide_sql("prize_usd", "sum(prize_usd) OVER ()")} AS market_share,
    CASE WHEN {IS_KNOWN_COUNTRY} THEN
        row_number() OVER (PARTITION BY {IS_KNOWN_COUNTRY} ORDER BY prize_usd DESC, country_code)
    END::INT AS place
FROM (
    SELECT country_code, count(*) AS payouts, {sum_money_sql()} AS prize_usd
    FROM ({TRAILING_WINDOW}) GROUP BY ALL)"""

TOP_COUNTRIES = (
    f"SELECT place, country_code, prize_usd FROM ({COUNTRY_PRIZE_MAP}) WHERE place <= 5"
)

UNKNOWN_EXPOSURE = f"""
SELECT count(*) FILTER (NOT {IS_KNOWN_COUNTRY}) AS payouts, {sum_money_sql(f"NOT {IS_KNOWN_COUNTRY}")} AS prize_usd,
    {safe_divide_sql(sum_money_sql(f"NOT {IS_KNOWN_COUNTRY}"), sum_money_sql())} AS market_share
FROM ({TRAILING_WINDOW})"""

DOMINANT_COUNTRY = f"""
SELECT *, {safe_divide_sql("prize_usd", "sum(prize_usd) OVER (PARTITION BY game_id)")} AS known_share
FROM ({COUNTRY_SUMS}) WHERE prize_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY prize_usd DESC, country_code) = 1"""

FORMAT_MIX = f"""
SELECT *, {safe_divide_sql("prize_usd", "sum(prize_usd) OVER (PARTITION BY scope, game_id)")} AS prize_share
FROM (
    SELECT scope, game_id, coalesce(['solo', 'team'][teamplay + 1], 'unknown') AS play_format,
        count(DISTINCT tournament_id) AS tournaments, {sum_money_sql()} AS prize_usd
    FROM ({_SCOPED_PAYOUTS}) GROUP BY ALL)"""

COUNTRY_LENS = add_game_name_sql(f"""
SELECT *, {cast_money_sql("sum(prize_usd) OVER ()")} AS country_total_usd,
    {safe_divide_sql("prize_usd", "sum(prize_usd) OVER ()")} AS prize_share
FROM (SELECT game_id, prize_usd FROM ({COUNTRY_SUMS}) WHERE country_code = 'IN')""")

_EVENT_TOTALS = f"""
SELECT tournament_id, game_id, trim(tournament_name, ' ') AS tournament_name, prize_usd, payouts
FROM (
    SELECT tournament_id, {sum_money_sql()} AS prize_usd, count(*) AS payouts
    FROM ({TRAILING_WINDOW}) GROUP BY ALL)
LEFT JOIN ({DEDUP_TOURNAMENTS}) USING (tournament_id) WHERE prize_usd IS NOT NULL"""

TOP_EVENTS = top_n_sql(_EVENT_TOTALS, "prize_usd DESC, tournament_id", 8)

REGION_STAGE_BREAKDOWN = f"""
SELECT region_tag, stage_tag, count(*) AS payouts, count(DISTINCT tournament_id) AS tournaments,
    {sum_money_sql()} AS prize_usd
FROM ({CLEAN_PAYOUTS}) WHERE coalesce(region_tag, stage_tag) IS NOT NULL GROUP BY ALL"""

ONLINE_VS_LAN = f"""
WITH located AS (
    SELECT payout.*, CASE coalesce(lower(trim(event_location, ' ')), '')
        WHEN 'online' THEN 'online' WHEN '' THEN 'unknown' ELSE 'lan' END AS venue_kind
    FROM ({CLEAN_PAYOUTS}) payout LEFT JOIN ({DEDUP_TOURNAMENTS}) USING (tournament_id))
SELECT * EXCLUDE (games),
    {safe_divide_sql("prize_usd", "sum(prize_usd) OVER (PARTITION BY game_id)")} AS prize_share
FROM (SELECT game_id, venue_kind, {_DISTINCT_COUNT_EXPRS}, {sum_money_sql()} AS prize_usd FROM located GROUP BY ALL)"""

PLAYER_CONCENTRATION = f"""
WITH earners AS (
    SELECT game_id, player_id, {sum_money_sql()} AS earned FROM ({CLEAN_PAYOUTS})
    WHERE player_id IS NOT NULL GROUP BY ALL HAVING earned > 0),
ladder AS (
    SELECT *, row_number() OVER down AS place, sum(earned) OVER down - earned AS richer_usd,
        count(*) OVER game AS players, {cast_money_sql("sum(earned) OVER game")} AS prize_usd
    FROM earners
    WINDOW game AS (PARTITION BY game_id),
        down AS (PARTITION BY game_id ORDER BY earned DESC, player_id))
SELECT game_id, players, prize_usd,
    {safe_divide_sql(sum_money_sql("(place - 1) * 100 < players", "earned"), "prize_usd")} AS top1pct_share,
    count(*) FILTER (richer_usd * 5 < prize_usd * 4) AS players_for_80pct,
    {safe_divide_sql("sum(earned * (players + 1 - 2 * place))", "prize_usd")} / players AS gini
FROM ladder GROUP BY game_id, players, prize_usd"""

REPORT_SELECTION = f"""
WITH kept AS (
    SELECT * FROM (SELECT *, unnest(['market', 'focus']) AS selection FROM ({CLEAN_PAYOUTS}))
    WHERE selection = 'market' OR game_id IN (SELECT game_id FROM ({STAR_SLICE}))
        AND country_code IN ('US', 'BR', 'DE', 'CN', 'KR', 'FR', 'JP', 'IN')),
days AS (
    SELECT selection, calendar_date AS end_date,
        unnest(['all', 'calendar_year', 'month_number', 'year_month']) AS kind,
        unnest([0, calendar_year, month_number, year_month]) AS period
    FROM (SELECT *, unnest(['market', 'focus']) AS selection FROM ({DIM_DATE}))
    WHERE selection = 'market' OR calendar_date BETWEEN DATE '2024-04-01' AND DATE '2025-09-07'),
periods AS (SELECT selection, kind, period, max(end_date) AS anchor_date FROM days GROUP BY ALL),
shown AS (FROM kept JOIN days USING (selection, end_date)),
levels AS ({measures_sql("FROM shown", "selection, kind, period")}),
windows AS (
    SELECT selection, kind, period, {sum_money_sql("age < 180")} AS prize_last,
        {sum_money_sql("age >= 180")} AS prize_prev, count(DISTINCT country_code) FILTER (age < 180)
            - count(DISTINCT country_code) FILTER (age >= 180) AS gained
    FROM (SELECT *, anchor_date - end_date AS age FROM periods JOIN kept USING (selection))
    WHERE {IS_KNOWN_COUNTRY} AND age BETWEEN 0 AND 359 GROUP BY ALL),
changes AS (SELECT selection, kind, period, gained, {PRIZE_DELTA_EXPR} AS d_prize FROM windows)
SELECT selection, kind AS grain, period, anchor_date, total_prize,
    coalesce(tournament_count, 0) AS tournaments, coalesce(country_count, 0) AS countries, hhi,
    top_country_share AS top5_share, d_prize, coalesce(gained, 0) AS d_countries
FROM periods LEFT JOIN levels USING (selection, kind, period)
LEFT JOIN changes USING (selection, kind, period)"""

MACRO_REGION_TOTALS = f"""
WITH entries AS (
    SELECT upper(trim(country_code, ' ')) AS code, continent, publisher_region FROM country_regions
    WHERE code <> 'ZZ' QUALIFY row_seq = min(row_seq) OVER (PARTITION BY code)),
placed AS (
    SELECT *, unnest(['continent', 'publisher_region']) AS region_kind,
        nullif(trim(unnest([continent, publisher_region]), ' '), '') AS region_name
    FROM ({TRAILING_WINDOW}) LEFT JOIN entries ON code = country_code)
SELECT region_kind, region_name, if(grouping(game_id) = 1, 'all', 'game') AS scope, game_id,
    {sum_money_sql()} AS prize_usd, count(DISTINCT tournament_id) AS tourneys,
    count(DISTINCT country_code) FILTER ({IS_KNOWN_COUNTRY}) AS countries,
    coalesce({sum_money_sql(P1)}, 0) AS prize_p1, coalesce({sum_money_sql(P0)}, 0) AS prize_p0,
    {cast_money_sql("prize_p1 - prize_p0")} AS d_prize,
    count(DISTINCT tournament_id) FILTER ({P1}) - count(DISTINCT tournament_id) FILTER ({P0})
        AS d_tourneys,
    count(DISTINCT country_code) FILTER ({P1} AND {IS_KNOWN_COUNTRY})
        - count(DISTINCT country_code) FILTER ({P0} AND {IS_KNOWN_COUNTRY}) AS d_countries
FROM placed GROUP BY region_kind, region_name, ROLLUP (game_id)"""
