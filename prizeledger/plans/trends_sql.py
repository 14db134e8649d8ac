"""DuckDB SQL queries for momentum, monthly trends and seasonality."""

from prizeledger.plans.analysis_sql import (
    ASSIGN_PERIODS,
    GAME_CONCENTRATION,
    KNOWN_ONLY,
    VELOCITY,
    period_comparison_sql,
)
from prizeledger.plans.fragments_sql import (
    IS_KNOWN_COUNTRY,
    MONTH_START_EXPR,
    P0,
    P1,
    cast_money_sql,
    top_n_sql,
    safe_divide_sql,
    sum_money_sql,
)
from prizeledger.plans.measures_sql import PRIZE_DELTA_EXPR, measures_sql
from prizeledger.plans.warehouse_sql import CLEAN_PAYOUTS

_DATED_PAYOUTS = f"SELECT *, {MONTH_START_EXPR} AS month_start FROM ({CLEAN_PAYOUTS}) WHERE end_date IS NOT NULL"

MOMENTUM_RANKING = top_n_sql(VELOCITY, "d_prize DESC, game_id")

MOMENTUM_CLASS = f"""
SELECT game_id, place, d_prize, d_tourneys, d_countries,
    CASE WHEN t_p0 = 0 THEN 'emerging' WHEN d_prize > 0 AND d_tourneys < 0 THEN 'consolidating'
        WHEN d_prize > 0 THEN 'accelerating' WHEN d_prize < 0 THEN 'cooling' ELSE 'flat'
    END AS momentum
FROM ({MOMENTUM_RANKING})"""

INVESTMENT_SCREEN = f"""
SELECT pace.game_id, d_prize, d_countries, hhi, top5_country_share,
    d_prize > 0 AND d_countries > 0 AS has_momentum,
    (hhi < 0.10 OR top5_country_share < 0.60) IS TRUE AS diversified,
    (d_prize > 0 AND hhi < 0.10) IS TRUE AS budget_target
FROM ({VELOCITY}) pace
LEFT JOIN ({GAME_CONCENTRATION}) focus ON focus.game_id IS NOT DISTINCT FROM pace.game_id"""

RISING_COUNTRIES = f"""
WITH sums AS (
    SELECT game_id, country_code, coalesce({sum_money_sql(P1)}, 0) AS prize_p1,
        coalesce({sum_money_sql(P0)}, 0) AS prize_p0
    FROM ({ASSIGN_PERIODS}) GROUP BY ALL),
framed AS (
    SELECT *, sum(prize_p1 - prize_p0) OVER game AS gain,
        sum(prize_p1) FILTER ({IS_KNOWN_COUNTRY}) OVER game AS known_p1,
        sum(prize_p0) FILTER ({IS_KNOWN_COUNTRY}) OVER game AS known_p0
    FROM sums WINDOW game AS (PARTITION BY game_id))
SELECT game_id, country_code, prize_p1, prize_p0,
    if(known_p1 > 0, {safe_divide_sql("prize_p1", "known_p1")}, 0) AS share_p1,
    if(known_p0 > 0, {safe_divide_sql("prize_p0", "known_p0")}, 0) AS share_p0
FROM framed WHERE gain > 0 AND {IS_KNOWN_COUNTRY} AND share_p1 > share_p0"""

COUNTRY_TURNOVER = f"""
SELECT game_id, len(list_intersect(later, earlier)) AS kept,
    len(later) - len(list_intersect(later, ever_before)) AS "new",
    len(later) - kept - "new" AS returned, len(earlier) - kept AS lost
FROM (
    SELECT game_id, coalesce(list(DISTINCT country_code) FILTER ({P1}), []) AS later,
        coalesce(list(DISTINCT country_code) FILTER ({P0}), []) AS earlier,
        coalesce(list(DISTINCT country_code) FILTER (end_date < '2025-03-11'), []) AS ever_before
    FROM ({KNOWN_ONLY}) GROUP BY ALL)
WHERE len(later) + len(earlier) > 0"""

REGION_MOMENTUM = f"""
{period_comparison_sql("region_tag")} WHERE region_tag IS NOT NULL AND greatest(prize_p1, prize_p0) > 0"""

_NOW = "age BETWEEN 1 AND span"
_BEFORE = "age BETWEEN back + 1 AND back + span"

MOMENTUM_WINDOWS = f"""
SELECT *, {cast_money_sql("prize_now - prize_before")} AS d_prize,
    CASE WHEN prize_before > 0 THEN {safe_divide_sql("d_prize", "prize_before")} END AS growth
FROM (
    SELECT comparison, game_id, country_code, coalesce({sum_money_sql(_NOW)}, 0) AS prize_now,
        coalesce({sum_money_sql(_BEFORE)}, 0) AS prize_before
    FROM (SELECT *, DATE '2025-09-07' - end_date AS age FROM ({KNOWN_ONLY}))
    JOIN (VALUES ('90d', 90, 90), ('yoy', 365, 365), ('90d_yoy', 90, 365))
        AS windows (comparison, span, back) ON {_NOW} OR {_BEFORE}
    GROUP BY ALL)"""

MOMENTUM_MEASURES_DAILY = f"""
WITH fact AS ({_DATED_PAYOUTS}),
aged AS (
    SELECT *, unnest(range(360))::INT AS age
    FROM (SELECT game_id, country_code, end_date, {sum_money_sql()} AS prize_usd
        FROM fact WHERE {IS_KNOWN_COUNTRY} GROUP BY ALL)),
sums AS (
    SELECT game_id, end_date + age AS anchor_date,
        {sum_money_sql("age < 180")} AS prize_last, {sum_money_sql("age >= 180")} AS prize_prev,
        count(DISTINCT country_code) FILTER (age < 180) AS countries_last,
        count(DISTINCT country_code) FILTER (age >= 180) AS countries_prev
    FROM aged WHERE end_date + age <= (SELECT max(end_date) FROM fact) GROUP BY ALL)
SELECT game_id, anchor_date, prize_last, prize_prev, {PRIZE_DELTA_EXPR} AS d_prize,
    countries_last, countries_prev, countries_last - countries_prev AS d_countries
FROM sums"""

MONTHLY_CONCENTRATION = f"""
SELECT month_start, country_count AS countries, known_prize, top_country_share AS top5_share
FROM ({measures_sql(_DATED_PAYOUTS, "month_start")})"""

_MONTHLY_SERIES = f"""
WITH fact AS ({_DATED_PAYOUTS}),
calendar AS (
    SELECT game_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
        ::DATE AS month_start
    FROM fact GROUP BY game_id)
SELECT game_id, month_start, coalesce({sum_money_sql()}, 0) AS prize_usd
FROM (FROM calendar UNION ALL BY NAME FROM fact) GROUP BY ALL"""

MONTHLY_ROLLING_PRIZE = f"""
SELECT *, avg(prize_usd) OVER (PARTITION BY game_id ORDER BY month_start ROWS 2 PRECEDING)
    ::DOUBLE AS rolling_mean
FROM ({_MONTHLY_SERIES})"""

TITLE_SEASONALITY = f"""
SELECT game_id, month(month_start)::INT AS month_number, count(*) AS months_seen,
    {sum_money_sql()} AS prize_usd,
    CASE WHEN max(overall) > 0 THEN avg(prize_usd)::DOUBLE / max(overall) END AS seasonal_index
FROM (SELECT *, avg(prize_usd) OVER (PARTITION BY game_id) AS overall FROM ({_MONTHLY_SERIES}))
GROUP BY game_id, month_number"""
