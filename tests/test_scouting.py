"""Check sketch estimates against exact results and sponsorship optimizers against brute force."""

import math
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pytest

from prizeledger.operators import sponsorship
from prizeledger.plans import analysis_sql, cleaning_sql, scouting, warehouse_sql
from tests.comparison import connect_duckdb
from tests.tables import fact, values


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(query).fetchall()


def assert_count_estimates_close(approx_rows: list, exact_rows: list) -> None:
    exact_counts = {tuple(row[:-2]): row[-2:] for row in exact_rows}
    assert sorted(map(repr, exact_counts)) == sorted(
        repr(tuple(row[:-2])) for row in approx_rows
    )
    for row in approx_rows:
        assert row[-2:] == pytest.approx(exact_counts[row[:-2]], rel=0.05, abs=5)


def test_approx_reach_is_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT ['game_country', 'game', 'country', 'all'][1 + grouping(game_id, country_code)],
            game_id, country_code, count(DISTINCT player_id), count(DISTINCT tournament_id)
        FROM ({cleaning_sql.NORMALIZE_COUNTRY}) WHERE game_id IS NOT NULL
        GROUP BY CUBE (game_id, country_code)"""
    approx_rows = scouting.approx_player_reach(spark, data_dir).collect()
    assert_count_estimates_close(approx_rows, run_duckdb_query(data_dir, exact_sql))


def test_approx_rolling_reach_is_within_five_percent(spark, data_dir):
    exact_sql = """
        WITH paid AS (
            SELECT DISTINCT game_id, player_id, date_trunc('month', end_date)::DATE AS paid_in
            FROM player_results WHERE prize_usd > 0 AND player_id IS NOT NULL)
        SELECT game_id, anchor, count(*) FILTER (paid_in = anchor), count(DISTINCT player_id)
        FROM (SELECT DISTINCT game_id, paid_in AS anchor FROM paid) JOIN paid USING (game_id)
        WHERE date_diff('month', paid_in, anchor) BETWEEN 0 AND 11 GROUP BY game_id, anchor"""
    approx_rows = scouting.approx_rolling_reach(spark, data_dir).collect()
    assert_count_estimates_close(approx_rows, run_duckdb_query(data_dir, exact_sql))


def test_approx_quantiles_are_observed_prizes_within_rank_error(spark, data_dir):
    prizes_sql = f"""
        SELECT game_id, year(end_date), list(prize_usd) FROM ({warehouse_sql.CLEAN_PAYOUTS})
        WHERE prize_usd > 0 AND end_date IS NOT NULL GROUP BY ALL"""
    groups = {
        (game, year): prizes
        for game, year, prizes in run_duckdb_query(data_dir, prizes_sql)
    }
    rows = scouting.approx_payout_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for game, year, count, *estimates in rows:
        prizes = groups[game, year]
        assert count == len(prizes)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in prizes
            assert (
                sum(prize < estimate for prize in prizes)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(prize <= estimate for prize in prizes)
                >= (quantile - 0.005) * count - 1
            )


def test_coverage_picks_match_reference_greedy_search(spark, data_dir):
    prizes = defaultdict(dict)
    for game, country, prize in run_duckdb_query(data_dir, analysis_sql.COUNTRY_SUMS):
        if game is not None and (prize or 0) > 0:
            prizes[game][country] = prize

    def get_countries(portfolio: list[int]) -> set[str]:
        return {country for game in portfolio for country in prizes[game]}

    def score(portfolio: list[int]) -> Decimal:
        return sum(
            max(prizes[g].get(c, 0) for g in portfolio)
            for c in get_countries(portfolio)
        )

    picks, expected = [], []
    while len(picks) < 10:
        best_game = max(sorted(prizes), key=lambda game: score([*picks, game]))
        gain = score([*picks, best_game]) - score(picks)
        if gain <= 0:
            break
        picks.append(best_game)
        expected.append(
            (len(picks), best_game, gain, score(picks), len(get_countries(picks)))
        )
    assert (
        sorted(scouting.sponsor_coverage_picks(spark, data_dir).collect()) == expected
    )


def test_budget_is_fully_allocated_with_equal_marginal_returns(spark, data_dir):
    mix = scouting.sponsor_budget_mix(
        spark, data_dir, saturation=Decimal(5_000)
    ).collect()
    assert sum(market.budget_usd for market in mix) == 1_000_000
    marginal_returns = [
        market.appeal / (5_000 + float(market.budget_usd)) for market in mix
    ]
    assert min(marginal_returns) == pytest.approx(max(marginal_returns), rel=1e-4)


def test_budget_allocation_is_optimal(spark):
    rows = [
        {"prize_usd": 600},
        {"prize_usd": 1, "country_code": "BR", "player_id": None},
    ]
    rows += [{"prize_usd": 100, "game_id": 2}] * 4 + [
        {"prize_usd": 9_000, "country_code": "ZZ"}
    ]
    markets_df = sponsorship.score_sponsor_markets(fact(spark, rows))
    mix = values(
        sponsorship.allocate_budget(markets_df, Decimal(60), Decimal(10)),
        "appeal",
        "budget_usd",
    )

    def score(allocation) -> float:
        return sum(appeal * math.log1p(spend / 10) for appeal, spend in allocation)

    appeals = values(markets_df, "appeal")
    splits = [
        (a, b, 60 - a - b) for a, b in product(range(61), repeat=2) if a + b <= 60
    ]
    assert (len(appeals), len(mix)) == (3, 2)
    assert score(mix) >= max(score(zip(appeals, split)) for split in splits) - 1e-7


def test_empty_input_returns_no_picks_or_allocations(spark, empty_dir):
    assert scouting.sponsor_coverage_picks(spark, empty_dir).isEmpty()
    assert scouting.sponsor_budget_mix(spark, empty_dir).isEmpty()
