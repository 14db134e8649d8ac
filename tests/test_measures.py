"""Edge-case tests for views and measures: ties, period boundaries and unknown countries."""

from itertools import accumulate, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from prizeledger.operators import inequality, measures, momentum, monthly, star, views
from tests.tables import days_ago, fact, table, values


def make_country_payouts(prizes, **common_fields) -> list[dict]:
    return [
        {"country_code": f"C{n}", "prize_usd": p, **common_fields}
        for n, p in enumerate(prizes)
    ]


def test_top_five_share_excludes_ties_in_view_but_includes_them_in_measure(spark):
    unknown_country = {"country_code": "ZZ", "prize_usd": 50}
    payouts = fact(
        spark, [*make_country_payouts([40, 20, 10, 10, 8, 8, 4]), unknown_country]
    )
    assert views.game_concentration(payouts).collect() == [(1, 0.88, 0.2344)]
    names = ["total_prize", "known_prize", "country_count", "top_country_share", "hhi"]
    assert measures.compute_measures(payouts, [], names).collect() == [
        (150, 100, 7, 0.96, 0.2344)
    ]


def test_concentration_is_null_when_total_is_zero(spark):
    payouts = fact(spark, make_country_payouts([5, -5, None]))
    assert views.game_concentration(payouts).collect() == [(1, None, None)]
    counts = measures.compute_measures(
        payouts, [], ["country_count", "paid_country_count"]
    )
    assert counts.collect() == [(3, 1)]


def test_views_and_measures_use_different_period_boundaries(spark):
    country_by_age = {
        -1: "US",
        0: "US",
        1: "ZZ",
        180: "KR",
        181: "US",
        360: "BR",
        365: "US",
        366: "US",
    }
    payouts = fact(
        spark,
        [
            {"end_date": days_ago(age), "country_code": country, "prize_usd": 2**n}
            for n, (age, country) in enumerate(country_by_age.items())
        ],
    )
    assert views.game_total(payouts).collect() == [(1, 127, 7)]
    assert views.game_velocity(payouts).collect() == [
        (1, 12, 48, 2, 2, 1, 2, -36, 0, -1)
    ]
    names = [
        "prize_last",
        "prize_prev",
        "prize_delta",
        "countries_last",
        "countries_prev",
    ]
    assert measures.compute_measures(payouts, [], names).collect() == [
        (2, 24, -22, 1, 2)
    ]
    earlier = measures.compute_measures(payouts, [], names, as_of=days_ago(180), days=1)
    assert earlier.collect() == [(8, 16, -8, 1, 1)]


def test_cumulative_prize_lags_running_total_after_tie(spark):
    payouts = fact(spark, make_country_payouts([100, 100, 50, 20, -20]))
    columns = ["prize_rank", "cumulative_prize", "running_prize", "cumulative_share"]
    assert values(measures.country_pareto(payouts), *columns) == [
        (1, 200, 200, 0.8),
        (1, 200, 200, 0.8),
        (2, 200, 250, 0.8),
        (3, 250, 270, 1.0),
    ]
    selected = measures.country_pareto(payouts, selected=["C0", "C3"])
    assert values(selected, "cumulative_prize", order="prize_rank") == [
        100,
        100,
        120,
        120,
    ]


@given(st.lists(st.lists(st.integers(1, 10**9), min_size=1, max_size=12), min_size=10))
def test_herfindahl_index_is_between_one_over_n_and_one(spark, games):
    rows = [
        row
        for game, prizes in enumerate(games)
        for row in make_country_payouts(prizes, game_id=game)
    ]
    for game, share, hhi in views.game_concentration(fact(spark, rows)).collect():
        assert 1 / len(games[game]) - 1e-12 <= hhi <= share <= 1


def test_investment_screen_threshold_is_exclusive(spark):
    payouts = fact(
        spark,
        make_country_payouts([7.77] * 10)
        + make_country_payouts([7.77] * 11, game_id=2),
    )
    screen = momentum.investment_screen(payouts)
    assert values(screen, "game_id", "budget_target") == [(1, False), (2, True)]


def test_country_with_unchanged_share_is_not_rising(spark):
    earlier = make_country_payouts([0.1, 0.2, 0.7], end_date=days_ago(200))
    assert momentum.find_rising_countries(
        fact(spark, earlier + make_country_payouts([0.3, 0.6, 2.1]))
    ).isEmpty()


def test_rolling_mean_treats_missing_months_as_zero(spark):
    prize_by_date = {"2025-01-31": 30, "2025-04-01": 60}
    payouts = fact(
        spark,
        [{"end_date": day, "prize_usd": prize} for day, prize in prize_by_date.items()],
    )
    series = monthly.monthly_rolling_prize(payouts)
    assert values(series, "rolling_mean", order="month_start") == [30, 15, 10, 20]


@given(st.lists(st.integers(1, 40) | st.integers(1, 10**7), min_size=101, max_size=250))
def test_player_concentration_matches_reference_formulas(spark, earnings):
    payouts = fact(
        spark, [{"prize_usd": amount, "game_id": None} for amount in earnings]
    )
    (actual,) = inequality.player_concentration(payouts).collect()
    ranked = sorted(earnings, reverse=True)
    total = sum(earnings)
    abs_diff_sum = sum(abs(a - b) for a, b in combinations(earnings, 2))
    assert actual.gini == pytest.approx(abs_diff_sum / (len(ranked) * total))
    assert actual.top1pct_share == pytest.approx(
        sum(ranked[: -(-len(ranked) // 100)]) / total
    )
    assert actual.players_for_80pct == 1 + sum(
        5 * cumsum < 4 * total for cumsum in accumulate(ranked)
    )


def test_slicers_intersect_and_empty_slicer_selects_all(spark):
    games = table(spark, "games", [{"game_id": 1, "game_name": "A"}])
    payouts = fact(
        spark, [{}, {"game_id": 2}, {"country_code": "BR"}, {"end_date": "2024-09-01"}]
    )

    def get_selected_ids(**slicers) -> list[int]:
        return values(
            star.filter_payouts(payouts, games, star.Selection(**slicers)),
            "tournament_id",
        )

    assert get_selected_ids() == [1, 2, 3, 4]
    assert get_selected_ids(games=("A",), months=(9,)) == [1, 3, 4]
    assert get_selected_ids(countries=("US",), years=(2025,)) == [1, 2]
    assert get_selected_ids(games=("B",)) == []
