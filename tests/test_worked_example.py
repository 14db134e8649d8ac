"""Check jobs on a small synthetic dataset against results computed by hand, without reference SQL.

Tournament 1 has four countries tied at the top-five cutoff, two unnamed player slots merged by
deduplication, and a conflicting row. Tournament 2 ends on the boundary date where the views and
the measures define their periods differently. Tournaments 3 and 4 fall on either side of the
365-day cutoff, and 3 has neither a game nor a listing. Tournament 5 pays 15% more than its prize
pool, 6 has no end date, and 7 ends on the as-of date.
"""

import json
from concurrent.futures import Future
from datetime import date
from hashlib import sha256

import pytest

from prizeledger.catalog import get_all_jobs
from tests.comparison import assert_same_rows, run_checks_concurrently
from tests.tables import days_ago, write_input_tables

# Tournament ID -> (game ID, days before the as-of date, teamplay flag).
EVENTS = {
    1: (1, 1, " Yes"),
    2: (1, 180, "0"),
    3: (None, 365, "?"),
    4: (2, 366, "0"),
    5: (2, 1, "0"),
    6: (2, None, "no"),
    7: (2, 0, "0"),
    None: (1, 1, "0"),
}
# (tournament ID, player ID, country code, prize).
PAYOUTS = [
    *[(1, 1, "us", 30), (1, 1, "us", 25), (1, 2, " br", 20)],
    *[(1, 3, "de", 10), (1, 4, "fr", 10), (1, 5, "kr", 10), (1, 6, "se", 10)],
    *[(1, None, None, 10), (1, None, None, 10)],
    *[(2, 1, "us", 50), (3, 2, "br", 40), (4, 1, "US", 60), (5, 3, "de", 115)],
    *[(6, 7, "NA", -5), (7, 7, "xx", 20), (None, 1, "jp", 7)],
]
# (tournament ID, prize pool, location).
LISTINGS = [
    (1, 100, " ONLINE"),
    (2, 50, "Town"),
    (4, None, ""),
    (5, 100, None),
    (6, 0, "Town"),
]
LISTINGS += [(7, 20, "online"), (1, 999, "Town")]

SEPTEMBER_2024 = date(2024, 9, 1)
MARCH = date(2025, 3, 1)
SEPTEMBER = date(2025, 9, 1)

# (job name, select list and optional WHERE clause applied to its result, expected rows).
CASES = [
    (
        "cleaning_waterfall",
        "*",
        [
            (1, "loaded", 16, 7, 422, 0),
            (2, "exact_copies", 15, 7, 412, 1),
            (3, "best_rows", 14, 7, 387, 1),
            (4, "with_tournament", 13, 7, 380, 1),
            (5, "reconciled", 12, 6, 265, 1),
            (6, "last_365_days", 10, 4, 210, 2),
            (7, "known_country", 8, 3, 180, 2),
        ],
    ),
    (
        "kpi_overview",
        "*",
        [
            ("all", None, 265, 40, 6, 5, 23_600 / 240**2, 1.0),
            ("game", 1, 150, 40, 6, 5, 7_200 / 140**2, 1.0),
            ("game", 2, 75, None, 1, 0, 1.0, 1.0),
            ("game", None, 40, None, 1, 0, 1.0, 1.0),
        ],
    ),
    (
        "game_scorecard",
        "*",
        [
            (1, "One", 150, 2, 6, 130 / 140, 7_200 / 140**2),
            (2, "Two", 20, 1, 0, None, None),
            (None, None, 40, 1, 1, 1.0, 1.0),
        ],
    ),
    (
        "core_measures_cube",
        "* WHERE grain IN ('all', 'game', 'year') OR grain = 'country' AND total_prize > 10",
        [
            ("all", None, None, None, 265, 240, 6, 6, None),
            ("game", 1, None, None, 150, 140, 2, 6, None),
            ("game", 2, None, None, 75, 60, 3, 1, None),
            ("game", None, None, None, 40, 40, 1, 1, 40),
            ("year", None, 2024, None, 100, 100, 2, 2, None),
            ("year", None, 2025, None, 170, 140, 3, 6, None),
            ("year", None, None, None, -5, None, 1, 0, None),
            ("country", None, None, "US", 140, 140, 3, 1, 140),
            ("country", None, None, "BR", 60, 60, 2, 1, 60),
            ("country", None, None, "ZZ", 25, None, 3, 0, None),
        ],
    ),
    (
        "momentum_measures_daily",
        "* WHERE anchor_date IN ('2025-03-05', '2025-09-06', '2025-09-07', '2025-09-08')",
        [
            (2, date(2025, 3, 5), None, 60, -60, 0, 1, -1),
            (None, date(2025, 3, 5), 40, None, 40, 1, 0, 1),
            (1, days_ago(1), 140, None, 140, 6, 0, 6),
            (1, days_ago(0), 90, 50, 40, 6, 1, 5),
        ],
    ),
    (
        "market_snapshot",
        "*",
        [
            ("all", None, 12, 6, 2, 6, 265, 265 / 6),
            ("year", 2024, 2, 2, 1, 2, 100, 50.0),
            ("year", 2025, 9, 3, 2, 6, 170, 170 / 3),
            ("year", None, 1, 1, 1, 0, -5, -5.0),
        ],
    ),
    (
        "top_games_share",
        "*",
        [
            (1, 1, "One", 150, 150 / 210, 150 / 210),
            (2, None, None, 40, 40 / 210, 190 / 210),
            (3, 2, "Two", 20, 20 / 210, 1.0),
        ],
    ),
    ("top_games_by_prize", "place, game_id", [(1, 1), (2, None), (3, 2)]),
    ("top_games_by_hhi", "place, game_id", [(1, None), (2, 1)]),
    ("top_games_by_breadth", "place, game_id, countries", [(1, 1, 6), (2, None, 1)]),
    ("top_games_by_velocity", "place, game_id, d_countries", [(1, 1, 6)]),
    ("momentum_class", "*", [(1, 1, 150, 2, 6, "emerging")]),
    (
        "top_countries",
        "place, country_code, prize_usd",
        [(1, "US", 80), (2, "BR", 60), (3, "DE", 10), (4, "FR", 10), (5, "KR", 10)],
    ),
    (
        "momentum_ranking",
        "place, game_id, d_prize",
        [(1, 1, 150), (2, None, -40), (3, 2, -60)],
    ),
    ("game_velocity_matched", "*", [(1, 100, 50, 1, 1, 6, 1, 50, 0, 5)]),
    ("region_momentum", "*", [("EMEA", 100, 50, 1, 1, 6, 1, 50, 0, 5)]),
    ("country_turnover", "*", [(1, 1, 5, 0, 0)]),
    ("countries_delta", "*", [(1, 5), (2, 0), (None, 0)]),
    ("unknown_exposure", "*", [(2, 30, 30 / 210)]),
    (
        "title_seasonality",
        "* WHERE game_id = 1 AND month_number IN (3, 4, 9, 10) OR game_id IS NULL",
        [
            (1, 3, 1, 50, 7 / 3),
            (1, 4, 1, 0, 0.0),
            (1, 9, 1, 100, 14 / 3),
            (None, 9, 1, 40, 1.0),
        ],
    ),
    (
        "unresolved_mismatches",
        "* WHERE month_start > '2025-01-01'",
        [(MARCH, 1, 0, 0, 0.0, True), (SEPTEMBER, 3, 1, 1, 1 / 3, False)],
    ),
    (
        "audit_sample",
        "month_start, recon_status, stratum_size, draw_no WHERE tournament_id NOT IN (2, 4)",
        [(SEPTEMBER, "ok", 2, draw) for draw in (1, 2)]
        + [(SEPTEMBER, "flagged", 1, 1), (None, "unchecked", 1, 1)],
    ),
    ("payout_alignment_audit", "*", [(5, 1, 0, 0, 1)]),
    (
        "row_fingerprint",
        "fingerprint WHERE row_seq = 11",
        [(sha256(b"3| Cup 3 |2024-09-07|2|br|40.00|?").hexdigest(),)],
    ),
    (
        "normalize_dates",
        "start_date, end_date, event_year",
        [(None, date(2024, 2, 29), 2024)],
    ),
    ("dominant_country", "*", [(1, "US", 80, 80 / 140), (None, "BR", 40, 1.0)]),
    (
        "format_mix",
        "play_format, tournaments, prize_usd, prize_share WHERE scope = 'all'",
        [
            ("team", 1, 100, 100 / 265),
            ("solo", 4, 125, 125 / 265),
            ("unknown", 1, 40, 40 / 265),
        ],
    ),
    (
        "top_events",
        "*",
        [
            (1, 1, 1, "Cup 1", 100, 7),
            (2, 2, 1, "Cup 2", 50, 1),
            (3, 3, None, None, 40, 1),
            (4, 7, 2, "Cup 7", 20, 1),
        ],
    ),
    (
        "monthly_concentration",
        "*",
        [(SEPTEMBER_2024, 2, 100, 1.0), (MARCH, 1, 50, 1.0), (SEPTEMBER, 6, 90, 1.0)],
    ),
    ("region_stage_breakdown", "*", [("EMEA", None, 8, 2, 150)]),
    (
        "online_vs_lan",
        "*",
        [
            (1, "online", 1, 6, 100, 100 / 150),
            (1, "lan", 1, 1, 50, 50 / 150),
            (2, "online", 1, 0, 20, 20 / 75),
            (2, "lan", 1, 0, -5, -5 / 75),
            (2, "unknown", 1, 1, 60, 60 / 75),
            (None, "unknown", 1, 1, 40, 1.0),
        ],
    ),
    (
        "momentum_windows",
        "* WHERE country_code = 'US' OR game_id IS NULL",
        [
            ("90d", 1, "US", 30, 50, -20, -0.4),
            ("yoy", 1, "US", 80, 0, 80, None),
            ("90d_yoy", 1, "US", 30, 0, 30, None),
            ("yoy", 2, "US", 0, 60, -60, -1.0),
            ("90d_yoy", 2, "US", 0, 60, -60, -1.0),
            ("yoy", None, "BR", 40, 0, 40, None),
        ],
    ),
    (
        "recon_summary",
        "*",
        [(5, 6, 1, 1, 1 / 6, 115), (10, 6, 1, 1, 1 / 6, 115), (20, 6, 0, 0, 0.0, 0)],
    ),
    ("unknown_slot_loss", "*", [(1, 2, 1, 100, 110, False, True)]),
    (
        "correction_impact",
        "*",
        [(2, 50, 50, 75, "ok", "flagged"), (5, 100, 115, 105, "flagged", "ok")],
    ),
    (
        "bad_dates",
        "tournament_id, problem",
        [(6, "missing_end"), (4, "end_before_start")],
    ),
    ("negative_prizes", "*", [(14, 6, 2, 7, -5, 0)]),
    ("tournament_count", "*", [(1, 2), (2, 3), (None, 1)]),
    ("prize_by_country", "* WHERE game_id = 2", [(2, "US", 60), (2, "ZZ", None)]),
    (
        "row_counts",
        "*",
        [("stg_tournaments", 7), ("stg_games", 3), ("stg_player_results", 16)],
    ),
    ("preview", "min(row_seq), max(row_seq), count(*)", [(1, 10, 10)]),
    ("dim_game", "*", [(1, "One"), (2, "Two")]),
    (
        "dim_country",
        "*",
        [(code,) for code in ("BR", "DE", "FR", "JP", "KR", "SE", "US", "ZZ")],
    ),
    (
        "dim_date",
        "count(*), min(year_month), max(calendar_date), count_if(month_name = 'February')",
        [(367, 202409, days_ago(0), 28)],
    ),
    (
        "fact_tournament",
        "* EXCEPT (start_date, end_date) WHERE tournament_id IN (1, 6)",
        [
            (1, 1, "Cup 1", "Online", 1, 100, "One", 2025),
            (6, 2, "Cup 6", "Town", 0, 0, "Two", 1999),
        ],
    ),
    ("fact_player_result", "count(*), sum(prize_usd), sum(teamplay)", [(13, 380, 7)]),
    (
        "macro_region_totals",
        "* EXCEPT (scope, game_id) WHERE scope = 'all'",
        [
            ("continent", "America", 140, 3, 2, 100, 0, 100, 2, 2),
            ("continent", None, 70, 2, 4, 50, 0, 50, 1, 4),
            ("publisher_region", "North", 80, 2, 1, 80, 0, 80, 2, 1),
            ("publisher_region", None, 130, 3, 5, 70, 0, 70, 1, 5),
        ],
    ),
    (
        "report_selection",
        "* WHERE period IN (202503, 202504) AND selection = 'market' OR grain = 'all'",
        [
            ("market", "all", 0, days_ago(0), 270, 5, 6, 23_600 / 240**2, 1.0, 40, 5),
            (
                "market",
                "year_month",
                202503,
                date(2025, 3, 31),
                50,
                1,
                1,
                1.0,
                1.0,
                -50,
                -1,
            ),
            (
                "market",
                "year_month",
                202504,
                date(2025, 4, 30),
                None,
                0,
                0,
                None,
                None,
                -50,
                -1,
            ),
            ("focus", "all", 0, days_ago(0), None, 0, 0, None, None, None, 0),
        ],
    ),
    (
        "payout_history",
        "player_id, version, prize_usd, hour(valid_from), hour(valid_to), status"
        " WHERE tournament_id = 2",
        [
            (1, 1, 50, None, 2, "removed"),
            (1, 2, 50, 3, None, "current"),
            (2, 1, 50, 2, 3, "restated"),
            (2, 2, 25, 3, None, "current"),
        ],
    ),
    (
        "warehouse_update",
        "*",
        [
            (SEPTEMBER_2024, 2, 100, 2, 100, 0, 25),
            (MARCH, 2, 75, 0, None, 1, 31),
            (SEPTEMBER, 9, 225, 9, 225, 0, 7),
            (None, 1, -5, 1, -5, 0, 0),
        ],
    ),
    (
        "weighted_team_split",
        "team_id, player_id, cast(prize_usd * 100 AS int), weighted",
        [(1, 1, 5_000, True), (1, 2, 1_667, True), (1, None, 3_333, False)]
        + [(None, 1, -3, False), (None, 2, -3, False)],
    ),
]

# Jobs tested with a comparison period other than 180 days.
PERIOD_LENGTHS = {
    "momentum_ranking": 200,
    "game_velocity_matched": 100,
    "region_momentum": 100,
    "country_turnover": 100,
}


def make_event(tournament: int | None) -> dict:
    game, age_days, teamplay = EVENTS[tournament]
    return {
        "tournament_id": tournament,
        "game_id": game,
        "tournament_name": f" Cup {tournament} ",
        "start_date": days_ago(200),
        "end_date": None if age_days is None else days_ago(age_days),
        "event_year": 1999,
        "teamplay": teamplay,
        "region_tag": "EMEA" if game == 1 else None,
    }


def make_payout(
    tournament: int | None, player: int | None, country: str | None, prize: int
) -> dict:
    name_override = {"tournament_name": "cup 5"} if tournament == 5 else {}
    payout_fields = {"player_id": player, "country_code": country, "prize_usd": prize}
    return make_event(tournament) | payout_fields | name_override


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    pulls = [(3, 2, 1, 50), (3, 2, 2, 25), (1, 2, 1, 50), (2, 2, 2, 50), (1, 5, 3, 105)]
    updates = [
        {
            **make_payout(tournament, player, "US", prize),
            "pulled_at": hour,
            "update_id": n,
        }
        for n, (hour, tournament, player, prize) in enumerate(pulls)
    ]
    regions = [
        (" us", "America", "North "),
        ("US", "Other", None),
        ("BR", "America", " "),
    ]
    regions.append(("ZZ", "Nowhere", "Nowhere"))
    api_page = [
        {"TournamentId": 1, "StartDate": "2025-02-29", "EndDate": "2024-02-29T23:00:00"}
    ]
    team_results = [(1, 100, 1), (None, -0.05, 0)]
    weights = [(1, 1, 9), (1, 1, 3), (1, 2, 1), (1, 3, 5), (None, 1, 1)]

    def make_rows(columns: str, records: list[tuple]) -> list[dict]:
        return [
            {"tournament_id": 1} | dict(zip(columns.split(), row)) for row in records
        ]

    return write_input_tables(
        tmp_path_factory.mktemp("market"),
        games=make_rows("game_id game_name", [(1, " One"), (2, "Two"), (3, "Idle")]),
        tournaments=[
            {
                **make_event(tournament),
                "total_usd_prize": prize_pool,
                "event_location": location,
            }
            for tournament, prize_pool, location in LISTINGS
        ],
        player_results=[make_payout(*row) for row in PAYOUTS],
        result_updates=updates * 2,
        api_responses=[
            {"endpoint": "tournaments", "request_key": 0, "body": json.dumps(api_page)}
        ],
        country_regions=make_rows("country_code continent publisher_region", regions),
        team_results=make_rows("team_id prize_usd unknown_player_count", team_results),
        team_rosters=make_rows(
            "team_id player_id", [(1, 1), (1, 2), (None, 1), (None, 2)]
        ),
        roster_shares=make_rows("team_id player_id share_weight", weights),
    )


@pytest.fixture(scope="module")
def worked_checks(request, market) -> dict[str, Future]:
    def check_job(session, name: str) -> None:
        _, selection, expected = next(case for case in CASES if case[0] == name)
        options = {"days": PERIOD_LENGTHS[name]} if name in PERIOD_LENGTHS else {}
        columns, _, condition = selection.partition(" WHERE ")
        query = f"SELECT {columns} FROM {{result}} WHERE {condition or True}"
        result_df = get_all_jobs()[name](session, market, **options)
        assert_same_rows(session.sql(query, result=result_df).collect(), expected)

    return run_checks_concurrently(request, "worked_checks", check_job)


@pytest.mark.parametrize("name", [name for name, _, _ in CASES])
def test_job_matches_hand_computed_results(worked_checks, name):
    worked_checks[name].result()
