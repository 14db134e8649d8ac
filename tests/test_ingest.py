"""Tests for response parsing, listing filters, tagging and team prize allocation."""

import csv
import json
from pathlib import Path

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from prizeledger.operators import allocation, listings
from prizeledger.plans import ingest
from prizeledger.schemas import PAYOUT_SCHEMA
from prizeledger.sources import payloads
from tests.tables import days_ago, figures, table, usd, values, write_input_tables


def make_response(endpoint: str, request_key: int, body) -> dict:
    return {"endpoint": endpoint, "request_key": request_key, "body": json.dumps(body)}


def make_listing(tournament_id: int, **fields) -> dict:
    return {
        "TournamentId": tournament_id,
        "GameId": 1,
        "EndDate": "2025-09-01",
        **fields,
    }


def read_csv_rows(directory: Path) -> list[dict]:
    parts = [part.read_text().splitlines() for part in sorted(directory.glob("part-*"))]
    return [row for lines in parts for row in csv.DictReader(lines)]


def test_only_well_formed_arrays_and_non_error_objects_are_valid(spark):
    # The invalid response bodies are synthetic.
    expected = {
        "[]": None,
        ' \n{"Note": "ErrorCode", "Inner": {"ErrorCode": 1}} ': None,
        '[{"ErrorCode": 1}]': None,
        '{"ErrorCode": null}': "api_error",
        '{"Error\\u0043ode": 7}': "api_error",
        '{"ErrorCode": 7': "unreadable",
        '[{"a": 1},]': "unreadable",
        "[] []": "unreadable",
        "{}}": "unreadable",
        "[NaN]": "unreadable",
        "true": "unreadable",
        "": "unreadable",
        None: "unreadable",
    }
    responses = table(spark, "api_responses", [{"body": body} for body in expected])
    assert (
        dict(responses.select("body", payloads.get_failure_reason()).collect())
        == expected
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    records = [
        {"PlayerId": "many", "PrizeUSD": 1.005},
        {"PlayerId": 7.0, "PrizeUSD": [1]},
        {"PlayerId": 8, "PrizeUSD": 1e30},
    ]
    responses = table(
        spark, "api_responses", [make_response("solo_results", 1, records)]
    )
    parsed = payloads.parse_payloads(responses, payloads.RESULT_FIELDS)
    assert values(parsed, "record_no", "player_id", "prize_usd") == [
        (1, None, usd("1.01")),
        (2, 7, None),
        (3, 8, None),
    ]


def test_non_object_elements_and_fractional_ids_do_not_affect_other_records(spark):
    records = [
        {"PlayerId": 1},
        5,
        None,
        '{"PlayerId": 9}',
        [{"PlayerId": 9}],
        {"PlayerId": 7.5},
    ]
    records.append({"PlayerId": 2, "PrizeUSD": 1.005})
    responses = table(
        spark, "api_responses", [make_response("solo_results", 1, records)]
    )
    parsed = payloads.parse_payloads(
        payloads.filter_valid_responses(responses), payloads.RESULT_FIELDS
    )
    actual = values(parsed, "record_no", "player_id", "prize_usd")
    assert actual == [(1, 1, None), (2, None, None), (3, 2, usd("1.01"))]
    assert responses.select(payloads.record_count()).first()[0] == 3


def test_filter_recent_uses_start_date_only_when_end_date_is_missing(spark):
    page = [
        make_listing(1, EndDate="2024-09-07T00:00:00"),
        make_listing(2, EndDate="2024-09-06"),
        make_listing(3, EndDate="", StartDate="2025-01-01"),
        make_listing(4, EndDate="junk", StartDate="2025-01-01"),
        make_listing(5, EndDate="2031-01-01"),
        make_listing(6, EndDate=None),
    ]
    pages = table(spark, "api_responses", [make_response("tournaments", 0, page)])
    recent = listings.filter_recent(listings.extract_listing_records(pages))
    assert values(recent, "tournament_id") == [1, 3, 5]


def test_game_allowlist_matches_full_names_ignoring_case_and_padding(spark):
    names = [" Alpha ", "\tALPHA\N{NO-BREAK SPACE}", "Álpha", "Alphabet", None]
    staged = table(spark, "tournaments", [{"game_name": name} for name in names])
    assert values(listings.filter_games(staged, " alpha,,"), "row_seq") == [1, 2]
    assert values(listings.filter_games(staged, ["alph"]), "row_seq") == []
    assert values(listings.filter_games(staged, " , "), "row_seq") == [1, 2, 3, 4, 5]


def test_tags_follow_priority_order_and_require_circuit_keyword(spark):
    expected = {
        "vct 2025: pacific kickoff": ("Pacific", "Kickoff"),
        "VCT China vs EMEA Masters": ("EMEA", "Masters"),
        "VALORANT Game Changers Championship": (None, "Champions"),
        "VCT Game Changers Americas": ("Americas", "Game Changers"),
        "EMEA Masters": (None, None),
        None: (None, None),
    }
    tournaments = table(
        spark, "tournaments", [{"tournament_name": name} for name in expected]
    )
    tagged = listings.tag_region_stage(tournaments)
    assert values(tagged, "region_tag", "stage_tag", order="row_seq") == list(
        expected.values()
    )


def split(spark, teams: list[dict], roster_sizes: dict[int, int]):
    tournaments = spark.createDataFrame([(1, 1)], "tournament_id long, teamplay int")
    results = table(
        spark, "team_results", [{"tournament_id": 1, **team} for team in teams]
    )
    members = [
        {"tournament_id": 1, "team_id": team_id, "player_id": n, "country_code": "us"}
        for team_id, size in roster_sizes.items()
        for n in range(size)
    ]
    return allocation.split_team_prize(
        tournaments, results, table(spark, "team_rosters", members)
    )


def test_team_prize_split_includes_unknown_players(spark):
    teams = [
        {"team_id": 10, "prize_usd": 1000, "unknown_player_count": 2},
        {"team_id": 11, "prize_usd": 100},
        {"team_id": 12, "prize_usd": 0, "prize": 60, "unknown_player_count": 3},
        {"team_id": 13, "prize_usd": 40, "unknown_player_count": 0},
        {"team_id": 14, "prize_usd": -0.05, "unknown_player_count": -1},
    ]
    payouts = split(spark, teams, {10: 2, 11: 3, 14: 2, 99: 1})
    player_counts = payouts.groupBy("team_id", "country_code", "prize_usd").count()
    assert values(player_counts, *player_counts.columns) == [
        (10, "ZZ", 250, 2),
        (10, "us", 250, 2),
        (11, "us", usd("33.33"), 3),
        (12, "ZZ", 20, 3),
        (14, "us", usd("-0.03"), 2),
    ]


def test_large_unknown_player_count_is_fully_expanded(spark):
    team = {"team_id": 1, "prize_usd": 25_001, "unknown_player_count": 25_001}
    payouts = split(spark, [team], {})
    assert payouts.agg(count("*"), F.sum("prize_usd")).first() == (25_001, 25_001)


@given(
    st.lists(
        st.tuples(st.integers(1, 10**12), st.integers(1, 9), st.integers(0, 9)),
        min_size=20,
    )
)
def test_split_rounding_error_is_at_most_half_a_cent_per_player(spark, teams):
    results = [
        {
            "team_id": team_id,
            "prize_usd": usd(cents) / 100,
            "unknown_player_count": n_unknown,
        }
        for team_id, (cents, _, n_unknown) in enumerate(teams)
    ]
    payouts = split(
        spark,
        results,
        {team_id: n_known for team_id, (_, n_known, _) in enumerate(teams)},
    )
    team_totals = dict(payouts.groupBy("team_id").sum("prize_usd").collect())
    for team_id, (cents, n_known, n_unknown) in enumerate(teams):
        assert abs(team_totals[team_id] * 100 - cents) * 2 <= n_known + n_unknown


def test_ingest_writes_three_csv_outputs_and_overwrites_them_on_rerun(spark, tmp_path):
    page = [
        make_listing(1),
        make_listing(2, GameId=2),
        make_listing(3, EndDate=str(days_ago(100))),
    ]
    results = [
        make_response("solo_results", key, {"PlayerId": key, "Prize": 5})
        for key in (1, 2, 3)
    ]
    data_dir = write_input_tables(
        tmp_path / "in",
        api_responses=[
            make_response("tournaments", 0, page),
            *results,
            make_response("solo_results", 1, {"ErrorCode": 429}),
        ],
        game_responses=[
            {"game_id": n, "body": json.dumps({"Name": f"Game {n}"})} for n in (1, 2)
        ],
    )
    out_dir = tmp_path / "out"
    ingest.ingest_player_payouts(spark, data_dir, out_dir=str(out_dir), prefix="x_")
    assert len(read_csv_rows(out_dir / "x_player_results.csv")) == 3

    ingest.ingest_player_payouts(
        spark, data_dir, out_dir=str(out_dir), prefix="x_", days=30, games="GAME 1"
    )
    (payout,) = read_csv_rows(out_dir / "x_player_results.csv")
    assert list(payout) == PAYOUT_SCHEMA.names
    assert (
        payout.items()
        >= {"player_id": "1", "prize_usd": "5.00", "game_name": "Game 1"}.items()
    )
    assert [
        row["tournament_id"] for row in read_csv_rows(out_dir / "x_tournaments.csv")
    ] == ["1"]
    assert len(read_csv_rows(out_dir / "x_games.csv")) == 2
    assert figures(out_dir, "x_player_results") == {"rows_written": 1}
    quarantine = spark.read.parquet(str(out_dir / "quarantine/responses"))
    assert values(quarantine, "error_code", "body") == [(429, '{"ErrorCode": 429}')]


def test_valid_response_removes_only_its_request_from_worklist(spark, tmp_path):
    stored = [
        make_response("tournaments", 0, [make_listing(1), make_listing(2, Teamplay=1)]),
        make_response("solo_results", 1, None),
        make_response("solo_results", 1, {"ErrorCode": 1}),
        make_response("team_results", 2, "busy"),
    ]

    def build_worklist(subdir: str, responses: list[dict]) -> list:
        data_dir = write_input_tables(tmp_path / subdir, api_responses=responses)
        requests = ingest.ingest_resume_worklist(spark, data_dir)
        return values(requests, "endpoint", "attempts", "state")

    before = build_worklist("before", stored)
    assert before == [
        ("solo_results", 2, "api_error"),
        ("team_players", 0, "never_fetched"),
        ("team_results", 1, "unreadable"),
    ]
    assert (
        build_worklist("after", [*stored, make_response("solo_results", 1, [])])
        == before[1:]
    )
