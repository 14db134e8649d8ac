"""Generate a small, seeded dataset rich in data quality issues, ties and boundary values.

All names and malformed text are synthetic test data.
"""

import csv
import io
import json
import random
from collections import defaultdict

from prizeledger.schemas import GAME, PAYOUT_SCHEMA, TOURNAMENT_SCHEMA
from tests.tables import days_ago, usd

HOT_TOURNAMENT_ID = 1

GAME_NAMES = [
    "Sköldrift",
    " Ironquill Arena ",
    "",
    None,
    "Pocket Quoralis",
    "Marrowgate\t",
    "Idle",
]
GAME_NAME_VARIANTS = [
    *GAME_NAMES,
    "SKÖLDRIFT",
    "Sko\u0308ldrift",
    "Skoldrift",
    "\u00a0Sköldrift",
    "  ",
]
TOURNAMENT_NAMES = [
    "VCT China vs EMEA Masters",
    " valorant Game Changers Championship ",
    "EMEA Masters",
    'Cup "A", Final\\',
    "Two\nlines, 100%0A",
    "Carriage\r\nreturn\r",
    '"',
    "\tNA\u00a0",
    "NA",
    "",
    None,
]
COUNTRIES = ["us", " US ", "br", "de", "KR", "in", "fr", "se", "jp"] * 2
COUNTRIES += ["zz", "ZZ", " zz", "", None, "NA", "unk", "xx", "\tus"]
FLAGS = ["1", "1", "0", " Yes", "FALSE", "n", "2", "", None]
PRIZES = [10, 10, 10, 20, 20, 40, 100, 33.33, 0.01, 0, None, -1, -10]
AGES_IN_DAYS = [
    -3,
    0,
    1,
    30,
    90,
    91,
    179,
    180,
    181,
    359,
    360,
    361,
    365,
    366,
    455,
    456,
    730,
    731,
    None,
]
LOCATIONS = ["Online", " ONLINE ", "Online / Town", "Town", "\tonline", " ", "", None]

# Intentionally invalid API response bodies.
INVALID_BODIES = [
    None,
    "",
    "<html>[1]</html>",
    '[{"PlayerId": 1}, {"Player',
    '[{"PlayerId": 1}',
    '{"PlayerId": 1',
    "[] and more",
    '[{"PlayerId": 1}], "x": 2',
    '{"PlayerId": 1}, "PlayerId": 2',
    '{"PlayerId": 1}, {"PlayerId": 2}',
    "{'PlayerId': 1}",
    "42",
    '"text"',
    "null",
    '{"ErrorCode": null}',
    ' {"Error": "Slow \\"down\\"", "ErrorCode": 429}',
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    events = {
        tournament_id: _generate_event(rng, tournament_id)
        for tournament_id in [None, *range(1, 70)]
    }
    payouts = _generate_payouts(rng, events)
    tournaments = _generate_listings(rng, events, payouts)
    games = [
        {"game_id": game_id, "game_name": name}
        for game_id, name in enumerate(GAME_NAMES, start=1)
    ]
    result_tables = {
        name: [_generate_result(rng) for _ in range(size)] * 2
        for name, size in (
            ("solo_results", 40),
            ("team_results", 50),
            ("team_rosters", 120),
        )
    }
    csv_tables = {
        "tournaments": tournaments,
        "games": games * 2,
        "player_results": payouts,
    }
    return {
        **csv_tables,
        **result_tables,
        "games": games,
        "result_updates": _generate_updates(rng, events, payouts),
        "api_responses": _generate_responses(rng, tournaments),
        "game_responses": _generate_game_responses(rng),
        "csv_lines": _generate_csv_lines(rng, csv_tables),
        "recon_reviews": [_generate_review(rng) for _ in range(80)],
        "country_regions": [_generate_region(rng) for _ in range(14)],
        "roster_shares": [
            {
                **member,
                "share_weight": rng.choice([1, 1, 2, 33.33, 50, 0.01, 7, 0, -1, None]),
            }
            for member in [
                *result_tables["team_rosters"][10:],
                *result_tables["solo_results"],
            ]
            if rng.random() < 0.8
        ],
    }


def _day(rng: random.Random):
    age = rng.choice(AGES_IN_DAYS)
    return None if age is None else days_ago(age)


def _generate_event(rng: random.Random, tournament_id: int | None) -> dict:
    return {
        "tournament_id": tournament_id,
        "game_id": rng.choice([1, 1, 2, 2, 3, 4, 5, 6, 99, None]),
        "game_name": rng.choice(GAME_NAME_VARIANTS),
        "tournament_name": rng.choice(TOURNAMENT_NAMES),
        "end_date": _day(rng),
        "teamplay": rng.choice(FLAGS),
        "region_tag": rng.choice([None, None, "EMEA", ""]),
        "stage_tag": rng.choice([None, None, "Masters", "EMEA"]),
    }


def _generate_payout(rng: random.Random, event: dict) -> dict:
    return {
        **event,
        "player_id": rng.choice([None, *range(1, 14)]),
        "country_code": rng.choice(COUNTRIES),
        "prize_usd": rng.choice(PRIZES),
    }


def _mutate_payout(rng: random.Random, payout: dict) -> dict:
    """Copy a payout with at most one value changed: an exact duplicate or a conflicting version."""
    random_payout = _generate_payout(rng, _generate_event(rng, payout["tournament_id"]))
    column = rng.choice(PAYOUT_SCHEMA.names)
    return {**payout, column: random_payout[column]}


def _generate_payouts(rng: random.Random, events: dict) -> list[dict]:
    row_counts = {key: rng.choice([0, 1, 2, 5, 14]) for key in events} | {
        HOT_TOURNAMENT_ID: 150,
        None: 60,
    }
    rows = [
        _generate_payout(rng, events[key])
        for key, count in row_counts.items()
        for _ in range(count)
    ]
    rows += [
        {**row, "tournament_id": row["tournament_id"] + offset}
        for offset in (100, 200)
        for row in rows
        if row["tournament_id"] in range(2, 14) and rng.random() < 0.9
    ]
    rows += [_mutate_payout(rng, row) for row in rng.choices(rows, k=300)]
    rows += rng.choices(rows, k=200)
    rng.shuffle(rows)
    return [{**row, "row_seq": index * 1_000} for index, row in enumerate(rows)]


def _generate_listings(
    rng: random.Random, events: dict, payouts: list[dict]
) -> list[dict]:
    prizes_by_tournament = defaultdict(lambda: defaultdict(list))
    for row in payouts:
        key = row["player_id"], row["game_id"], row["stage_tag"]
        prizes_by_tournament[row["tournament_id"]][key].append(
            usd(row["prize_usd"] or 0)
        )
    rows = []
    for key in rng.choices(list(events), k=130):
        paid = sum(max(prizes) for prizes in prizes_by_tournament[key].values())
        rows.append(
            {
                **events[key],
                "start_date": _day(rng),
                "event_location": rng.choice(LOCATIONS),
                "total_usd_prize": rng.choice(
                    [paid, paid, paid, paid + 5, 2 * paid, -5, 0, None]
                ),
                "event_year": rng.choice([2020, 2025, None]),
            }
        )
    return rows


def _generate_updates(
    rng: random.Random, events: dict, payouts: list[dict]
) -> list[dict]:
    rows = [_mutate_payout(rng, row) for row in rng.choices(payouts, k=120)]
    rows += [_generate_payout(rng, events[rng.randrange(1, 12)]) for _ in range(80)]
    rows = [
        {**row, "update_id": n, "pulled_at": rng.randrange(3)}
        for n, row in enumerate(rows)
    ]
    rows += rng.choices(rows, k=80)
    rng.shuffle(rows)
    return rows


def _generate_result(rng: random.Random) -> dict:
    return {
        "tournament_id": rng.randrange(1, 16),
        "team_id": rng.choice([1, 2, 3, None]),
        "player_id": rng.choice([None, *range(1, 150)]),
        "country_code": rng.choice(COUNTRIES),
        "prize_usd": rng.choice([*PRIZES, 0.05, -0.05]),
        "prize": rng.choice([None, 0, 7]),
        "unknown_player_count": rng.choice([None, -1, 0, 0, 1, 3]),
    }


def _generate_region(rng: random.Random) -> dict:
    region_names = ["North", " North", "north", "South", "\tSouth", " ", "", None]
    regions = {
        column: rng.choice(region_names) for column in ("continent", "publisher_region")
    }
    return {"country_code": rng.choice(COUNTRIES), **regions}


def _generate_review(rng: random.Random) -> dict:
    return {
        "tournament_id": rng.randrange(1, 80),
        "reviewed_at": rng.randrange(2),
        "cause": rng.choice(["none", "import_gap", "appearance_fees", None]),
    }


def _generate_body(rng: random.Random, records: list[dict]) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(INVALID_BODIES)
    extra_fields = {"Note": "no ErrorCode", "playerid": 0, "Nested": {"ErrorCode": 1}}
    records = [
        {
            name: value
            for name, value in (record | extra_fields).items()
            if rng.random() < 0.95
        }
        for record in records
    ]
    payload = records[0] if len(records) == 1 else records
    body = json.dumps(payload, indent=rng.choice([None, 1]), default=float)
    return rng.choice([body, f" {body}\n"])


def _generate_date_string(rng: random.Random, day) -> str | None:
    if day is None:
        return rng.choice([None, "", "TBD", "2025-02-30", "2025-9-1"])
    return f"{day}{rng.choice(['', '', 'T23:59:59', ' 00:00:00'])}"


def _generate_responses(rng: random.Random, tournaments: list[dict]) -> list[dict]:
    listings = [
        {
            "TournamentId": row["tournament_id"],
            "GameId": row["game_id"],
            "TournamentName": row["tournament_name"],
            "StartDate": _generate_date_string(rng, row["start_date"]),
            "EndDate": _generate_date_string(rng, row["end_date"]),
            "Location": row["event_location"],
            "Teamplay": rng.choice([0, 1, 1, 2, None]),
            "TotalUSDPrize": rng.choice([row["total_usd_prize"], None]),
        }
        for row in tournaments
    ]
    pages = [listings[start : start + 5] for start in range(0, len(listings), 5)]
    rows = [
        {"endpoint": "tournaments", "request_key": 0, "body": _generate_body(rng, p)}
        for p in pages
    ]
    fields = ["TournamentTeamId", "PlayerId", "CountryCode", "PrizeUSD", "Prize"]
    fields = ["TournamentId", *fields, "UnknownPlayerCount"]
    for _ in range(450):
        records = [
            dict(zip(fields, _generate_result(rng).values()))
            for _ in range(rng.choice([0, 1, 6]))
        ]
        endpoint = rng.choice(["solo_results", "team_results", "team_players"])
        request = {"endpoint": endpoint, "request_key": rng.randrange(1, 70)}
        rows.append({**request, "body": _generate_body(rng, records)})
    rng.shuffle(rows)
    return rows


def _generate_game_responses(rng: random.Random) -> list[dict]:
    def generate_record() -> dict:
        return {"GameName": rng.choice(GAME_NAMES), "Name": rng.choice(GAME_NAMES)}

    return [
        {
            "game_id": rng.randrange(1, 9),
            "body": _generate_body(rng, [generate_record() for _ in range(size)]),
        }
        for size in rng.choices([0, 1, 1, 2], k=20)
    ]


def _generate_csv_lines(
    rng: random.Random, csv_tables: dict[str, list[dict]]
) -> list[dict]:
    schemas = {
        "tournaments": TOURNAMENT_SCHEMA,
        "games": GAME,
        "player_results": PAYOUT_SCHEMA,
    }
    lines = [{"file_name": "notes.txt", "line_no": 2, "line_text": "1,2"}]
    for name, rows in csv_tables.items():
        for row in rows:
            fields = [
                _generate_csv_field(rng, row.get(column))
                for column in schemas[name].names
            ]
            fields = rng.choice([fields] * 8 + [fields[:2], [*fields, "extra"]])
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(fields)
            line = buffer.getvalue().removesuffix("\r\n")
            lines.append(
                {
                    "file_name": f"{rng.choice(['a_', 'b, 1%+_', ''])}{name}.csv",
                    "line_no": rng.randrange(1, 40),
                    "line_text": rng.choice(
                        [line] * 20 + [line + ',"cut', "", None, " "]
                    ),
                }
            )
    rng.shuffle(lines)
    return lines


def _generate_csv_field(rng: random.Random, value) -> str:
    if value is None or isinstance(value, str):
        return value or ""
    candidates = [str(value)] * 30 + ["nan", "1e3", "-2.345", " 7"]
    return rng.choice(
        candidates + [f"{value}.0"] * 10 if isinstance(value, int) else candidates
    )
