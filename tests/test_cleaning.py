"""Test deduplication, cleaning rules, reconciliation and constraints on hand-computed cases."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from prizeledger.operators import cleaning, dedup, quality, reconcile
from prizeledger.plans import warehouse
from tests.comparison import assert_same_rows
from tests.tables import table, usd, values, write_input_tables

# Each case holds two rows with the same key, in load order, and the index of the row to keep.
CONFLICTING_ROW_CASES = [
    ({}, {}, 0),
    ({"country_code": "ZZ", "prize_usd": 200}, {}, 0),
    ({}, {"country_code": "zz"}, 0),
    ({"country_code": "ZZ"}, {"country_code": None}, 0),
    ({"prize_usd": None}, {"prize_usd": -5}, 0),
    ({"prize_usd": -1}, {"prize_usd": None}, 1),
    ({"end_date": "2025-01-02"}, {"end_date": "2025-01-01"}, 0),
    ({"teamplay": " Yes"}, {"teamplay": "0"}, 0),
    ({"teamplay": "no"}, {"teamplay": "2"}, 0),
    ({}, {"country_code": "xx"}, 1),
    ({"game_name": "A"}, {"tournament_name": "A"}, 1),
]


@pytest.mark.parametrize("colocated", [False, True])
def test_dedup_resolves_conflicting_rows_by_precedence(spark, colocated):
    defaults = {"tournament_id": 1, "country_code": "us", "prize_usd": 100}
    rows = [
        {**defaults, "player_id": n, **row}
        for n, case in enumerate(CONFLICTING_ROW_CASES)
        for row in case[:2]
    ]
    staged_df = table(spark, "player_results", rows)
    deduped_df = dedup.both_passes(staged_df, colocated=colocated)
    assert values(deduped_df, "row_seq") == [
        2 * n + 1 + case[2] for n, case in enumerate(CONFLICTING_ROW_CASES)
    ]


@pytest.mark.parametrize("colocated", [False, True])
def test_late_duplicate_does_not_restore_older_version(spark, colocated):
    staged_df = table(
        spark, "player_results", [{"country_code": code} for code in ("us", "de", "us")]
    )
    assert values(
        dedup.both_passes(staged_df, colocated=colocated), "country_code"
    ) == ["de"]


def test_null_player_rows_are_deduplicated_unless_keep_unnamed(spark):
    unnamed_rows = [{"tournament_id": 1, "country_code": "ZZ", "prize_usd": 250}] * 3
    staged_df = table(
        spark,
        "player_results",
        [*unnamed_rows, *[{**unnamed_rows[0], "player_id": 1}] * 2],
    )
    tournaments_df = table(
        spark, "tournaments", [{"tournament_id": 1, "total_usd_prize": 1000}]
    )
    assert dedup.deduplicate(staged_df).count() == 2
    assert reconcile.clean_payouts(staged_df, tournaments_df).count() == 0
    assert (
        reconcile.clean_payouts(staged_df, tournaments_df, keep_unnamed=True).count()
        == 4
    )


def test_deduplication_and_cleaning_are_idempotent(spark, messy):
    staged_df = table(spark, "player_results", messy["player_results"])
    games_df = table(spark, "games", messy["games"])

    def clean_tournaments(df):
        return cleaning.clean_tournaments(df, games_df).withColumn("row_seq", lit(1))

    for transform, df in (
        (dedup.deduplicate, staged_df),
        (cleaning.normalize_payouts, staged_df),
        (clean_tournaments, table(spark, "tournaments", messy["tournaments"])),
    ):
        assert_same_rows(transform(transform(df)).collect(), transform(df).collect())


def test_unknown_country_codes_can_be_overridden_to_keep_namibia(spark):
    staged_df = table(
        spark, "player_results", [{"country_code": c} for c in (" na ", "xx", None)]
    )
    assert values(cleaning.normalize_country(staged_df), "country_code") == ["ZZ"] * 3
    assert values(cleaning.normalize_country(staged_df, ["XX"]), "country_code") == [
        "NA",
        "ZZ",
        "ZZ",
    ]


@pytest.mark.parametrize(
    ("rule", "column", "cases"),
    [
        (
            cleaning.trim_text,
            "tournament_name",
            {
                "  A  Cup ": "A  Cup",
                "\tCup\n": "\tCup\n",
                "\xa0A ": "\xa0A",
                " ": "",
                None: None,
            },
        ),
        (
            cleaning.normalize_teamplay,
            "teamplay",
            dict.fromkeys(["1", "TRUE", " Yes", "y "], 1)
            | dict.fromkeys(["0", "False", " no ", "N"], 0)
            | dict.fromkeys(["2", "1.0", "t", "\t1", "", None]),
        ),
        (
            cleaning.standardize_location,
            "event_location",
            dict.fromkeys(["online", " ONLINE "], "Online")
            | {location: location for location in ("online, Town", " Town", "", None)},
        ),
    ],
)
def test_cleaning_rule_changes_only_target_column(spark, rule, column, cases):
    staged_df = table(
        spark, "tournaments", [{"game_id": 1, column: value} for value in cases]
    )
    assert values(rule(staged_df), column, order="row_seq") == list(cases.values())
    assert_same_rows(
        rule(staged_df).drop(column).collect(), staged_df.drop(column).collect()
    )


def test_event_year_is_derived_from_end_date_when_present(spark):
    cases = [("2024-12-31", 2025), ("2025-01-01", None), (None, 1999), (None, None)]
    rows = [
        {"start_date": "2020-01-01", "end_date": end, "event_year": year}
        for end, year in cases
    ]
    repaired_df = cleaning.repair_year(table(spark, "tournaments", rows))
    assert values(repaired_df, "event_year", order="row_seq") == [
        2024,
        2025,
        1999,
        None,
    ]


def test_backfills_only_missing_names_of_known_games(spark):
    games_df = table(
        spark, "games", [{"game_id": 1, "game_name": "One"}, {"game_id": 2}]
    )
    cases = {(1, None): "One", (1, ""): "One", (1, "Own"): "Own"}
    cases |= {(2, ""): None, (9, ""): "", (None, None): None}
    staged_df = table(
        spark,
        "tournaments",
        [{"game_id": key, "game_name": name} for key, name in cases],
    )
    backfilled_df = cleaning.backfill_game_name(staged_df, games_df)
    assert values(backfilled_df, "game_name", order="row_seq") == list(cases.values())


def test_canonicalization_ignores_only_case_and_accents(spark):
    decomposed_name = "cafe\N{COMBINING ACUTE ACCENT} cup"
    distinct_names = [
        "Cafe\N{NO-BREAK SPACE}Cup",
        "Straße",
        "Strasse",
        "アリ",
        "あり",
        "",
        None,
    ]
    names = [" Café Cup", "CAFE CUP", decomposed_name, *distinct_names]
    rows = [{"game_id": 1, "game_name": name} for name in names]
    staged_df = table(
        spark, "tournaments", [*rows, {"game_id": 2, "game_name": "cafe cup"}]
    )
    canonical_df = cleaning.canonicalize_names(staged_df, "game_id", "game_name")
    expected = ["CAFE CUP"] * 3 + [*distinct_names, "cafe cup"]
    assert values(canonical_df, "game_name", order="row_seq") == expected


def test_reconciliation_applies_exact_tolerance_and_keeps_unchecked_tournaments(spark):
    cases = [(1000, 1050), (1000, 1050.01), (1000, 930)]
    cases += [(0, 500), (None, 500), (1000, 0), (-20, -21)]
    prize_pools = [
        {"tournament_id": n, "total_usd_prize": pool}
        for n, (pool, _) in enumerate(cases)
    ]
    payouts = [
        {"tournament_id": n, "prize_usd": prize} for n, (_, prize) in enumerate(cases)
    ]
    tournaments_df = table(
        spark, "tournaments", [*prize_pools, {"tournament_id": 0, "total_usd_prize": 1}]
    )
    staged_df = table(
        spark, "player_results", [*payouts, {"tournament_id": 9, "prize_usd": 1}]
    )
    assert values(
        reconcile.clean_payouts(staged_df, tournaments_df), "tournament_id"
    ) == [0, 3, 4, 5, 6, 9]
    assert (
        reconcile.clean_payouts(staged_df, tournaments_df, Decimal("0.10")).count() == 8
    )

    recon_df = reconcile.prize_recon(
        cleaning.deduplicate_listings(tournaments_df), staged_df
    )
    assert values(
        reconcile.recon_triage(recon_df), "place", "delta_abs", "delta_pct"
    ) == [
        (1, -70, -0.07),
        (2, usd("50.01"), 0.05001),
    ]


def test_key_checks_report_duplicate_null_and_orphan_keys(spark):
    tournaments_df = table(
        spark, "tournaments", [{"game_id": key} for key in (1, 1, 9, None)]
    )
    games_df = table(spark, "games", [{"game_id": 1}])
    assert quality.find_duplicate_keys(tournaments_df, ["game_id"]).collect() == [
        (1, 2)
    ]
    assert values(
        quality.check_primary_key(tournaments_df, "game_id"), "key_value"
    ) == [None, 1]
    assert quality.check_foreign_key(tournaments_df, games_df, "game_id").collect() == [
        (9, 1)
    ]


def test_star_schema_build_fails_on_duplicate_game_id(spark, tmp_path):
    tournaments = [{"tournament_id": 1, "game_id": 1}]
    data_dir = write_input_tables(
        tmp_path, games=[{"game_id": 1}] * 2, tournaments=tournaments
    )
    with pytest.raises(quality.ConstraintError, match="dim_game"):
        warehouse.build_star_schema(spark, data_dir)
