"""Test CSV parsing, round trips and loading. Malformed lines and edge-case text are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from prizeledger.operators.cleaning import deduplicate_listings
from prizeledger.operators.quality import ConstraintError
from prizeledger.plans import staging
from prizeledger.schemas import GAME, PAYOUT_SCHEMA, TABLE_SCHEMAS
from prizeledger.sources import csv_files
from prizeledger.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.tables import table, usd, values

special_char_text = st.text(st.sampled_from('"""\\,, \t\r\n#%0Aaé星\''), max_size=8)
text_pair_lists = st.lists(
    st.tuples(special_char_text, special_char_text), min_size=150, max_size=200
)


def parse(spark, lines: list[str]):
    lines_df = table(spark, "csv_lines", [{"line_text": line} for line in lines])
    return csv_files.parse_csv_lines(lines_df, PAYOUT_SCHEMA).select(
        "line_id", *csv_files.cast_fields(PAYOUT_SCHEMA)
    )


def test_numbers_and_dates_parse_leniently_and_invalid_values_become_null(spark):
    cases = {
        "103873.0,,,,2025-09-07T10:00,,,1.005": (103873, date(2025, 9, 7), usd("1.01")),
        "-4,,,,2025-02-30,,,-1.005": (-4, None, usd("-1.01")),
        f"1.5,,,,2025-9-7,,,0.004{'9' * 50}": (None, None, 0),
        f"{'9' * 20},,,,0000-01-01,,,{'9' * 13}": (None, None, None),
        'pending,,,,TBD,,,"$1,000"': (None, None, None),
        "7": (7, None, None),
    }
    parsed_df = parse(spark, list(cases))
    actual = values(
        parsed_df, "tournament_id", "end_date", "prize_usd", order="line_id"
    )
    assert actual == list(cases.values())


@given(text_pair_lists)
def test_parses_stdlib_csv_writer_output_losslessly(spark, pairs):
    def to_csv_line(pair: tuple[str, str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([1, 2, pair[0], *[""] * 7, pair[1]])
        return buffer.getvalue().removesuffix("\r\n")

    parsed_df = parse(spark, [to_csv_line(pair) for pair in pairs])
    expected = [(first or None, last or None) for first, last in pairs]
    assert values(parsed_df, "game_name", "stage_tag", order="line_id") == expected


@given(text_pair_lists)
def test_csv_round_trip_is_lossless(spark, tmp_path, pairs):
    input_df = table(
        spark, "player_results", [{"game_name": a, "stage_tag": b} for a, b in pairs]
    )
    schema = TABLE_SCHEMAS["player_results"]
    path = csv_files.write_csv(input_df, str(tmp_path), "rows")
    expected = [(first or None, last or None) for first, last in pairs]
    loaded_df = csv_files.load_csv(spark, path, schema)
    assert values(loaded_df, "game_name", "stage_tag", order="row_seq") == expected
    records_df = csv_files.parse_csv_lines(
        csv_files.read_records(spark, path), PAYOUT_SCHEMA
    ).filter("is_data")
    assert (
        values(records_df, "fields.game_name", "fields.stage_tag", order="line_id")
        == expected
    )


@given(text_pair_lists)
def test_bundle_round_trip_preserves_lines(spark, tmp_path, pairs):
    rows = [
        {"file_name": f"{a}games.csv", "line_no": 2, "line_text": b} for a, b in pairs
    ]
    lines_df = table(spark, "csv_lines", rows)
    csv_files.write_bundle(lines_df, str(tmp_path), ["games.csv"])
    loaded_df = csv_files.read_bundle(spark, str(tmp_path), "games.csv")
    assert values(loaded_df, *lines_df.columns) == values(lines_df, *lines_df.columns)


def test_lines_are_numbered_in_file_order_regardless_of_partitioning(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    line_counts = {"a": 400, "b": 3, "c": 150}
    for name, count in line_counts.items():
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{n}\n" for n in range(count))
        )
    expected = [
        (n + 1, f"{name}{n}")
        for name, count in line_counts.items()
        for n in range(count)
    ]
    lines_df = csv_files.read_lines(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": 1_100})
    assert values(lines_df, "line_id", "line_no", "line_text") == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("source", ["lines", "records"])
def test_loads_csv_directory_and_quarantines_rejected_lines(spark, tmp_path, source):
    files = {
        "1_games.csv": "id,name\n1,First\n2,\n",
        "2_games.csv": "id,name\r\n1,Second\r\n3.0,Third\r\n",
        "1_tournaments.csv": 'id\n5,1,"Cup ""A"", Final"\n6,1,"cut off\n\npending,1\n7,2,After\n',
        "1_player_results.csv": "id\n5,1\n5,1\n",
        "readme.txt": "not\nloaded\n",
    }
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())

    report_df = staging.load_staging(
        spark, str(input_dir), out_dir=out_dir, source=source
    )
    assert values(report_df, *report_df.columns) == [
        ("stg_games", 2, 4, 0, 1, 3),
        ("stg_player_results", 1, 2, 0, 0, 2),
        ("stg_tournaments", 1, 4, 1, 1, 2),
    ]
    games_df = spark.read.parquet(f"{out_dir}/stg_games")
    assert values(games_df, *GAME.names) == [(1, "First"), (2, None), (3, "Third")]
    tournaments_df = spark.read.parquet(f"{out_dir}/stg_tournaments")
    assert values(tournaments_df, "tournament_name", order="row_seq") == [
        'Cup "A", Final',
        "After",
    ]
    rejected_df = spark.read.parquet(f"{out_dir}/quarantine/*")
    assert values(rejected_df, "reason", "line_text") == [
        ("malformed", '6,1,"cut off'),
        ("missing_key", "pending,1"),
        ("repeated_key", "1,Second"),
    ]


def test_export_does_not_overwrite_regular_file(spark, tmp_path):
    (tmp_path / "games.csv").write_text("id\n1\n")
    with pytest.raises(FileExistsError):
        csv_files.write_csv(table(spark, "games", []), str(tmp_path), "games")
    assert (tmp_path / "games.csv").read_text() == "id\n1\n"


def test_export_round_trip_matches_staged_rows(spark, messy_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_RECORDS_PER_PART", 100)
    export_dir = f"{tmp_path}/files"
    out_dir = f"{tmp_path}/out"
    staging.export_csv_files(spark, messy_dir, out_dir=export_dir)
    report_df = staging.load_staging(
        spark, export_dir, out_dir=out_dir, source="records"
    )
    assert values(report_df, "malformed") == [0, 0, 0]
    for name in ("tournaments", "games", "player_results"):
        staged_df = read_table(spark, messy_dir, name).replace("", None)
        expected_df = (
            deduplicate_listings(staged_df) if name == "tournaments" else staged_df
        )
        loaded_df = spark.read.parquet(f"{out_dir}/stg_{name}").select(
            staged_df.columns
        )
        assert_same_rows(loaded_df.collect(), expected_df.collect())

    staging.export_csv_files(spark, messy_dir, out_dir=export_dir, prefix="again_")
    with pytest.raises(ConstraintError, match="load order"):
        staging.load_staging(spark, export_dir, out_dir=out_dir, source="records")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_preserves_quoted_newlines_and_isolates_unclosed_quotes(
    spark, tmp_path, configure, end
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 20, "spark.sql.files.openCostInBytes": 1}
    )
    records = [
        *(
            "id,name",
            '1,"Cup\n2025\nFinal"',
            "2,",
            '3,"cut off',
            "4,Plain",
            '5,"A ""B"""',
        ),
        *(
            '6,"\n"',
            '7,"\r\n\n,"',
            '8,"cut again',
            '9,"two\nlines"',
            '10,"cut at the end',
        ),
    ]
    (tmp_path / "games.csv").write_bytes(end.join(records).encode())
    parsed_df = csv_files.parse_csv_lines(
        csv_files.read_records(spark, str(tmp_path)), GAME
    )
    valid_df = parsed_df.filter("is_data AND NOT is_malformed").select(
        csv_files.cast_fields(GAME)
    )
    assert dict(valid_df.collect()) == {
        1: "Cup\n2025\nFinal",
        2: None,
        4: "Plain",
        5: 'A "B"',
        6: "\n",
        7: "\r\n\n,",
        9: "two\nlines",
    }
    malformed_lines = values(
        parsed_df.filter("is_malformed"), "line_text", order="line_id"
    )
    assert malformed_lines == ['3,"cut off', '8,"cut again', '10,"cut at the end']
