"""Test the CLI and the location of temporary job files."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from prizeledger import cli
from prizeledger.sources.folders import CHECKPOINT_DIR_KEY, create_temp_folder
from tests.tables import values, write_input_tables


def test_cli_options_are_parsed_to_parameter_types():
    parse_args = cli.build_parser().parse_args
    command = "warehouse_rebuild in --as-of 2024-01-31 --tolerance 0.1 --source lines"
    options = parse_args(command.split())
    assert (options.as_of, options.tolerance) == (date(2024, 1, 31), Decimal("0.1"))
    assert (options.source, options.out_dir) == ("lines", None)
    options = parse_args(
        ["star_slice", "in", "--years", "2023, 2024", "--countries", ""]
    )
    assert (options.years, options.countries) == ((2023, 2024), ())
    assert parse_args(["clean_payouts", "in", "--keep-unnamed"]).keep_unnamed


def test_cli_runs_job_and_saves_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    payout = {
        "tournament_id": 1,
        "end_date": "2020-05-05",
        "country_code": "se",
        "prize_usd": 3,
    }
    data_dir = write_input_tables(tmp_path / "in", player_results=[payout])
    options = [
        "--country",
        "se",
        "--as-of",
        "2020-06-01",
        "--save-as",
        f"{tmp_path}/lens",
    ]
    cli.main(["country_lens", data_dir, *options])
    assert values(
        spark.read.parquet(f"{tmp_path}/lens"), "prize_usd", "prize_share"
    ) == [(3, 1.0)]


def test_user_errors_exit_with_message_instead_of_traceback(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    with pytest.raises(SystemExit, match="game_total: .*player_results.parquet"):
        cli.main(["game_total", str(tmp_path)])
    with pytest.raises(SystemExit):
        cli.main(["recon_triage", str(tmp_path), "--tolerance", "five"])
    assert "not a number: 'five'" in capsys.readouterr().err


def test_temp_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert Path(create_temp_folder(session, "test")).parent == tmp_path


def test_temp_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_temp_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_measures_respect_slicers_and_calendar_grain(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    rows = [(1, "us", "01-31", 30), (2, "BR", "01-02", 10), (1, "de", "01-15", 60)]
    rows += [(3, "us", "01-15", 99), (1, "br", "02-01", 5), (1, "us", "01-01", 99)]
    payouts = [
        {
            "tournament_id": n,
            "game_id": game_id,
            "country_code": code,
            "prize_usd": prize,
        }
        | {"end_date": f"2025-{month_day}"}
        for n, (game_id, code, month_day, prize) in enumerate(rows)
    ]
    games = [{"game_id": n, "game_name": name} for n, name in enumerate("ABC", start=1)]
    data_dir = write_input_tables(tmp_path / "in", player_results=payouts, games=games)

    def run_job(job: str, *options: str):
        slicers = [
            "--games",
            "A,B",
            "--countries",
            "us, br",
            "--first-day",
            "2025-01-02",
        ]
        cli.main([job, data_dir, *slicers, *options, "--save-as", f"{tmp_path}/{job}"])
        return spark.read.parquet(f"{tmp_path}/{job}")

    monthly_hhi_df = run_job("hhi", "--by", "year_month")
    assert values(monthly_hhi_df, "year_month", "hhi") == [
        (202501, 0.625),
        (202502, 1.0),
    ]
    kpi_df = run_job("kpi_overview", "--top", "1", "--months", "1").filter(
        "scope = 'all'"
    )
    assert values(kpi_df, "total_prize", "top5_share") == [(40, 0.75)]
    pareto_df = run_job("country_pareto").filter("scope = 'all'")
    assert values(pareto_df, "prize_rank", "country_code", "cumulative_share") == [
        (1, "DE", 30 / 105),
        (2, "US", 45 / 105),
        (3, "BR", 45 / 105),
    ]
