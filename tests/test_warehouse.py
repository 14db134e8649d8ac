"""Test warehouse consistency, monthly partition pruning and incremental correction patches."""

import re
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from prizeledger import cli
from prizeledger.operators import history, star
from prizeledger.plans import (
    analysis,
    analysis_sql,
    corrections,
    quality,
    refresh,
    warehouse,
    warehouse_sql,
)
from prizeledger.plans.model import REVIEW_QUEUE, open_model
from prizeledger.sources import patches
from prizeledger.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import table, values, write_input_tables
from tests.test_restarts import Stopped, list_part_files, stop
from tests.test_scale import get_final_plan

NON_DEFAULT_OPTIONS = {
    "tolerance": Decimal("0.20"),
    "keep_unnamed": True,
    "as_of": date(2025, 3, 1),
}


def build(spark, data_dir: str, warehouse_dir: Path, **options) -> str:
    refresh.warehouse_rebuild(
        spark, data_dir, out_dir=str(warehouse_dir), source="tables", **options
    )
    return str(warehouse_dir)


def state(spark, warehouse_dir: str) -> dict[str, list]:
    """Collect the rows of every published view, the review queue and the staged payouts."""
    model = refresh.register_warehouse_views(open_model(spark, warehouse_dir))
    tables = {name: spark.table(name) for name in refresh.PUBLISHED_NAMES}
    tables |= {
        "queue": model.table(REVIEW_QUEUE),
        "staged": model.staged("player_results"),
    }
    return {name: df.collect() for name, df in tables.items()}


def assert_same_state(actual: dict, expected: dict) -> None:
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)


@pytest.fixture(scope="module")
def plain(spark, messy_dir, tmp_path_factory) -> str:
    return build(spark, messy_dir, tmp_path_factory.mktemp("plain"))


@pytest.fixture(scope="module")
def corrected(spark, messy_dir, tmp_path_factory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("corrected")
    return build(
        spark, messy_dir, warehouse_dir, updates_dir=messy_dir, **NON_DEFAULT_OPTIONS
    )


@pytest.fixture(scope="module")
def corrected_state(spark, corrected) -> dict[str, list]:
    return state(spark, corrected)


def test_downstream_jobs_use_build_settings_and_corrections(
    spark, corrected, corrected_state
):
    clean_rows = corrected_state["fact_player_result_clean"]
    queue_rows = corrected_state["queue"]
    assert_same_rows(warehouse.clean_payouts(spark, corrected).collect(), clean_rows)
    assert_same_rows(
        open_model(spark, corrected, derive=True).fact().collect(), clean_rows
    )
    assert warehouse.clean_payouts(
        spark, corrected, tolerance=Decimal(0)
    ).count() < len(clean_rows)
    assert_same_rows(
        quality.recon_triage(spark, corrected).drop("place").collect(), queue_rows
    )
    report_counts = dict(
        values(refresh.report_refresh(spark, corrected), "table_name", "row_count")
    )
    assert report_counts["recon_triage"] == len(queue_rows)
    step_counts = dict(
        values(quality.cleaning_waterfall(spark, corrected), "step_name", "row_count")
    )
    assert step_counts["reconciled"] == len(clean_rows)

    payout_dates = {row.end_date for row in corrected_state["fact_player_result"]}
    assert payout_dates - {
        row.calendar_date for row in corrected_state["dim_date"]
    } == {None}
    game_total_df = analysis.game_total(
        spark, corrected, as_of=NON_DEFAULT_OPTIONS["as_of"]
    )
    assert_same_rows(game_total_df.collect(), corrected_state["v_game_total"])


def test_incremental_updates_match_full_rebuild(
    spark, messy_dir, corrected_state, tmp_path
):
    warehouse_dir = build(spark, messy_dir, tmp_path, **NON_DEFAULT_OPTIONS)
    base_files = list_part_files(tmp_path)
    updates_df = read_table(spark, messy_dir, "result_updates")
    model = refresh.apply_update_batch(
        open_model(spark, warehouse_dir), updates_df.filter("update_id % 2 = 0")
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(star, "dim_date", stop)
        refresh.apply_update_batch(model, updates_df)
    assert open_model(spark, warehouse_dir) == model

    refresh.warehouse_update(spark, warehouse_dir, updates_dir=messy_dir, batches=2)
    assert base_files < list_part_files(tmp_path)
    assert_same_state(state(spark, warehouse_dir), corrected_state)
    warehouse.build_star_schema(spark, warehouse_dir, out_dir=warehouse_dir)
    assert_same_state(state(spark, warehouse_dir), corrected_state)


def test_second_batch_writes_only_affected_tournament(
    spark, messy, messy_dir, tmp_path
):
    update = {
        "update_id": 10**6,
        "pulled_at": 99,
        "tournament_id": 3,
        "player_id": 1,
        "prize_usd": 1,
    }
    batch_dir = write_input_tables(
        tmp_path / "batch", **{**messy, "result_updates": [update]}
    )
    jobs = [
        corrections.upsert_payout_corrections,
        corrections.replace_repulled_tournaments,
    ]
    for job, options in [
        *((job, {}) for job in jobs),
        (refresh.warehouse_update, {"batches": 1}),
    ]:
        out_dir = tmp_path / job.__name__
        job(spark, messy_dir, out_dir=str(out_dir), **options)
        files_before = list_part_files(out_dir)
        job(spark, batch_dir, out_dir=str(out_dir), **options)
        assert files_before < list_part_files(out_dir)
        new_files = map(str, list_part_files(out_dir) - files_before)
        written_df = spark.read.schema("tournament_id long").parquet(*new_files)
        assert values(written_df.dropna().distinct(), "tournament_id") == [3]


def test_patch_compaction_limits_versions_read_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(patches, "_FOLD_EVERY", 3)

    def make_payouts(prizes: dict[int, int]):
        rows = [
            {"tournament_id": key, "prize_usd": prize} for key, prize in prizes.items()
        ]
        return table(spark, "player_results", rows)

    store = patches.Patches.open(spark, str(tmp_path))
    for batch in ({1: 10, 2: 10}, {2: 0, 3: 20}, {3: 30}, {4: 40}):
        store = store.commit(
            make_payouts(batch), {"paid": make_payouts(batch).filter("prize_usd > 0")}
        )
    result_df = store.apply("paid", make_payouts(dict.fromkeys([1, 2, 5], 1)))
    assert values(result_df, "tournament_id", "prize_usd") == [
        (1, 10),
        (3, 30),
        (4, 40),
        (5, 1),
    ]
    assert {file.split("/")[-3] for file in result_df.inputFiles()} == {"v3", "v4"}


@pytest.mark.parametrize("job", [analysis.game_total, analysis.game_velocity])
def test_recent_views_prune_older_month_partitions(
    spark, messy_dir, plain, configure, job
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    fact_dir = Path(plain, "fact_player_result_clean")
    assert (fact_dir / "end_month=__HIVE_DEFAULT_PARTITION__").exists()
    old_file = next((fact_dir / "end_month=2023-09-01").glob("part-*"))
    original_bytes = old_file.read_bytes()
    # Corrupt the file so that the job fails if this partition is read.
    old_file.write_bytes(bytes(len(original_bytes)))
    try:
        result_df = job(spark, plain)
        assert re.search(
            r"PartitionFilters: [^]]*end_month#\d+ >= 2024-09-01",
            get_final_plan(result_df),
        )
        assert_matches_sql(
            result_df, getattr(analysis_sql, job.__name__.upper()), messy_dir
        )
    finally:
        old_file.write_bytes(original_bytes)


def test_publish_registers_warehouse_views_in_new_session(spark, messy_dir, plain):
    session = spark.newSession()
    files_before = list_part_files(Path(plain))
    assert not session.catalog.tableExists("dim_game")
    refresh.publish_warehouse(session, plain)
    assert list_part_files(Path(plain)) == files_before
    spot_checks = {
        "v_game_total ORDER BY prize_usd DESC": analysis_sql.TOP_GAMES_BY_PRIZE,
        "v_game_concentration ORDER BY hhi DESC": analysis_sql.TOP_GAMES_BY_HHI,
        "v_game_breadth ORDER BY countries DESC": analysis_sql.TOP_GAMES_BY_BREADTH,
        "v_game_velocity ORDER BY d_countries DESC": analysis_sql.TOP_GAMES_BY_VELOCITY,
    }
    for query, reference_sql in spot_checks.items():
        expected_sql = f"SELECT * EXCLUDE (place) FROM ({reference_sql})"
        assert_matches_sql(
            session.sql(f"SELECT * FROM {query} LIMIT 10"), expected_sql, messy_dir
        )
    join_sql = (
        "SELECT f.*, g.game_name AS title FROM {} f JOIN {} g ON f.game_id = g.game_id"
    )
    expected_sql = join_sql.format(
        f"({warehouse_sql.FACT_PLAYER_RESULT})", f"({warehouse_sql.DIM_GAME})"
    )
    result_df = session.sql(join_sql.format("fact_player_result", "dim_game"))
    assert_matches_sql(result_df, expected_sql, messy_dir)


def test_cli_queries_published_views(spark, plain, monkeypatch, capsys):
    monkeypatch.setattr(cli, "cluster_session", spark.newSession)
    cli.main(
        ["publish_warehouse", plain, "--sql", "SELECT max(year_month) FROM dim_date"]
    )
    assert "202509" in capsys.readouterr().out


def test_payout_history_supports_point_in_time_queries(spark, messy_dir, tmp_path):
    history_df = corrections.payout_history(spark, messy_dir)
    columns = [
        "tournament_id",
        "player_id",
        "game_id",
        "stage_tag",
        "country_code",
        "prize_usd",
    ]
    as_of = datetime(2025, 1, 1, 1, tzinfo=UTC)
    prior_updates_df = read_table(spark, messy_dir, "result_updates").filter(
        col("pulled_at") <= as_of
    )
    prior_updates_df.write.parquet(f"{tmp_path}/result_updates.parquet")
    build(spark, messy_dir, tmp_path / "then", updates_dir=str(tmp_path))
    expected = spark.table("fact_player_result").select(columns).collect()
    assert_same_rows(
        history.get_payouts_as_of(history_df, as_of).select(columns).collect(), expected
    )
