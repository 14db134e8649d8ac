"""Tests that jobs write the same tables when rerun, resumed after a failure or run in batches."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from prizeledger.operators.corrections import (
    AffectedTournaments,
    get_latest_pulls,
    monthly_summary,
)
from prizeledger.plans import (
    analysis,
    corrections,
    corrections_sql,
    refresh,
    refresh_sql,
    warehouse,
    warehouse_sql,
)
from prizeledger.schemas import GAME, TABLE_SCHEMAS
from prizeledger.sources.progress import compute_input_fingerprint, run_stages
from prizeledger.sources.tables import read_table
from prizeledger.sources.versions import VersionedTable
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import figures, table, values, write_input_tables


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_args, **_kwargs):
    raise Stopped


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_run_stages_resumes_only_unfinished_run_with_same_key(spark, tmp_path):
    executed = []
    stages = {name: lambda name=name: executed.append(name) for name in "abc"}

    def run(run_key: str, **overrides) -> str:
        executed.clear()
        try:
            run_stages(spark, str(tmp_path), run_key, stages | overrides)
        except Stopped:
            executed.append("!")
        return "".join(executed)

    assert run("one", b=stop) == "a!"
    assert run("one", c=stop) == "b!"
    assert run("one") == "c"
    assert run("one", c=stop) == "ab!"
    assert run("two", a=stop) == "!"
    assert run("one") == "abc"


def test_input_fingerprint_detects_modified_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1")
    before = compute_input_fingerprint(spark, str(tmp_path))
    assert compute_input_fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "a.csv").write_text("12")
    assert compute_input_fingerprint(spark, str(tmp_path)) != before


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (refresh.warehouse_rebuild, refresh_sql.WAREHOUSE_REBUILD),
        (refresh.full_refresh, refresh_sql.FULL_REFRESH),
    ],
    ids=["warehouse_rebuild", "full_refresh"],
)
def test_interrupted_rebuild_resumes_from_failed_stage(
    spark, messy_dir, tmp_path, job, statement
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(refresh, "write_star", stop)
        job(spark, messy_dir, out_dir=str(tmp_path))
    with pytest.raises(RuntimeError, match="has not finished"):
        analysis.game_total(spark, str(tmp_path))

    staged_files = list_part_files(tmp_path / "stg_player_results")
    assert_matches_sql(
        job(spark, messy_dir, out_dir=str(tmp_path)), statement, messy_dir
    )
    assert list_part_files(tmp_path / "stg_player_results") == staged_files
    for name in ("bad_dates", "key_violations", "unreconciled"):
        assert not spark.read.parquet(f"{tmp_path}/review/{name}").isEmpty()
    stored = analysis.game_total(spark, str(tmp_path))
    assert_same_rows(
        spark.sql("SELECT * FROM v_game_total").collect(), stored.collect()
    )


def test_star_schema_can_be_rebuilt_in_place(spark, messy_dir, tmp_path):
    warehouse_dir = str(tmp_path)
    refresh.warehouse_rebuild(spark, messy_dir, out_dir=warehouse_dir, source="tables")
    rebuilt = warehouse.build_star_schema(spark, warehouse_dir, out_dir=warehouse_dir)
    assert_matches_sql(rebuilt, warehouse_sql.BUILD_STAR_SCHEMA, messy_dir)


def test_rebuild_applies_corrections(spark, messy_dir):
    refresh.warehouse_rebuild(spark, messy_dir, source="tables", updates_dir=messy_dir)
    clean_fact = spark.table("fact_player_result_clean")
    assert_matches_sql(clean_fact, corrections_sql.CORRECTED_PAYOUTS, messy_dir)


def test_report_refresh_is_idempotent(spark, messy_dir, tmp_path):
    first, second = (
        refresh.report_refresh(spark, messy_dir, out_dir=str(tmp_path)).collect()
        for _ in range(2)
    )
    assert_same_rows(first, second)


def test_directory_not_written_by_a_job_is_never_overwritten(
    spark, messy_dir, tmp_path
):
    (tmp_path / "dim_date").mkdir()
    (tmp_path / "dim_date" / "part-0").write_text("someone else's")
    with pytest.raises(FileExistsError):
        warehouse.dim_date(spark, messy_dir, out_dir=str(tmp_path))
    assert (tmp_path / "dim_date" / "part-0").read_text() == "someone else's"


def test_failed_commit_leaves_previous_version_readable(spark, tmp_path):
    games = VersionedTable(spark, str(tmp_path), GAME)
    df = games.commit(table(spark, "games", [{"game_id": 1}]))
    with pytest.raises(Exception, match="disk full"):
        games.commit(
            df.withColumn("game_name", raise_error(lit("disk full")).cast("string"))
        )
    assert values(games.latest(), "game_id") == [1]
    games.commit(table(spark, "games", [{"game_id": 2}]))
    assert (games.versions(), values(games.latest(), "game_id")) == ([0, 1], [2])


def test_commit_is_visible_when_success_markers_are_disabled(
    spark, tmp_path, configure
):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    games = VersionedTable(spark, str(tmp_path), GAME)
    games.commit(table(spark, "games", [{"game_id": 1}]))
    assert values(games.latest(), "game_id") == [1]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory, messy) -> list[str]:
    """Return the update feed as two batches that split pulls, followed by a replay of the first."""
    updates = messy["result_updates"]
    first, second = (
        write_input_tables(
            tmp_path_factory.mktemp("batch"), **{**messy, "result_updates": batch}
        )
        for batch in (updates[::2], updates[1::2])
    )
    return [first, second, first]


def test_incremental_append_adds_no_duplicate_keys_or_updates(
    spark, messy, deliveries, tmp_path
):
    appended_counts = [
        corrections.append_unique_payouts(spark, batch, out_dir=str(tmp_path)).count()
        for batch in deliveries
    ]
    assert appended_counts[0] > 0 and appended_counts[1] > 0 and appended_counts[2] == 0
    replayed_ids = {row["update_id"] for row in messy["result_updates"][::2]}
    assert figures(tmp_path, "unique_payouts") == {
        "appended": 0,
        "refused": len(replayed_ids),
    }
    stored = VersionedTable(
        spark, f"{tmp_path}/unique_payouts", TABLE_SCHEMAS["result_updates"]
    ).read()
    assert stored.select("update_id").dropna().distinct().count() == sum(
        appended_counts
    )
    id_cols = ["tournament_id", "player_id", "game_id"]
    assert (
        stored.dropna(subset=id_cols)
        .groupBy(*id_cols, "stage_tag")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (corrections.upsert_payout_corrections, "merged_payouts"),
        (corrections.replace_repulled_tournaments, "current_payouts"),
    ],
)
def test_out_of_order_batches_match_single_batch_load(
    spark, messy_dir, deliveries, tmp_path, job, name
):
    def apply_batches(subdir: str, batches: list[str]) -> list:
        for batch in batches:
            job(spark, batch, out_dir=f"{tmp_path}/{subdir}")
        return corrections.read_corrected_payouts(
            spark, f"{tmp_path}/{subdir}/{name}"
        ).collect()

    assert_same_rows(
        apply_batches("stepwise", deliveries), apply_batches("at_once", [messy_dir])
    )


def test_incremental_summary_refresh_matches_full_rebuild(
    spark, messy_dir, deliveries, tmp_path
):
    changed_counts = [
        corrections.refresh_monthly_summary(spark, batch, out_dir=str(tmp_path)).count()
        for batch in deliveries
    ]
    assert changed_counts[0] > 0 and changed_counts[1] > 0 and changed_counts[2] == 0
    staged, updates, tournaments = (
        read_table(spark, messy_dir, name)
        for name in ("player_results", "result_updates", "tournaments")
    )
    rebuilt = monthly_summary(
        AffectedTournaments(updates).replace(staged, get_latest_pulls(updates)),
        tournaments,
    )
    stored = corrections.read_summary(spark, f"{tmp_path}/monthly_summary")
    assert_same_rows(stored.collect(), rebuilt.collect())
