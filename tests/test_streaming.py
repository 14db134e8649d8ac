"""Streams must recover from failures, ingest new files and not depend on micro-batch boundaries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from prizeledger.sources.versions import VersionedTable
from prizeledger.streaming import jobs
from prizeledger.streaming.sinks import MergeOnReadTable
from tests.comparison import assert_matches_sql, get_job_sql
from tests.tables import build_arrow_table, days_ago, values

STREAMING_JOBS = [
    jobs.stream_response_ingest,
    jobs.stream_clean_updates,
    jobs.stream_best_payouts,
    jobs.stream_team_shares,
    jobs.stream_sliding_prize,
    jobs.stream_recon_alerts,
    jobs.stream_country_activations,
]


def append_input_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Write the rows to a new Parquet file in an input table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        build_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_restart_after_sink_commit_is_exactly_once(spark, messy_dir, tmp_path, job):
    original_commit = VersionedTable.commit

    def commit_and_fail(table, df, version=None):
        original_commit(table, df, version)
        if version == 1:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", commit_and_fail)
        job(spark, messy_dir, out_dir=str(tmp_path), batches=4)
    result_df = job(spark, messy_dir, out_dir=str(tmp_path), batches=2)
    assert_matches_sql(result_df, get_job_sql(job), messy_dir)


def test_alert_is_retracted_when_remaining_pull_rows_arrive(spark, tmp_path):
    append_input_file(
        tmp_path, "tournaments", [{"tournament_id": 1, "total_usd_prize": 100}]
    )

    def ingest_and_get_alerts(*update_ids: int) -> list:
        update = {"tournament_id": 1, "pulled_at": 0, "prize_usd": 50}
        append_input_file(
            tmp_path,
            "result_updates",
            [{**update, "update_id": key} for key in update_ids],
        )
        alerts_df = jobs.stream_recon_alerts(
            spark, str(tmp_path), out_dir=f"{tmp_path}/out"
        )
        return values(alerts_df, "first_update_id", "delta_pct")

    assert ingest_and_get_alerts(7, 7) == [(7, -0.5)]
    assert ingest_and_get_alerts(8, 7) == []
    assert ingest_and_get_alerts(3) == [(3, 0.5)]


def test_late_arriving_older_payout_clears_activation_flag(spark, tmp_path):
    def ingest_and_get_flags(age_days: int) -> list:
        payout = {
            "game_id": 1,
            "country_code": "br",
            "prize_usd": 1,
            "end_date": days_ago(age_days),
        }
        append_input_file(tmp_path, "player_results", [payout])
        result_df = jobs.stream_country_activations(
            spark, str(tmp_path), out_dir=f"{tmp_path}/out"
        )
        return values(result_df, "newly_activated")

    assert ingest_and_get_flags(180) == [True]
    assert ingest_and_get_flags(900) == [False]


def test_rejected_rows_are_quarantined_exactly_once(spark, messy, messy_dir, tmp_path):
    jobs.stream_clean_updates(spark, messy_dir, out_dir=str(tmp_path))
    orphan_ids = {
        row["update_id"]
        for row in messy["result_updates"]
        if row["tournament_id"] is None
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/clean_updates/quarantine/*")
    assert values(quarantine_df, "update_id") == sorted(orphan_ids)

    requests_df = jobs.stream_response_ingest(spark, messy_dir, out_dir=str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/current_responses/quarantine/*")
    assert quarantine_df.count() == sum(values(requests_df, "failures"))


def test_merge_on_read_is_correct_after_compaction_and_replayed_batches(
    spark, tmp_path
):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = MergeOnReadTable(
        spark, str(tmp_path), spark.range(1).schema, sum_ids, compact_after=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.upsert(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert values(table.read(), "id") == [11_111]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "v3",
        "v4",
    }
