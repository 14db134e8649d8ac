"""Streaming job entry points.

Each call processes the available input in about ``batches`` micro-batches and returns the current
output table. When called again with the same ``out_dir``, after new files arrive or after an
interruption, a job resumes from its checkpoint without losing or duplicating rows.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from prizeledger.defaults import AS_OF, PERIOD_DAYS, TOLERANCE
from prizeledger.operators.reconcile import get_published_prize_pools
from prizeledger.operators.skew import drop_repeats
from prizeledger.schemas import PAYOUT_KEY, TEAM_KEY
from prizeledger.sources.folders import resolve_output_folder
from prizeledger.sources.tables import checkpoint_to_storage, read_table
from prizeledger.sources.versions import VersionedTable
from prizeledger.streaming import transforms
from prizeledger.streaming.feeds import read_input_stream
from prizeledger.streaming.sinks import (
    MergeOnReadTable,
    process_available_batches,
    upsert_stream,
)

BATCHES = 3


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the latest valid response for each result request and quarantine failed responses."""
    job_dir = _get_job_dir(spark, out_dir, "current_responses")
    responses_df = read_input_stream(spark, data_dir, "api_responses", job_dir, batches)
    validated_df = transforms.validate_responses(responses_df)
    # Response bodies are too large for the state store, so batches are merged in the table instead.
    schema = transforms.aggregate_request_states(validated_df).schema
    table = MergeOnReadTable(spark, job_dir, schema, transforms.merge_request_states)
    quarantine = VersionedTable(spark, f"{job_dir}/quarantine", validated_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.commit(batch_df.filter(isnotnull("reason")), batch_id)
        table.upsert(transforms.aggregate_request_states(batch_df), batch_id)

    process_available_batches(validated_df, write_batch, job_dir)
    return table.read().drop("body")


def stream_clean_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate, clean and append updates, quarantining those with a null ``tournament_id``."""
    job_dir = _get_job_dir(spark, out_dir, "clean_updates")
    updates_df = read_input_stream(spark, data_dir, "result_updates", job_dir, batches)
    games_df = read_table(spark, data_dir, "games")
    table = VersionedTable(
        spark,
        f"{job_dir}/batches",
        transforms.clean_updates(updates_df, games_df).schema,
    )
    quarantine = VersionedTable(spark, f"{job_dir}/quarantine", updates_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            table.commit(transforms.clean_updates(batch_df, games_df), batch_id)
            quarantine.commit(batch_df.filter(isnull("tournament_id")), batch_id)
        finally:
            batch_df.unpersist()

    process_available_batches(
        drop_repeats(updates_df, ["update_id"]), write_batch, job_dir
    )
    return table.read()


def stream_best_payouts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the highest-ranked update for each payout key."""
    job_dir = _get_job_dir(spark, out_dir, "best_payouts")
    updates_df = read_input_stream(spark, data_dir, "result_updates", job_dir, batches)
    return upsert_stream(transforms.best_payouts(updates_df), PAYOUT_KEY, job_dir)


def stream_team_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert each team's per-player share; results and rosters may arrive in either order."""
    job_dir = _get_job_dir(spark, out_dir, "team_shares")
    results_df = read_input_stream(spark, data_dir, "team_results", job_dir, batches)
    rosters_df = read_input_stream(spark, data_dir, "team_rosters", job_dir, batches)
    return upsert_stream(
        transforms.team_shares(results_df, rosters_df), TEAM_KEY, job_dir
    )


def stream_sliding_prize(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = BATCHES,
    days: int = PERIOD_DAYS,
    slide: int = 30,
) -> DataFrame:
    """Aggregate each game's reported prize money over sliding windows to track live momentum."""
    job_dir = _get_job_dir(spark, out_dir, f"sliding_prize_{days}_{slide}")
    payouts_df = read_input_stream(spark, data_dir, "player_results", job_dir, batches)
    windowed_df = transforms.aggregate_sliding_prizes(payouts_df, days, slide)
    return upsert_stream(windowed_df, ["game_id", "window_start"], job_dir)


def stream_recon_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = BATCHES,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Alert on pulls that don't match the published pool, clearing alerts that later rows resolve."""
    job_dir = _get_job_dir(spark, out_dir, "recon_alerts")
    updates_df = read_input_stream(spark, data_dir, "result_updates", job_dir, batches)
    pools_df = checkpoint_to_storage(
        get_published_prize_pools(read_table(spark, data_dir, "tournaments"))
    )
    reconciled_df = transforms.reconcile_pulls(updates_df, pools_df, tolerance)
    alerts_df = upsert_stream(
        reconciled_df, ["tournament_id", "pulled_at"], job_dir
    ).filter("alert")
    return alerts_df.select(
        "first_update_id", "tournament_id", "pool_usd", "prize_players", "delta_pct"
    )


def stream_country_activations(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = BATCHES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Track the first and last payout date for each game and country."""
    job_dir = _get_job_dir(spark, out_dir, "country_activations")
    payouts_df = read_input_stream(spark, data_dir, "player_results", job_dir, batches)
    activations_df = upsert_stream(
        transforms.country_activations(payouts_df), ["game_id", "country_code"], job_dir
    )
    return transforms.flag_new_activations(activations_df, as_of)


def _get_job_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{resolve_output_folder(spark, out_dir, 'stream')}/{name}"
