"""Incremental jobs that apply the ``result_updates`` feed to their target tables.

Each job maintains a table under ``out_dir``, initialized from the staged payouts. Subsequent
batches write only their changes. When rerun on the same folder, a job resumes from the last
committed batch. Batches are atomic and idempotent: an interrupted run leaves the table unchanged,
and replaying an applied batch is safe.
"""

from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from prizeledger.operators import corrections, history
from prizeledger.plans.model import (
    PULLS_TABLE,
    open_model,
    read_staged,
    resolve_tolerance,
)
from prizeledger.schemas import PAYOUT_KEY, PULL_ROW_SCHEMA, TABLE_SCHEMAS
from prizeledger.sources.folders import is_committed, resolve_output_folder
from prizeledger.sources.patches import Patches
from prizeledger.sources.progress import report_metrics
from prizeledger.sources.tables import (
    checkpoint_to_storage,
    materialize,
    create_empty_df,
    read_table,
)
from prizeledger.sources.versions import VersionedTable

_BASE = "base"
_SUMMARY = "summary"


def append_unique_payouts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append the incoming payouts whose key is not in the table yet, and return them.

    ``unique_payouts`` is append-only: each version holds one increment, and existing rows are
    never rewritten.
    """
    out_dir = resolve_output_folder(spark, out_dir, "corrections")
    updates_df = read_table(spark, data_dir, "result_updates")
    table = VersionedTable(
        spark, f"{out_dir}/unique_payouts", TABLE_SCHEMAS["result_updates"]
    )
    if not table.versions():
        table.commit(_read_deduplicated_payouts(spark, data_dir))
    appended_df = table.commit(
        corrections.filter_new_unique_rows(table.read(), updates_df)
    )
    incoming_count = updates_df.select("update_id").distinct().count()
    appended_count = appended_df.count()
    report_metrics(
        spark,
        out_dir,
        "unique_payouts",
        appended=appended_count,
        refused=incoming_count - appended_count,
    )
    return appended_df.drop("pulled_at")


def upsert_payout_corrections(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``merged_payouts``, keeping the row from the latest pull per key."""
    folder = f"{resolve_output_folder(spark, out_dir, 'corrections')}/merged_payouts"
    _initialize_base_table(
        spark,
        folder,
        lambda: _read_deduplicated_payouts(spark, data_dir).dropna(
            subset="tournament_id"
        ),
    )
    existing_df = read_corrected_payouts(spark, folder)
    updates_df = read_table(spark, data_dir, "result_updates")
    affected = corrections.AffectedTournaments(updates_df)
    merged_df = checkpoint_to_storage(
        corrections.merge_corrections(affected.inside(existing_df), updates_df)
    )
    Patches.open(spark, folder).commit(
        merged_df, {PULLS_TABLE: merged_df.drop("outcome")}
    )
    result_df = affected.replace(
        existing_df.withColumn("outcome", lit("unchanged")), merged_df
    )
    return result_df.select(*PAYOUT_KEY, *corrections.RESTATED_VALUES, "outcome")


def replace_repulled_tournaments(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Replace all payouts of each repulled tournament and return a report on all tournaments.

    Unlike an upsert, this also deletes disqualified players from ``current_payouts``.
    """
    folder = f"{resolve_output_folder(spark, out_dir, 'corrections')}/current_payouts"
    _initialize_base_table(
        spark, folder, partial(read_staged, spark, data_dir, "player_results")
    )
    before_df = read_corrected_payouts(spark, folder)
    patch_store = Patches.open(spark, folder)
    affected, pulls_df = _get_incoming_pulls(patch_store, data_dir)
    patch_store.commit(pulls_df, {PULLS_TABLE: pulls_df})
    return corrections.build_replacement_report(before_df, pulls_df, affected)


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Refresh ``monthly_summary`` for repulled tournaments and return the changed aggregates.

    Only the first run aggregates all payouts. Later runs clean just the repulled tournaments, so
    the staging tables must not change between runs. Use a new output folder after a reload.
    """
    model = open_model(spark, data_dir)
    staged_df = model.staged("player_results")
    settings = model.settings

    def build_summary(payouts_df: DataFrame) -> DataFrame:
        tournaments_df = model.staged("tournaments")
        return corrections.monthly_summary(
            payouts_df, tournaments_df, settings.tolerance, settings.keep_unnamed
        )

    folder = f"{resolve_output_folder(spark, out_dir, 'corrections')}/monthly_summary"
    _initialize_base_table(spark, folder, partial(build_summary, staged_df))
    before_df = read_summary(spark, folder)
    patch_store = Patches.open(spark, folder)
    affected, pulls_df = _get_incoming_pulls(patch_store, data_dir)
    retracted_df = build_summary(
        affected.inside(patch_store.apply(PULLS_TABLE, staged_df))
    )
    after_df = corrections.restate_summary(
        before_df, retracted_df, build_summary(pulls_df)
    )
    patch_store.commit(
        pulls_df, {PULLS_TABLE: pulls_df}, lambda _: {_SUMMARY: after_df}
    )
    return corrections.diff_summaries(before_df, read_summary(spark, folder))


def correction_impact(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal | None = None
) -> DataFrame:
    """Report how the corrections would change each repulled tournament's reconciliation status."""
    model = open_model(spark, data_dir)
    return corrections.correction_impact(
        model.staged("player_results"),
        read_table(spark, data_dir, "result_updates"),
        model.staged("tournaments"),
        resolve_tolerance(model, tolerance),
        model.settings.keep_unnamed,
    )


def payout_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each payout with its validity interval (SCD Type 2).

    Use ``operators.history.get_payouts_as_of`` for point-in-time queries on this table.
    """
    loaded_df = open_model(spark, data_dir).loaded("player_results")
    history_df = history.payout_history(
        loaded_df, read_table(spark, data_dir, "result_updates")
    )
    return materialize(
        history_df,
        resolve_output_folder(spark, out_dir, "corrections"),
        "payout_history",
    )


def read_corrected_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``merged_payouts`` or ``current_payouts`` as of the last committed batch."""
    return Patches.open(spark, folder).apply(
        PULLS_TABLE, spark.read.parquet(f"{folder}/{_BASE}")
    )


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``monthly_summary`` as of the last committed batch."""
    return Patches.open(spark, folder).newest(
        _SUMMARY, spark.read.parquet(f"{folder}/{_BASE}")
    )


def _initialize_base_table(
    spark: SparkSession, folder: str, first_rows: Callable[[], DataFrame]
) -> None:
    if not is_committed(spark, f"{folder}/{_BASE}"):
        materialize(first_rows(), folder, _BASE)


def _get_incoming_pulls(
    patch_store: Patches, data_dir: str
) -> tuple[corrections.AffectedTournaments, DataFrame]:
    updates_df = read_table(patch_store.spark, data_dir, "result_updates")
    applied_df = patch_store.apply(
        PULLS_TABLE, create_empty_df(patch_store.spark, PULL_ROW_SCHEMA)
    )
    return corrections.resolve_incoming_pulls(updates_df, applied_df)


def _read_deduplicated_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one payout per key in the feed schema; a warehouse may have them materialized."""
    return corrections.to_feed_schema(
        open_model(spark, data_dir, keep_unnamed=False).payouts()
    )
