"""Load CSV files into the three staging tables and export those tables back to CSV."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession

from prizeledger.operators import loading, quality
from prizeledger.operators.loading import FILE_SPECS, FileSpec
from prizeledger.plans.model import read_staged
from prizeledger.schemas import TABLE_SCHEMAS
from prizeledger.sources import csv_files
from prizeledger.sources.folders import resolve_output_folder
from prizeledger.sources.tables import (
    checkpoint_to_storage,
    run_concurrently,
    materialize,
    read_table,
)

log = logging.getLogger(__name__)

CsvSource = Literal["archive", "lines", "records"]


def load_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    source: CsvSource = "archive",
) -> DataFrame:
    """Overwrite the three staging tables from CSV files and return an audit of the line counts.

    ``source`` specifies the input format in ``data_dir``:

    * 'archive': the table ``csv_lines``, which is first written out as files under ``out_dir``;
    * 'records': files that may have multiline quoted fields, as written by ingest and export;
    * 'lines': files that are known to have one record per line.

    Files may be large or malformed. Fields map to columns by position; a leading ``row_seq``
    column, as in an export, defines the load order.
    """
    out_dir = resolve_output_folder(spark, out_dir, "staging")
    lines_df, read_lines = _read_source_lines(spark, data_dir, out_dir, source)

    def load_and_audit(kind: FileSpec) -> DataFrame:
        staged_df, rejected_df, data_line_count = _load_table(
            read_lines(kind), kind, out_dir
        )
        preview_text = "\n".join(map(str, quality.preview(staged_df).collect()))
        log.info("First rows of %s:\n%s", kind.table, preview_text)
        return loading.build_load_audit(
            lines_df, data_line_count, staged_df, rejected_df, kind
        )

    audit_dfs = run_concurrently(
        spark, *[partial(load_and_audit, kind) for kind in FILE_SPECS]
    )
    return materialize(reduce(DataFrame.unionByName, audit_dfs), out_dir, "load_report")


def load_tournaments_csv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the archived tournament lines, deduplicating by ID and keeping the first line."""
    return _load_archived(spark, data_dir, loading.TOURNAMENT_FILE, out_dir)


def load_games_csv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the archived game lines, deduplicating by ID and keeping the first line."""
    return _load_archived(spark, data_dir, loading.GAME_FILE, out_dir)


def load_payouts_csv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the archived payout lines, preserving duplicates and load order."""
    return _load_archived(spark, data_dir, loading.PAYOUT_FILE, out_dir)


def export_csv_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, prefix: str = ""
) -> DataFrame:
    """Export the three staging tables losslessly and return the tournaments as read back."""
    out_dir = resolve_output_folder(spark, out_dir, "export")
    export = partial(export_table, spark, data_dir, out_dir=out_dir, prefix=prefix)
    tournaments_df, *_ = run_concurrently(
        spark, *[partial(export, name=kind.name) for kind in FILE_SPECS]
    )
    return tournaments_df


def export_table(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "player_results",
    out_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Export one staging table as CSV and return it as read back from the files."""
    staged_df = read_staged(spark, data_dir, name)
    path = csv_files.write_csv(
        staged_df, resolve_output_folder(spark, out_dir, "export"), name, prefix
    )
    return csv_files.load_csv(spark, path, TABLE_SCHEMAS[name])


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each staging table."""
    tables = {
        kind.table: read_staged(spark, data_dir, kind.name) for kind in FILE_SPECS
    }
    return quality.row_counts(tables)


def preview(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the first ``n`` staged payouts, for spot-checking a load."""
    return quality.preview(read_staged(spark, data_dir, "player_results"), n)


def _read_source_lines(
    spark: SparkSession, data_dir: str, out_dir: str, source: CsvSource
) -> tuple[DataFrame, Callable[[FileSpec], DataFrame]]:
    """Return the lines of all files and a function that gets the input lines for a file spec."""
    if source != "archive":
        reader = csv_files.read_records if source == "records" else csv_files.read_lines
        lines_df = reader(spark, data_dir)
        return lines_df, lambda kind: lines_df
    archive_df = read_table(spark, data_dir, "csv_lines")
    csv_files.write_bundle(archive_df, out_dir, [kind.ending for kind in FILE_SPECS])
    return archive_df, lambda kind: csv_files.read_bundle(spark, out_dir, kind.ending)


def _load_archived(
    spark: SparkSession, data_dir: str, kind: FileSpec, out_dir: str | None
) -> DataFrame:
    lines_df = read_table(spark, data_dir, "csv_lines")
    staged_df, *_ = _load_table(
        lines_df, kind, resolve_output_folder(spark, out_dir, "staging")
    )
    return staged_df


def _load_table(
    lines_df: DataFrame, kind: FileSpec, out_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    """Write one staging table and its quarantine table; return both and the data line count.

    The first write parses and counts the lines. Payouts, the bulk of a load, are written directly
    and rescanned only if some were malformed. Keyed records are checkpointed after parsing, since
    the rejected duplicates are known only after deduplication. There is no shuffle between the
    observation and its write, so a retried task is not counted twice.
    """
    records_df = loading.parse_records(lines_df, kind)
    observation = Observation()
    loading.require_consistent_load_order(records_df, kind)
    observed_df = records_df.observe(observation, *loading.line_counts())
    if kind.key:
        records_df = observed_df = checkpoint_to_storage(observed_df)
    staged_df = materialize(
        loading.build_staged_rows(observed_df, kind), out_dir, kind.table
    )

    rejected_df = loading.find_rejected_lines(records_df, staged_df, kind)
    if not kind.key and not observation.get["malformed"]:
        rejected_df = rejected_df.limit(0)
    rejected_df = materialize(rejected_df, out_dir, f"quarantine/{kind.table}")
    return staged_df, rejected_df, observation.get["data_lines"]
