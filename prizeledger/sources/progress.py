"""Job state tracking: completed stages for resuming a run, and job metrics."""

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from prizeledger.sources.folders import read_control_file, write_control_file

log = logging.getLogger(__name__)

_PROGRESS_FILE = "_progress"
_FINISHED = "finished"


def compute_input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes when a file under the paths is added, removed or rewritten."""
    files_df = spark.read.option("recursiveFileLookup", "true").load(
        list(paths), "binaryFile"
    )
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def run_stages(
    spark: SparkSession,
    folder: str,
    run_key: object,
    stages: Mapping[str, Callable[[], object]],
) -> None:
    """Run the stages in order, skipping those completed by an interrupted run with the same key.

    Each stage must be idempotent: it may only read tables and overwrite its own output.
    ``run_key`` identifies the inputs and parameters. The job restarts from the first stage if the
    key has changed or the previous run finished.
    """
    progress_path = f"{folder}/{_PROGRESS_FILE}"
    serialized_key = json.dumps(run_key, default=str)
    progress_lines = (read_control_file(spark, progress_path) or "").splitlines()
    completed_stages = (
        progress_lines[1:] if progress_lines[:1] == [serialized_key] else []
    )
    for name, stage in stages.items():
        if name in completed_stages:
            log.info("Stage %s is already done", name)
            continue
        write_control_file(
            spark, progress_path, "\n".join([serialized_key, *completed_stages])
        )
        log.info("Running stage %s", name)
        stage()
        completed_stages.append(name)
    write_control_file(spark, progress_path, _FINISHED)


def is_unfinished(spark: SparkSession, folder: str) -> bool:
    """Return whether a run in this folder was interrupted or is still in progress."""
    return read_control_file(spark, f"{folder}/{_PROGRESS_FILE}") not in (
        None,
        _FINISHED,
    )


def can_resume(spark: SparkSession, folder: str, run_key: object) -> bool:
    """Return whether the folder contains an unfinished run with this key."""
    progress_lines = (
        read_control_file(spark, f"{folder}/{_PROGRESS_FILE}") or ""
    ).splitlines()
    return progress_lines[:1] == [json.dumps(run_key, default=str)]


def report_metrics(
    spark: SparkSession, folder: str, name: str, **metrics: object
) -> None:
    """Log the metrics and write them to ``<folder>/_figures/<name>.json``."""
    log.info("%s: %s", name, metrics)
    write_control_file(spark, f"{folder}/_figures/{name}.json", json.dumps(metrics))
