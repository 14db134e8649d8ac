"""Streaming file sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from prizeledger.schemas import TABLE_SCHEMAS
from prizeledger.sources.folders import (
    reserve_output_path,
    is_committed,
    is_file,
    mark_committed,
)

# Upper limit on files per micro-batch, regardless of backlog size.
_MAX_FILES_PER_BATCH = 1_000

# Below this row count, a separate task is not worth the overhead.
_MIN_ROWS_PER_TASK = 20_000


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, out_dir: str, num_batches: int
) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``, reading existing data in about ``num_batches`` batches.

    A folder is streamed in place, so new files are picked up by the next run. A single file cannot
    be a streaming source, so it is split once into a landing folder under ``out_dir``.
    """
    path = f"{data_dir}/{name}.parquet"
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    if is_file(spark, path):
        source_df = reader.parquet(path)
        path = f"{out_dir}/landing/{name}"
        if not is_committed(spark, path):
            _split_into_files(
                source_df,
                reserve_output_path(spark, f"{out_dir}/landing", name),
                num_batches,
            )
    target_file_count = math.ceil(len(reader.parquet(path).inputFiles()) / num_batches)
    files_per_batch = min(max(target_file_count, 1), _MAX_FILES_PER_BATCH)
    stream_reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return stream_reader.parquet(path)


def _split_into_files(df: DataFrame, folder: str, num_batches: int) -> None:
    """Write the DataFrame as files small enough for each micro-batch to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_batch = df.count() / num_batches
    rows_per_task = max(rows_per_batch / num_cores, _MIN_ROWS_PER_TASK)
    rows_per_file = math.ceil(min(rows_per_batch, rows_per_task))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        folder, mode="overwrite"
    )
    mark_committed(df.sparkSession, folder)
