"""Helpers for reading and writing Parquet tables and registering SQL views."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    trunc,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from prizeledger.functions.periods import month_start
from prizeledger.schemas import END_MONTH, TABLE_SCHEMAS
from prizeledger.sizing import get_rows_per_partition
from prizeledger.sources.folders import (
    reserve_output_path,
    mark_committed,
    create_temp_folder,
)

Result = TypeVar("Result")

_DAY_LAYOUT = pa.schema({"_day": pa.int32(), "_start": pa.int64(), "_size": pa.int64()})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the table ``<folder>/<name>``, overwriting any previous output, and read it back."""
    return _write(rows, reserve_output_path(rows.sparkSession, folder, name))


def materialize_by_month(
    payouts: DataFrame,
    folder: str,
    name: str,
    source: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Materialize payouts partitioned by ``end_month``; null dates get their own partition.

    A small month is written as one file, and a large one is split across as many tasks as needed.
    Files are sorted by date so their statistics allow further data skipping on date filters.
    Rows are first counted per day; if ``payouts`` is expensive to compute, pass its upstream
    ``source`` to count instead. If that is pre-aggregated, ``weight`` names its row count column.
    """
    path = reserve_output_path(payouts.sparkSession, folder, name)
    partitioned_df = _repartition_by_date_range(
        payouts, payouts if source is None else source, weight
    )
    partitioned_df = partitioned_df.withColumn(END_MONTH, month_start())
    return _write(
        partitioned_df.sortWithinPartitions(END_MONTH, "end_date"), path, END_MONTH
    )


def materialize_all(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(materialize, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_actions)))


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint folder and read it back.

    This truncates the lineage and survives executor loss. Unlike ``DataFrame.checkpoint``,
    it gives Spark accurate size statistics for choosing the next join strategy.
    """
    return _write(rows, create_temp_folder(rows.sparkSession, "checkpoint"))


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Count the rows and add a broadcast hint if there are at most ``max_rows``."""
    return rows.hint("broadcast") if rows.count() <= max_rows else rows


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temp view, replacing any existing view with that name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs use cores left idle by large ones."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _repartition_by_date_range(
    payouts: DataFrame, source: DataFrame, weight: str | None
) -> DataFrame:
    """Range-partition payouts by date, with at most about ``get_rows_per_partition`` rows each.

    Each day gets a contiguous range of row offsets, and each month starts a new partition.
    Rows are hashed to an offset within their day's range, so one day can span many partitions.
    """
    spark = payouts.sparkSession
    day_col = unix_date("end_date")
    count_expr = F.sum(weight) if weight else count("*")
    daily_counts = (
        source.groupBy(unix_date(trunc("end_date", "month")), day_col)
        .agg(count_expr)
        .collect()
    )
    rows_per_partition = get_rows_per_partition(spark)
    day_ranges = []
    end_offset = 0
    prev_month = None
    for month, day, row_count in sorted(
        daily_counts, key=lambda row: (row[1] is not None, row[1])
    ):
        start_offset = (
            end_offset
            if month == prev_month
            else math.ceil(end_offset / rows_per_partition) * rows_per_partition
        )
        day_ranges.append({"_day": day, "_start": start_offset, "_size": row_count})
        end_offset = start_offset + row_count
        prev_month = month

    day_ranges_df = broadcast(
        spark.createDataFrame(pa.Table.from_pylist(day_ranges, _DAY_LAYOUT))
    )
    row_offset = col("_start") + pmod(xxhash64(*payouts.columns), "_size")
    partition_id = coalesce(floor(row_offset / rows_per_partition), lit(0)).cast("int")
    return (
        payouts.join(day_ranges_df, day_col.eqNullSafe(col("_day")), "left")
        .select(*payouts.columns, partition_id.alias("_task"))
        .repartitionById(max(1, math.ceil(end_offset / rows_per_partition)), "_task")
        .drop("_task")
    )


def _write(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    mark_committed(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
