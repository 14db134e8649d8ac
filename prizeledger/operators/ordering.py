"""Distributed ranking and running sums for data too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from prizeledger.functions.columns import ColumnOrName
from prizeledger.sources.tables import checkpoint_to_storage


def rank_top_n(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with ``place`` prepended. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("place"), "*")


def rank_all_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Prepend a 1-based global row number, ``place``, using a distributed sort.

    Each range partition numbers its own rows; only the partition sizes go through a single task.
    The sorted data is checkpointed because Spark would sample different range boundaries if it
    were recomputed.
    """
    sorted_rows = checkpoint_to_storage(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_sizes = sorted_rows.groupBy("_range").agg(
        count("*").alias("size"), F.max("_id").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("last")
    partition_offsets = partition_sizes.select("_range", offset.alias("_shift"))
    row_number = col("_id") + col("_shift")
    # The offsets are safe to broadcast: one row per shuffle partition, regardless of data size.
    return sorted_rows.join(broadcast(partition_offsets), "_range").select(
        row_number.alias("place"), *df.columns
    )


def with_running_sums(
    df: DataFrame,
    group: str,
    order: ColumnOrName,
    band: Column,
    sums: Mapping[str, Column],
    is_large: Column | None = None,
) -> DataFrame:
    """Add running sums within each non-null ``group``, regardless of group size.

    ``band`` splits a group into ranges that fit in one task and must be non-decreasing along
    ``order``. Sums are computed within each band, then offset by the totals of the preceding
    bands. ``is_large`` is a group-level condition that restricts splitting to the groups that
    need it. Other groups are summed in a single window, and their totals need no extra shuffle.
    """
    is_large = lit(True) if is_large is None else is_large
    band_keys = [group, "_band"]
    band_window = Window.partitionBy(*band_keys).orderBy(order)
    running_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    banded = df.withColumn("_band", when(is_large, band)).withColumns(
        {name: F.sum(value).over(running_window) for name, value in sums.items()}
        | {"_closes_band": lead(group).over(band_window).isNull()}
    )
    preceding_window = (
        Window.partitionBy(group)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in sums]
    )
    band_offsets = (
        banded.filter(is_large & col("_closes_band"))
        .select(
            *band_keys,
            preceding_totals.alias("_carry"),
            count("*").over(preceding_window).alias("_earlier"),
        )
        .filter(col("_earlier") > 0)
    )
    running_sums = [
        (col(name) + coalesce(f"_carry.{name}", lit(0))).alias(name) for name in sums
    ]
    return banded.join(band_offsets, band_keys, "left").select(
        *df.columns, *running_sums
    )
