"""Repartitioning helpers that keep partition sizes bounded as the input grows.

Spark sizes file splits and coalesces shuffle partitions by compressed size. Payouts compress by
10x or more, so a partition of the advisory size would take gigabytes to sort or hash. These helpers
size partitions by row count instead. They count eagerly while the plan is built, so pass a
DataFrame that is cheap to count, such as a filtered scan.
"""

import math
import re

from pyspark.sql import DataFrame, SparkSession

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Approximate in-memory size of a payout row in a sort buffer or hash table.
_ESTIMATED_ROW_BYTES = 128


def get_rows_per_partition(spark: SparkSession) -> int:
    """Return how many in-memory rows fit in the advisory partition size (524,288 by default)."""
    advisory_size = spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, "64m").strip().lower()
    amount, unit = re.match(r"(\d+)([kmgtp]?)", advisory_size).groups()
    return max(
        1, int(amount) * 1024 ** "bkmgtp".index(unit or "b") // _ESTIMATED_ROW_BYTES
    )


def shuffled_by(rows: DataFrame, *keys: str, at_most: int | None = None) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from ``get_rows_per_partition``.

    ``at_most`` is a known upper bound on the row count; passing it avoids a ``count()``.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(
        (rows.count() if at_most is None else at_most) / get_rows_per_partition(spark)
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        # Adaptive query execution keeps one partition per core, which is enough.
        return rows.repartition(*keys)
    # Below spark.sql.shuffle.partitions, a later join on the keys would trigger another shuffle.
    return rows.repartition(max(num_partitions, shuffle_partitions), *keys)


def repartition_if_large(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by high-cardinality ``columns`` if the rows do not fit in one partition.

    This bounds each task's memory use in a subsequent map-side partial aggregation.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(rows.count() / get_rows_per_partition(spark))
    if num_partitions <= 1:
        return rows
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *columns
    )
