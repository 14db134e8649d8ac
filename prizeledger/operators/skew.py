"""Skew-tolerant grouping, joins and deduplication for data with hot keys."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, pmod, xxhash64

from prizeledger.functions.columns import ColumnOrName
from prizeledger.sources.tables import broadcast_if_small, checkpoint_to_storage

Transform = Callable[[DataFrame], DataFrame]

# Row count above which a key is considered hot. The session config overrides the default.
HOT_ROWS_SETTING = "spark.prizeledger.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000

# Up to this many hot keys are inlined in an IN filter, which is pushed down to the scan.
# Larger sets are joined as a table.
_NAMED_KEYS = 1_000
_MAX_BROADCAST_KEYS = 2_000_000

# Number of hash buckets used to count high-cardinality keys, regardless of data size.
_KEY_BUCKETS = 4_096


def transform_per_group(
    df: DataFrame,
    key: str,
    spread: Transform,
    colocated: Transform,
    spread_few: Transform | None = None,
) -> DataFrame:
    """Apply a per-``key`` transformation, minimizing shuffles and avoiding skew.

    The callables are equivalent implementations of the transformation. ``colocated`` receives the
    non-skewed groups. It may repartition by the key so that its windows, aggregations and joins
    need no further shuffle. ``spread`` receives the hot groups and must pre-aggregate on
    finer-grained keys before shuffling. ``spread_few``, if given, replaces it when there are at
    most 1,000 hot keys, so it may broadcast one row per key.

    Hot key detection scans only the key column. There is no limit on the number of hot keys.
    """
    hot_threshold = int(
        df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    hot_key_counts = (
        df.groupBy(key)
        .agg(count("*").alias("size"))
        .filter(col("size") > hot_threshold)
    )
    hot_keys = [row[key] for row in hot_key_counts.orderBy(key).take(_NAMED_KEYS + 1)]
    if not hot_keys:
        return colocated(df)
    if len(hot_keys) > _NAMED_KEYS:
        hot_keys_df = broadcast_if_small(
            checkpoint_to_storage(hot_key_counts.select(key)), _MAX_BROADCAST_KEYS
        )
        non_skewed_result = colocated(join_on(df, hot_keys_df, [key], "left_anti"))
        return non_skewed_result.unionByName(
            spread(join_on(df, hot_keys_df, [key], "left_semi"))
        )

    in_hot_keys = col(key).isin([value for value in hot_keys if value is not None])
    is_hot = (
        in_hot_keys | isnull(key) if None in hot_keys else in_hot_keys & isnotnull(key)
    )
    return colocated(df.filter(~is_hot)).unionByName(
        (spread_few or spread)(df.filter(is_hot))
    )


def hot_key_condition(df: DataFrame, key: str) -> Column:
    """Build a predicate matching hot values of a high-cardinality ``key``, with few false positives.

    Counting per key would shuffle every distinct value, so rows are counted per hash bucket.
    Non-skewed keys are distributed evenly, while a hot key pushes its bucket above the mean.
    """
    hot_threshold = int(
        df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    bucket = pmod(xxhash64(key), lit(_KEY_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    bucket_threshold = sum(bucket_counts.values()) / _KEY_BUCKETS + hot_threshold
    hot_buckets = [
        bucket_id
        for bucket_id, row_count in bucket_counts.items()
        if row_count > bucket_threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else lit(False)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys``, keeping the left side's key columns.

    Also use this to join rows to an aggregate on a potentially skewed key. Adaptive query execution
    splits a skewed partition only if both sides come directly from a shuffle. A plain join would
    reuse the aggregate's partitioning and leave the hot key in one task; null-safe keys force a
    new shuffle.
    """
    aliases = {key: f"right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order``. Spark prunes rows map-side before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def drop_repeats(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys`` when a row may have an unbounded number of duplicates.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that owns its key, so each
    task first removes exact duplicates within its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            deduplicated = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            yield from deduplicated.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
