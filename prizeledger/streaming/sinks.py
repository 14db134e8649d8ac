"""Exactly-once Parquet sinks.

Each micro-batch is committed under its batch ID, so a batch replayed after a failure overwrites
its earlier output. Write cost scales with the size of the batch, not the size of the table.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from prizeledger.operators.skew import Transform, get_first_row_per_key
from prizeledger.schemas import COUNT
from prizeledger.session import is_local
from prizeledger.sources.versions import VersionedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class MergeOnReadTable:
    """A table stored as a snapshot plus later batches, combined by ``merge_fn`` at read time.

    ``merge_fn`` must accept its own output as part of its input. The table is compacted into a new
    snapshot once ``compact_after`` batches have accumulated, to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        merge_fn: Transform,
        compact_after: int = 64,
    ) -> None:
        self._batches = VersionedTable(spark, f"{folder}/batches", schema)
        self._snapshots = VersionedTable(spark, f"{folder}/snapshots", schema)
        self._merge = merge_fn
        self._compact_after = compact_after

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, compacting the table if the threshold is reached."""
        self._batches.commit(batch_df, batch_id)
        if len(self._batches_after(self._snapshots.versions())) >= self._compact_after:
            self._snapshots.commit(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        snapshot_versions = self._snapshots.versions()[-1:]
        uncompacted_df = self._batches.read(self._batches_after(snapshot_versions))
        return self._merge(
            self._snapshots.read(snapshot_versions).unionByName(uncompacted_df)
        )

    def _batches_after(self, snapshot_versions: Sequence[int]) -> list[int]:
        last_compacted_id = max(snapshot_versions, default=-1)
        return [
            batch_id
            for batch_id in self._batches.versions()
            if batch_id > last_compacted_id
        ]


def process_available_batches(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None], folder: str
) -> None:
    """Call ``write_batch`` on each micro-batch of new data since the last run, then stop."""
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    with _local_state_partitions(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(changes_df: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation by key, and return the table."""

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast(COUNT))

    def get_latest_records(df: DataFrame) -> DataFrame:
        return get_first_row_per_key(df, keys, [desc("batch_id")])

    table = MergeOnReadTable(
        changes_df.sparkSession,
        folder,
        add_batch_id(changes_df, 0).schema,
        get_latest_records,
    )
    process_available_batches(
        changes_df,
        lambda df, batch_id: table.upsert(add_batch_id(df, batch_id), batch_id),
        folder,
    )
    return table.read().drop("batch_id")


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, use one state partition per core unless shuffle partitions are set explicitly.

    State partitions are never coalesced, so Spark's default would commit 200 stores per batch.
    """
    if not is_local(spark) or spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
