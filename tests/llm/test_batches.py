"""Tests for Arrow batch sizing."""

from pyspark.sql.functions import lpad

from prizeledger.llm.batches import BATCH_BYTES, map_arrow_batches


def test_limits_batch_bytes_for_wide_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield [[len(batch)], [batch.nbytes]]

    df = spark.range(3_000, numPartitions=1).select(
        lpad("id", 8_192, "x").alias("text")
    )
    batch_stats = map_arrow_batches(
        df, measure_batches, "rows long, size long"
    ).collect()
    assert sum(stats.rows for stats in batch_stats) == 3_000
    assert max(stats.size for stats in batch_stats) < 1.1 * BATCH_BYTES
