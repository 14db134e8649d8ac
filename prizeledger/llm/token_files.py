"""Read and write token ids as ORC files sorted by document id.

ORC stores each stripe's ids as a single run-length encoded integer stream. Stripes are the unit of
read parallelism. File, stripe and row group min/max statistics on ``doc_id``, plus a Bloom filter
per row group, let readers skip irrelevant data through predicate pushdown.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from prizeledger.llm.batches import Columns, map_text_column
from prizeledger.llm.corpus import staged, select_id_and_text
from prizeledger.llm.tokenizing import PORTION_BYTES, encode, read_tokenizer_json

_TOKEN_SCHEMA = "n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    end_id: int = 0,
    stripe_bytes: int = 32 * 2**20,
    index_stride: int = 1_000,
) -> None:
    """Write ``doc_id``, ``n_tokens`` and ``ids`` to a new directory, appending ``end_id`` per text.

    Output is sorted by ascending ``doc_id``, both across files (by name) and within each file.
    Texts are sorted before tokenization because range partitioning evaluates its input twice.

    Every row is written, including duplicates; rows with a null id come first. Null or empty texts
    produce only ``end_id``, long texts are not truncated, and other columns are ignored. Empty
    input produces a directory that reads back as an empty DataFrame.
    """
    definition = read_tokenizer_json(tokenizer_file)

    def tokenize_batch(texts: pa.Array) -> Columns:
        ids, offsets = encode(definition, texts, end_id)
        id_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.view("<i4")
        )
        return [id_lists.value_lengths(), id_lists]

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_text_column(
        sorted_docs, tokenize_batch, _TOKEN_SCHEMA, PORTION_BYTES
    ).write.options(**orc_options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read tokenized documents, optionally filtering to ``doc_ids`` using the ORC indexes."""
    tokens_df = spark.read.schema(f"doc_id long, {_TOKEN_SCHEMA}").orc(path)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(col("doc_id").isin(list(doc_ids)))
    )


def with_start_offsets(tokens_df: DataFrame) -> DataFrame:
    """Add ``start``, the cumulative sum of ``n_tokens`` over all preceding documents.

    This shuffles the rows, so drop or hash ``ids`` first. Running totals are computed within range
    partitions; only the partition totals, one per shuffle partition, go through a single task.
    """
    partitioned_df = staged(tokens_df).repartitionByRange("doc_id")
    with_partition_id = staged(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    partition_totals = with_partition_id.groupBy("_range").agg(
        F.sum("n_tokens").alias("total")
    )
    partition_offset = F.sum("total").over(Window.orderBy("_range")) - col("total")
    partition_window = Window.partitionBy("_range").orderBy(
        "doc_id", *tokens_df.columns
    )
    running_total = F.sum("n_tokens").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("_before") + running_total - col("n_tokens")
    offsets_df = broadcast(
        partition_totals.select("_range", partition_offset.alias("_before"))
    )
    return with_partition_id.join(offsets_df, "_range").select(
        *tokens_df.columns, start.alias("start")
    )
