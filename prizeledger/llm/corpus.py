"""Helpers for document tables with an integer ``doc_id``, a ``text`` and any other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from prizeledger.operators.skew import get_first_row_per_key
from prizeledger.sources.tables import broadcast_if_small, checkpoint_to_storage

# Broadcast id tables of up to this many rows to avoid shuffling the texts they are joined with.
_MAX_BROADCAST_IDS = 1_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and return the checkpointed DataFrame.

    Checkpointing truncates the lineage, so the upstream shuffle files are no longer needed. Spark
    is configured to delete them immediately instead of waiting for garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return checkpoint_to_storage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def lot(key: str, seed: int = 0) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the key and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid conflicts with other columns."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that reference documents by id.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is
    kept. Only those rows are shuffled; detecting them reads just the id column.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize_ids(duplicate_ids)
    duplicate_rows = docs.select("doc_id", "text", struct("*").alias("row")).join(
        duplicate_ids, "doc_id"
    )
    deduplicated_rows = get_first_row_per_key(
        duplicate_rows, ["doc_id"], [desc("text"), to_json("row")]
    )
    return exclude_documents(docs, duplicate_ids).union(
        deduplicated_rows.select("row.*")
    )


def materialize_ids(ids: DataFrame) -> DataFrame:
    """Checkpoint a narrow table of ids and add a broadcast hint if it is small enough."""
    return broadcast_if_small(staged(ids), _MAX_BROADCAST_IDS)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving column order."""
    excluded_ids = materialize_ids(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
