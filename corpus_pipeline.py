"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema, regardless of column names. Empty input produces empty
output. Rows with a null or duplicate ``doc_id`` are handled by ``corpus.deduplicate_by_doc_id``
until the mixing stage, which intentionally repeats documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prizeledger.llm import language, mixing, packing, queries
from prizeledger.llm.corpus import (
    deduplicate_by_doc_id,
    read_corpus,
    staged,
    exclude_documents,
)
from prizeledger.llm.exact_dedup import find_exact_duplicates
from prizeledger.llm.jaccard_join import jaccard_classes


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages, including null and empty texts."""
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case and keeping the document with the largest id."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, jaccard_classes(docs).filter(col("doc_id") != col("class_id"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by the mixing plan, returning each document zero, one or two times."""
    return mixing.apply_mix(docs, queries.build_mixing_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including repeats, into sequences of up to 2,048 tokens.

    Returns one row per piece; use ``packing.assemble_sequences`` to get one row per sequence.
    """
    return packing.pack_pieces(queries.tokenize_with_checksums(docs), docs.count())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, each result stored as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
