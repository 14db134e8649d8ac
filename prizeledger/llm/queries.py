"""Queries that apply each corpus operator to a full input table and return a compact result."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    lower,
    sha2,
    size,
    transform,
)

from prizeledger.llm import (
    exact_dedup,
    language,
    mixing,
    neighbours,
    packing,
    secret_scan,
    token_counts,
    token_files,
)
from prizeledger.llm.arrays import lengths_to_offsets
from prizeledger.llm.batches import Batches, Columns, map_arrow_batches
from prizeledger.llm.corpus import read_corpus
from prizeledger.llm.jaccard_join import jaccard_join
from prizeledger.llm.repeats import remove_repeated_substrings
from prizeledger.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from prizeledger.sources.folders import resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with match counts and a digest."""
    docs = read_corpus(spark, data_dir)
    scanned = secret_scan.scan_corpus(docs)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def serialize_spans(*kinds: str) -> Column:
        def format_span(span: Column) -> Column:
            return format_string("%s:%d:%d", span["kind"], span["start"], span["end"])

        return array_join(transform(filter_spans(*kinds), format_span), ",")

    return scanned.select(
        "doc_id",
        *map(count_spans, secret_scan.SECRET_PATTERNS),
        sha2(serialize_spans(*secret_scan.SECRET_PATTERNS), 256).alias("base_sha256"),
        serialize_spans(*secret_scan.SECRET_KINDS).alias("spans"),
        count_spans(secret_scan.NOVEL_KIND),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings; return per-document counts and a digest of the rest."""
    return remove_repeated_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicates, ignoring ASCII case."""
    dedup_results = exact_dedup.find_exact_duplicates(read_corpus(spark, data_dir))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, keyed by ``doc_id`` or ``page_id``.

    The text model is fitted on a sample of the document labels, which are not otherwise used as a
    signal.
    """
    docs = read_corpus(spark, data_dir)
    pages = read_corpus(spark, data_dir, "pages")
    signals = language.extract_document_signals(docs).unionByName(
        language.extract_page_signals(pages), allowMissingColumns=True
    )
    return language.identify_languages(
        signals, language.fit_language_model(docs), ["doc_id", "page_id"]
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return jaccard_join(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of 150% of the corpus."""
    mix = build_mixing_plan(read_corpus(spark, data_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def build_mixing_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix by word count, cycling through source weights 3, 1 and 2."""
    sizes = mixing.compute_word_counts(docs)
    return mixing.mix_sources(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by ``every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % every == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences, with a checksum instead of its ids."""
    docs = read_corpus(spark, data_dir)
    return packing.pack_pieces(
        tokenize_with_checksums(docs, tokenizer_dir).drop("ids"), docs.count()
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of word tokens, each with its ``ids`` and their checksum."""
    pieces = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ORC files, then read them back to build a per-document index."""
    path = f"{resolve_output_folder(spark, out_dir, 'tokens')}/token_ids"
    tokenizer_file = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(read_corpus(spark, data_dir), tokenizer_file, path)
    tokens = token_files.read_token_files(spark, path)
    checksums = map_arrow_batches(
        tokens, _compute_checksums, "doc_id long, n_tokens long, ids_crc32 long"
    )
    return token_files.with_start_offsets(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    tokenizer_file = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(read_corpus(spark, data_dir), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > packing.SEQUENCE_LENGTH)


def _compute_checksums(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().view(ID_TYPE)
        lengths = batch["ids"].value_lengths().to_numpy()
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(lengths_to_offsets(lengths))
        ]
        yield [batch["doc_id"], lengths, checksums]
