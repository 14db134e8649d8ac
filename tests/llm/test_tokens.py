"""Tests for token counts, token files and sequence packing against the tokenizers library."""

import json
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from prizeledger.llm import packing, queries, token_counts, token_files, tokenizing
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    write_documents,
    generate_text,
    read_texts,
)

WORD_TOKENIZER_PATH = tokenizing.resolve_tokenizer_path(queries.WORD_TOKENIZER)
BYTE_TOKENIZER_PATH = tokenizing.resolve_tokenizer_path(queries.BYTE_TOKENIZER)

FRAGMENTS = [
    *(
        "a",
        "the",
        "Z",
        "aaaaa",
        "é",
        "É",
        "ß",
        "é",
        "́",
        "Σ",
        "İ",
        "中",
        "😀",
        "1",
        "23",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "\0",
    ),
    *(
        ".",
        ",",
        "!",
        "'",
        "'s",
        "'LL",
        "<",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(3_000)
    ]
    return [
        None,
        "",
        " ",
        "a" * 30_001,
        "-" * 999,
        generate_text(1, 20_000),
        *random_texts,
    ]


def encode_with_reference_tokenizer(tokenizer_path: str, texts) -> list[list[int]]:
    texts = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("file", [WORD_TOKENIZER_PATH, BYTE_TOKENIZER_PATH])
def test_vectorized_bpe_counts_match_reference(spark, file):
    texts = generate_edge_case_texts()
    counts_df = token_counts.count_tokens(documents(spark, texts), file)
    byte_counts = [len((text or "").encode()) for text in texts]
    expected = zip(byte_counts, map(len, encode_with_reference_tokenizer(file, texts)))
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == dict(
        enumerate(expected)
    )


def test_sample_token_counts_match_reference(spark, sample_dir):
    texts = read_texts(sample_dir)
    expected_counts = map(
        len, encode_with_reference_tokenizer(WORD_TOKENIZER_PATH, texts.values())
    )
    actual = collect_by_doc_id(
        queries.document_token_counts(spark, sample_dir), "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (count, count > 2048) for doc_id, count in zip(texts, expected_counts)
    }


def test_rejects_out_of_order_bpe_merges():
    config = json.loads(tokenizing.read_tokenizer_json(BYTE_TOKENIZER_PATH))
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="ranks before"):
        token_counts.VectorizedBpeMerger(config)


def test_encodes_whole_texts_for_unrecognized_pre_tokenizer(tmp_path):
    config = json.loads(tokenizing.read_tokenizer_json(BYTE_TOKENIZER_PATH))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    texts = ["one, two.\nThree", "", "four"]
    ids, offsets = tokenizing.encode(json.dumps(config), pa.array(texts), end_id=7)
    expected = [
        [*token_ids, 7]
        for token_ids in encode_with_reference_tokenizer(
            f"{tmp_path}/other.json", texts
        )
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_evicts_least_recently_used(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 3)
    cache_misses, long_word = [], "x" * 41

    def compute_lengths(words: list[str]) -> list[int]:
        cache_misses.extend(words)
        return [len(word) for word in words]

    cache = tokenizing.WordCache(
        tokenizing.read_tokenizer_json(WORD_TOKENIZER_PATH), compute_lengths, pa.int64()
    )
    for words in (
        ["a", "bb", long_word],
        ["ccc", "a"],
        [],
        ["dddd", "a", "dddd"],
        ["bb", long_word, "ccc"],
    ):
        actual, _ = cache.look_up(pa.array(words, pa.string()))
        assert actual.to_pylist() == [len(word) for word in words]
    assert cache_misses == ["a", "bb", long_word, "ccc", "dddd", "bb", long_word]


def test_token_files_round_trip_in_document_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = generate_edge_case_texts()
    path = f"{tmp_path}/ids"
    token_files.write_token_files(documents(spark, texts), BYTE_TOKENIZER_PATH, path)
    files = sorted(Path(path).glob("part-*.orc"))
    table = pa.concat_tables(map(orc.read_table, files))
    assert len(files) > 1
    assert table["doc_id"].to_pylist() == list(range(len(texts)))
    assert table["ids"].to_pylist() == [
        [*ids, 0] for ids in encode_with_reference_tokenizer(BYTE_TOKENIZER_PATH, texts)
    ]

    offsets_df = token_files.with_start_offsets(
        token_files.read_token_files(spark, path).drop("ids")
    )
    expected = accumulate(table["n_tokens"].to_pylist()[:-1], initial=0)
    assert collect_by_doc_id(offsets_df, "start") == dict(enumerate(expected))
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(
            documents(spark, texts), BYTE_TOKENIZER_PATH, path
        )


def test_stripes_indexes_and_bloom_filters_prune_reads(spark, tmp_path):
    rows = [{"doc_id": 2 * i, "text": generate_text(i, 20)} for i in range(6_000)]
    path = f"{tmp_path}/ids"
    docs = documents(spark, rows)
    token_files.write_token_files(
        docs, BYTE_TOKENIZER_PATH, path, stripe_bytes=2**15, index_stride=1_000
    )
    files = list(Path(path).glob("part-*.orc"))
    assert sum(orc.ORCFile(file).nstripes for file in files) > len(files)

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        filtered_df = token_files.read_token_files(spark, path, [doc_id])
        num_matched = len(filtered_df.collect())
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan.metrics().apply("numOutputRows").value()

    num_matched, num_scanned = count_matched_and_scanned_rows(7_000)
    assert num_matched == 1 and num_scanned <= 1_000
    # An odd ID falls within the min/max statistics, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(7_001) == (0, 0)


def test_token_file_index_lists_all_written_rows(spark, tmp_path):
    rows = [{"doc_id": 9, "text": "b c"}] * 2 + [
        {"doc_id": -4, "text": "a"},
        {"doc_id": None},
    ]
    index_df = queries.token_file_index(spark, write_documents(tmp_path, rows))
    a_ids, b_c_ids = (
        [*ids, 0]
        for ids in encode_with_reference_tokenizer(BYTE_TOKENIZER_PATH, ["a", "b c"])
    )
    assert [tuple(row) for row in index_df.orderBy("start").collect()] == [
        (None, 0, 1, checksum([0])),
        (-4, 1, 2, checksum(a_ids)),
        (9, 3, 3, checksum(b_c_ids)),
        (9, 6, 3, checksum(b_c_ids)),
    ]


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_match_reference_best_fit(limit):
    rng = random.Random(limit)
    bins, free_spaces, fill_levels = packing.OpenBins(100, limit), [], defaultdict(int)
    for length in (rng.randint(1, 100) for _ in range(2_000)):
        space = min((space for space in free_spaces if space >= length), default=100)
        if space < 100:
            free_spaces.remove(space)
        if space > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == limit :],
                space - length,
            ]
        bin_id, offset = bins.place(length)
        assert offset == 100 - space == fill_levels[bin_id]
        fill_levels[bin_id] += length


def test_documents_round_trip_through_packed_sequences(spark):
    texts = generate_edge_case_texts()[:600]
    pieces_df = packing.tokenize_and_chunk(
        documents(spark, texts), WORD_TOKENIZER_PATH, capacity=64
    )
    options = {"expected": 1_500, "capacity": 64, "open_bins": 8, "stream_pieces": 400}
    packed_df = packing.pack_pieces(pieces_df, **options)
    sequence_rows = packing.assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert max(map(len, sequences.values())) == 64

    placements = sorted(packed_df.collect())
    restored = defaultdict(list)
    for piece in placements:
        assert piece.start == len(restored[piece.doc_id]) == 64 * piece.piece
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert list(restored.values()) == [
        [*ids, 0] for ids in encode_with_reference_tokenizer(WORD_TOKENIZER_PATH, texts)
    ]
    assert (
        sorted(packing.pack_pieces(pieces_df.repartition(5), **options).collect())
        == placements
    )


def test_streams_share_shuffle_partitions_without_changing_placements(spark, configure):
    pieces_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 900 + 1 AS length"
    )
    placements = []
    for shuffle_partitions, expected_tasks in ((3, 3), (100, 30)):
        configure({"spark.sql.shuffle.partitions": shuffle_partitions})
        packed_df = packing.pack_pieces(pieces_df, expected=3_000, stream_pieces=100)
        assert (
            packed_df.selectExpr("spark_partition_id()").distinct().count()
            == expected_tasks
        )
        placements.append(collect_by_doc_id(packed_df, "sequence_id", "offset"))
    assert placements[0] == placements[1]


def test_sample_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    texts = read_texts(sample_dir)
    ids_by_doc = {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(
            texts, encode_with_reference_tokenizer(WORD_TOKENIZER_PATH, texts.values())
        )
    }
    fill_levels = defaultdict(int)
    for piece in queries.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == checksum(
            ids_by_doc[piece.doc_id][piece.start :][:2048]
        )
        assert piece.offset == fill_levels[piece.sequence_id]
        fill_levels[piece.sequence_id] += piece.length
    assert (
        sum(fill_levels.values()) == sum(map(len, ids_by_doc.values()))
        and max(fill_levels.values()) == 2048
    )
    assert len(fill_levels) < sum(fill_levels.values()) / 2048 + 2


def test_counts_and_packs_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, [{"doc_id": 1, "text": "a b"}] * 2 + [{"doc_id": None, "text": "a"}]
    )
    counts_df = token_counts.count_tokens(docs, WORD_TOKENIZER_PATH)
    assert sorted(row.n_tokens for row in counts_df.collect()) == [1, 2, 2]
    packed_df = packing.pack_pieces(
        packing.tokenize_and_chunk(docs, WORD_TOKENIZER_PATH), expected=3
    )
    placements = packed_df.orderBy("offset").select("doc_id", "offset").collect()
    assert placements == [(1, 0), (1, 3), (None, 6)]
