"""Tests for fuse filters, snapshots and exact deduplication."""

import duckdb
import numpy as np
import pytest

from prizeledger.llm import exact_dedup, queries, queries_sql
from prizeledger.llm.fuse_filter import FuseFilter
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    write_documents,
    generate_text,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1_000, 11_500, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    random_keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000)
    keys, absent_keys = np.split(random_keys, [size])
    fuse_filter = FuseFilter.of(np.append(keys, keys[:5]))
    assert fuse_filter.may_hold(keys).all()
    assert fuse_filter.may_hold(absent_keys).mean() < 0.006
    assert size < 100_000 or 8 * len(fuse_filter.table) / size < 9.6


def assert_matches_duckdb(spark, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.EXACT_DUPLICATES_SQL)
        result_df = queries.exact_copies(spark, data_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_duckdb(spark, sample_dir)


def test_edge_case_texts_match_sql(spark, tmp_path):
    long_text = generate_text(1, 100_000)
    older_texts = [
        None,
        "Abc",
        "abc",
        "É",
        "İK",
        long_text,
        long_text + "x",
        "a b",
        "old",
        "OLD",
        *["hot"] * 300,
    ]
    newer_texts = [
        *["HOT"] * 300,
        "",
        "ABC",
        "é",
        "İk",
        long_text.upper(),
        "a  b",
        "new",
        "New",
        "K",
        "k",
    ]
    assert_matches_duckdb(spark, write_documents(tmp_path, older_texts + newer_texts))


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    docs_df = documents(spark, ["aa", "ab", "b", "AB", "ac", "ba", "c", "C"])
    result_df = exact_dedup.find_exact_duplicates(
        docs_df, digest=lambda text: text.substr(1, 1).cast("binary")
    )
    assert collect_by_doc_id(result_df, "keep_id") == {
        0: 0,
        1: 3,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 7,
        7: 7,
    }


def test_incremental_dedup_updates_only_affected_documents(spark, tmp_path):
    def make_snapshot(name: str, texts: dict[int, str]) -> exact_dedup.Snapshot:
        rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
        return exact_dedup.build_snapshot(
            documents(spark, rows), f"{tmp_path}/{name}", shard_keys=100
        )

    first_snapshot = make_snapshot("first", {i: f"text {i}" for i in range(1_000)})
    second_snapshot = make_snapshot("second", {5_000: "TEXT 7", 5_001: "other"})
    batch = make_snapshot(
        "batch", {2_000: "Text 7"} | {i: f"new {i}" for i in range(2_001, 3_000)}
    )
    assert (
        1
        <= exact_dedup.prefilter_digests(batch.table("buckets"), first_snapshot).count()
        < 20
    )
    actual = collect_by_doc_id(
        exact_dedup.deduplicate_batch(batch, [first_snapshot, second_snapshot]),
        "keep_id",
        "group_size",
    )
    expected_singletons = {i: (i, 1) for i in range(2_001, 3_000)}
    assert actual == dict.fromkeys([7, 2_000, 5_000], (5_000, 3)) | expected_singletons


def test_rows_with_same_doc_id_count_as_one_document(spark):
    rows = [(1, "a"), (1, "z"), (1, "z"), (None, "z"), (2, "Z"), (3, "a")]
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    actual = collect_by_doc_id(
        exact_dedup.find_exact_duplicates(docs_df), "group_size", "kept"
    )
    assert actual == {1: (2, False), 2: (2, True), 3: (1, True)}
