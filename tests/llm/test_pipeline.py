"""Tests for each corpus pipeline stage and for queries on an empty table."""

from collections import Counter

import pytest

import corpus_pipeline
from prizeledger.llm import queries
from tests.llm.samples import documents, write_documents, generate_text


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        {"text": generate_text(i, 120, lang), "lang": lang, "source": source}
        for i, (lang, source) in enumerate(
            [("en", "a"), ("de", "b"), ("fr", None)] * 10
        )
    ]
    edge_cases = {
        30: None,
        31: "",
        32: "これは知らない言葉で書かれた文章です",
        33: clean_rows[0]["text"].upper(),
        34: clean_rows[1]["text"] + " schung",
        35: generate_text(99, 3_000),
        None: generate_text(98, 50),
    }
    rows = [*clean_rows, {"doc_id": 2, **clean_rows[2]}]
    rows += [
        {"doc_id": doc_id, "text": text, "source": "a"}
        for doc_id, text in edge_cases.items()
    ]
    docs = documents(spark, rows)
    columns, id_counts_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts_by_stage.append(
            Counter(
                row.doc_id for row in docs.collect() if not row.asDict().get("piece")
            )
        )

    language_filtered, exact_deduped, near_deduped, mixed, packed = id_counts_by_stage
    assert language_filtered == Counter([*range(30), 33, 34, 35])
    assert exact_deduped == language_filtered - Counter([0])
    assert near_deduped == exact_deduped - Counter([34])
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 2
    assert packed == mixed


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.document_secrets,
        queries.repeated_passages,
        queries.token_file_index,
        queries.document_token_counts,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    result_df = query(spark, write_documents(tmp_path, []))
    assert "doc_id" in result_df.columns and result_df.collect() == []
