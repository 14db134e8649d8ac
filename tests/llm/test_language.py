"""Tests for language identification on synthetic languages, pages and URLs."""

import pytest
from pyspark.sql.functions import avg, col, trim

from prizeledger.llm import language, queries
from prizeledger.llm.corpus import read_corpus
from tests.llm.samples import SYLLABLES, collect_by_doc_id, documents, generate_text

# A word that is equally frequent in every test language.
SHARED_WORD = "hotel"


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        {"text": f"{generate_text(i, 100, lang)} {SHARED_WORD}", "lang": label}
        for lang in SYLLABLES
        for i, label in enumerate([lang, lang.upper(), f" {lang}-CH", None, "?"] * 4)
    ]
    return language.fit_language_model(documents(spark, rows))


def test_identifies_held_out_documents(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    fitted_model = language.fit_language_model(
        docs.filter("doc_id < 500"), sample_per_language=20
    )
    held_out_df = docs.filter("doc_id >= 500")
    predictions_df = language.identify_languages(
        language.extract_document_signals(held_out_df), fitted_model
    )
    is_correct = col("accepted") & (col("language") == col("lang"))
    assert (
        predictions_df.join(held_out_df, "doc_id")
        .agg(avg(is_correct.cast("int")))
        .first()[0]
        > 0.98
    )


def test_each_signal_resolves_ambiguous_text(spark, model):
    german = [(generate_text(i, 30, "de"), None, "a.firm.example") for i in range(30)]
    french = [(generate_text(i, 30, "fr"), "de", None) for i in range(60)]
    english = [(generate_text(i, 30), None, None) for i in range(90)]
    cases = {
        (SHARED_WORD, None, None): "en",
        (SHARED_WORD, "fr-CA", ""): "fr",
        (SHARED_WORD, None, "example.de"): "de",
        (SHARED_WORD, None, "WWW.A.firm.example"): "de",
        (SHARED_WORD, None, "unseen.firm.example"): "de",
        # In this dataset, pages that declare German are actually French.
        (SHARED_WORD, "de", None): "fr",
        (generate_text(1, 30), "fr", "a.firm.example"): "en",
        (None, "fr", "example.fr"): "und",
        ("12 + 34", None, None): "und",
        ("これは知らない言葉で書かれた文章です", "en", None): "und",
    }
    rows = [(i, *row) for i, row in enumerate([*cases, *german, *french, *english])]
    signals_df = spark.createDataFrame(
        rows, "doc_id long, text string, declared string, host string"
    )
    predictions_df = language.identify_languages(signals_df, model, min_confidence=0)
    actual = collect_by_doc_id(
        predictions_df.filter(col("doc_id") < len(cases)), "language", "accepted"
    )
    assert model.languages == ("de", "en", "fr")
    assert actual == dict(enumerate((code, code != "und") for code in cases.values()))


def test_extracts_visible_text_declared_language_and_host(spark):
    pages = [
        (
            1,
            "https://me@Shop.example.de:81/a?b",
            "<html lang='de-AT'><script>a='</p>'</script>Tag",
        ),
        (
            2,
            "example.org",
            '<meta content="fr" http-equiv="Content-Language"><!-- no -->oui&amp;',
        ),
        (3, "not an address", "yes<style>never closed"),
        (4, None, None),
    ]
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert sorted(
        language.extract_page_signals(pages_df)
        .withColumn("text", trim("text"))
        .collect()
    ) == [
        (1, "Tag", "de-AT", "Shop.example.de"),
        (2, "oui", "fr", "example.org"),
        (3, "yes", None, "not"),
        (4, None, None, None),
    ]


def test_filter_keeps_requested_languages(spark, model):
    long_text = "1 " * 600_000 + generate_text(2, 20, "de")
    duplicate_rows = [{"doc_id": 9, "text": generate_text(3, 20, "fr")}] * 2
    docs = documents(
        spark, [generate_text(1, 20), long_text, None, "", *duplicate_rows]
    )
    filtered_df = language.filter_by_language(docs, model, ["de", "fr"])
    assert filtered_df.columns == docs.columns and sorted(
        collect_by_doc_id(filtered_df, "text")
    ) == [1, 9]


def test_filter_keeps_all_rows_when_corpus_is_unlabelled(spark):
    docs = documents(spark, ["some words", None])
    assert (
        language.filter_by_language(docs, language.fit_language_model(docs)).count()
        == 2
    )


def test_query_covers_all_documents_and_pages(spark, sample_dir):
    result_df = queries.corpus_languages(spark, sample_dir)
    stats_df = result_df.selectExpr(
        "count(doc_id)", "count(page_id)", "avg(int(accepted))"
    )
    *row_counts, acceptance_rate = stats_df.first()
    tables = [read_corpus(spark, sample_dir, name) for name in ("documents", "pages")]
    assert row_counts == [df.count() for df in tables]
    assert acceptance_rate > 0.99
