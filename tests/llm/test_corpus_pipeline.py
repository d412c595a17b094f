"""Each stage of the corpus pipeline on made-up rows, odd ones included."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import needs_tokenizers, words

SCHEMA = "doc_id long, text string, lang string, n_chars long, n_words string, spans string, items string"


@pytest.fixture()
def corpus(spark, scratch):
    """A folder of tables: every second labelled text is bad, made of symbols."""
    labels = [(i, i % 2, 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", words(900, 30)), ("b2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", len(t or ""), "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)


def by_id(frame):
    assert frame.columns[:7] == ["doc_id", "text", "lang", "n_chars", "n_words", "spans", "items"]
    rows = frame.collect()
    assert all((r["n_words"], r["spans"], r["items"]) == ("a", "b", "c") for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_bad_quality_goes(spark, corpus):
    texts = [words(i, 60) if i % 2 else words(i, 60).replace(" ", " #%% ") for i in range(300)] + [None, ""]
    kept = by_id(corpus_pipeline.good_quality(spark, docs(spark, texts), corpus))
    assert {i for i in kept if i < 300} == set(range(1, 300, 2)) and (300 in kept) == (301 in kept)


def test_one_near_duplicate_stays(spark, corpus):
    texts = [words(1, 100), words(1, 100) + " more", words(2, 100), words(2, 100), None, "", None, words(3, 9)]
    assert set(by_id(corpus_pipeline.without_near_duplicates(spark, docs(spark, texts), corpus))) == {0, 2, 4, 7}


def test_repeated_passages_go(spark, corpus):
    passage = words(5, 50)
    texts = [f"{words(6, 20)} {passage}", f"{passage} {words(7, 20)}", passage, None, "", words(8, 60)]
    expected = {0: words(6, 20), 1: words(7, 20), 3: None, 4: "", 5: words(8, 60)}
    found = by_id(corpus_pipeline.without_repeats(spark, docs(spark, texts), corpus))
    assert {i: t and t.strip() for i, t in found.items()} == expected


def test_benchmark_passages_go_where_they_matter(spark, corpus):
    item = words(900, 30)
    texts = [f"{words(1, 20)} {item} {words(2, 5)}", f"{words(3, 900)} {item}", None, ""]
    found = by_id(corpus_pipeline.without_benchmark(spark, docs(spark, texts), corpus))
    assert found == {0: f"{words(1, 20)} {words(2, 5)}", 1: texts[1], 2: None, 3: ""}


@needs_tokenizers
def test_texts_are_encoded(spark, corpus):
    rows = corpus_pipeline.encoded(spark, docs(spark, ["hello there", None, ""]), corpus).orderBy("doc_id").collect()
    assert rows[0]["decoded"].replace("</w>", " ").split() == ["hello", "there"] and [r["ids"] for r in rows[1:]] == [[], []]


@needs_tokenizers
def test_empty_corpora_pass_all_stages(spark, corpus):
    docs(spark, ["x"]).limit(0).write.parquet(f"{corpus}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus).count() == 0
