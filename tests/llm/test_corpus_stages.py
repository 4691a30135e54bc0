"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import pytest

from corpus_pipeline import drop_toxic, keep_languages, pack

DOCUMENTS = "doc_id long, text string, lang string"


@pytest.mark.parametrize("labels", [[], [(1, 1, None), (2, 0, None)], [(77, 1, 1), (78, 0, 0)]])
def test_without_toxic_labels_all_documents_stay(spark, out_dir, labels):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    docs = spark.createDataFrame([(1, "some words", "x"), (2, "other words", "x"), (3, None, None)], DOCUMENTS)
    assert sorted(r.doc_id for r in drop_toxic(spark, docs, out_dir).collect()) == [1, 2, 3]


def test_texts_with_letters_stay_without_a_stated_language(spark, out_dir):
    texts = [(1, "some words", None), (2, "\u8a9e", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(texts, DOCUMENTS)
    assert sorted(tuple(r) for r in keep_languages(spark, docs, out_dir).collect()) == texts[:2]
    stated = docs.union(spark.createDataFrame([(6, "some more words", "x"), (7, "34", "x")], DOCUMENTS))
    assert {r.doc_id: r.lang for r in keep_languages(spark, stated, out_dir).collect()} == {1: "x", 2: "x", 6: "x"}


def test_the_language_of_a_text_decides_its_sequence(spark, out_dir):
    # made-up texts; document 90 states the wrong language and 91 states none
    texts = {"en": "the house and the garden with the others", "de": "das Haus und der Garten mit den anderen"}
    rows = [(2 * i + k, texts[lang], lang) for i in range(20) for k, lang in enumerate(texts)]
    rows += [(90, texts["de"] * 3, "en"), (91, texts["en"] * 3, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).coalesce(1)
    pieces = pack(spark, keep_languages(spark, docs, out_dir), out_dir).collect()
    wanted = {doc_id: lang for doc_id, _, lang in rows} | {90: "de", 91: "en"}
    assert {p.doc_id: p.lang for p in pieces} == wanted
    languages = {(p.sequence_id, p.lang) for p in pieces}
    assert len(languages) == len({sequence for sequence, _ in languages}) == 2
