"""Stages of the corpus pipeline on small made-up texts."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("lang", [None, "en"])
def test_only_texts_without_letters_go(spark, lang):
    texts = ["some words", "дом", None, "", "12 -- 3"]
    docs = spark.createDataFrame([(i, text, lang) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1}
