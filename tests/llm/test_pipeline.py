"""The corpus pipeline on small made-up tables."""

import corpus_pipeline


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(0, "some words", None), (1, None, "en"), (2, "12 !", None), (3, "слова", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").orderBy("doc_id").collect()] == [(0, "some words", None), (3, "слова", None)]
