"""Fingerprints, URL rules, vector search and the classifiers on tables without rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.llm import fingerprints, line_quality, queries, toxicity, url_filter, vector_search


def test_no_texts_have_no_fingerprints(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert docs.select(fingerprints.fingerprint(F.col("text")).alias("f")).collect() == []


def test_no_pages_have_no_verdicts(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string")
    assert url_filter.judge(pages, url_filter.rule_table(spark, queries.URL_RULES)).collect() == []


def test_no_vectors_have_no_neighbours(spark):
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert vector_search.search(vectors, F.col("vec_id") % 20 == 0).collect() == []


def test_classifiers_without_labels_still_score(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    for model in (toxicity, line_quality):
        scores = docs.select(model.score("text", model.fit(docs, labels)).alias("score")).collect()
        assert len(scores) == 2 and all(0 <= r.score <= 1 for r in scores)
