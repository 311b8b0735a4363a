"""Texts and tables that once made an operator hang, fail or lose answers.  All credentials and persons are made up."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import secret_scan, surrogates, vector_search


def test_a_long_value_after_a_match_is_read_once():
    started = time.monotonic()
    spans = secret_scan.Scanner().spans("secret=token:" + "x" * 1_000_000)
    assert spans == [] and time.monotonic() - started < 30


def test_a_match_may_follow_one_that_was_too_short():
    text = "secret=token:" + "x" * 40 + " token=" + "y" * 20
    assert secret_scan.Scanner().spans(text) == [("assign", 54, 80)]


def test_endless_addresses_and_names_are_replaced(spark):
    texts = ["mail x@" + "a." * 100_000 + "com", "ask Mr Bo" + "-ann" * 100_000, "ask Mr " + "van " * 100_000 + "Berg",
             "ask Mr B" + "o" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in surrogates.replace_personal_data(docs, "a key").collect():
        assert row.text and row.text != texts[row.doc_id]


def test_surrogates_stay_distinct_where_all_short_numbers_are_taken(spark):
    values = [f"phone:{n}" for n in range(20, 100)]
    got = surrogates.assign(spark.createDataFrame([(v,) for v in values], "value string"), "a key").collect()
    drawn = {r.surrogate for r in got}
    assert len(got) == len(drawn) == len(values) and not drawn & set(values)


def nearest(vectors: np.ndarray, query: int, k: int) -> set[int]:
    order = np.argsort(-(vectors @ vectors[query]), kind="stable")
    return set([int(v) for v in order if v != query][:k])


@pytest.mark.parametrize("longer", [1, 10_000])
def test_nearest_vectors_beside_a_very_long_one(spark, longer):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= longer
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:100], "vec_id long, embedding array<double>")  # some rows twice
    got = vector_search.search(table, F.col("vec_id") % 20 == 0, k=10, shards=2).toPandas()
    assert set(got.groupby("query_id").size()) == {10} and got["query_id"].nunique() == 75
    assert not got.duplicated(["query_id", "vec_id"]).any()
    found = sum(len(nearest(vectors, q, 10) & set(rows["vec_id"])) for q, rows in got.groupby("query_id"))
    assert found >= 0.9 * 750
