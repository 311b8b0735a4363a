"""The weighted mix: exact targets, fair shards, and the same mix from the same rows."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string"


def made_up(rng: np.random.Generator, docs: int) -> list[tuple]:
    rows = [(i, "w " * int(rng.integers(0, 60)), f"s{int(rng.choice(9, p=[.5] + [.0625] * 8))}", "x") for i in range(docs)]
    return rows + [(-1, None, None, "x"), (-2, "a b c\x0b\x0cd", None, "x"), (None, "no id", "s1", "x"),
                   (None, "no id", "s1", "x"), (-3, "", "empty", "x"), (5, "twice here", "s2", "x"), (5, "twice here", "s2", "x")]


def shared_out(sizes: dict, weights=(5, 2, 1)) -> dict:
    """Targets by sharing out again and again what some sources cannot take."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / rest for s in names}
        above = {s for s in names if s not in full and target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


def test_every_source_meets_its_target(spark):
    rows = made_up(np.random.default_rng(2), 1500)
    mixed = source_mix.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(mixed) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert sum(d.words for d in r.draws) <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += sum(d.words for d in r.draws)
    wanted = shared_out(sizes)
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    for source, words in taken.items():
        assert abs(words - wanted[source]) <= 2  # one for each repeated row at the cut


def test_the_order_of_rows_does_not_matter(spark):
    docs = spark.createDataFrame(made_up(np.random.default_rng(4), 400), SCHEMA)
    first, again = (sorted(map(repr, source_mix.mix(d).collect()))
                    for d in (docs, docs.repartition(7).orderBy(F.desc("text"))))
    assert first == again


def test_shards_have_the_make_up_of_the_mix(spark):
    mixed = source_mix.mix(spark.createDataFrame(made_up(np.random.default_rng(6), 4000), SCHEMA), levels=2).cache()
    words = mixed.select("source", F.inline("draws")).groupBy("shard").pivot("source").sum("words").toPandas()
    words = words.drop(columns=["shard", "null"]).fillna(0)
    shares = words.div(words.sum(axis=1), axis=0)
    assert len(words) == 4 and (shares.max() - shares.min()).max() < 0.1
    rows = source_mix.shards(mixed).collect()
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in rows) == words.to_numpy().sum() + sum(
        d.words for r in mixed.where("source is null").collect() for d in r.draws)


def test_quotas_are_split_without_loss(spark):
    quotas = spark.createDataFrame([("a", 100), ("b", 7), (None, 0)], "source string, quota long")
    split = source_mix.shard_quotas(quotas, 3, 9).toPandas()
    by_source = split.groupby("source", dropna=False)["quota"].sum().to_dict()
    assert by_source["a"] == 100 and by_source["b"] == 7 and len(split) == 24
    assert set(split.groupby("shard")["quota"].sum()) <= {13, 14}


def test_no_documents_give_an_empty_mix(spark):
    assert source_mix.mix(spark.createDataFrame([], SCHEMA)).count() == 0
