"""Property checks: exact rounding and global positions on random inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.columns import ratio_round
from contrail.operators.ordinal import load_order_buckets, positions

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def exact_round(num: int, den: int, factor: int) -> float:
    value = Fraction(factor * num, den)
    sign = -1 if value < 0 else 1
    q = (Decimal(abs(value.numerator)) / Decimal(value.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return float(sign * q)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**12)), min_size=1, max_size=40))
def test_ratio_round_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(ratio_round(F.col("a"), F.col("b"), 100)).collect()]
    assert got == [exact_round(a, b, 100) for a, b in pairs]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["f0", "f1", "f2"]), st.integers(1, 300), st.integers(1, 5)),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 400))
def test_positions_equal_a_sorted_enumeration(spark, keys, hot):
    keys = keys + [("f9", 1, hot)]
    df = spark.createDataFrame(keys, "source_file string, source_line long, w long")
    got = (positions(df, [F.asc("source_file"), F.asc("source_line")], "w", load_order_buckets(block=8),
                     position="pos").orderBy("pos").collect())
    expected = [(f, line) for f, line, w in sorted(keys) for _ in range(w)]
    assert [r["pos"] for r in got] == list(range(1, len(expected) + 1))
    assert [(r["source_file"], r["source_line"]) for r in got] == expected


@SETTINGS
@given(st.lists(st.integers(1, 300), min_size=1, max_size=12))
def test_expand_counts_gives_each_index_once(spark, counts):
    from contrail.operators.expand import expand_counts
    df = spark.createDataFrame([(f"k{i}", c) for i, c in enumerate(counts)], "k string, n long")
    got = expand_counts(df, "n", "i", chunk=32).groupBy("k").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("i").alias("distinct"), F.min("i").alias("lo"),
        F.max("i").alias("hi")).collect()
    by_key = {r["k"]: (r["rows"], r["distinct"], r["lo"], r["hi"]) for r in got}
    assert by_key == {f"k{i}": (c, c, 0, c - 1) for i, c in enumerate(counts)}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5), st.sampled_from(["x", "y", None])),
                min_size=1, max_size=80), st.integers(1, 4))
def test_top_k_per_group_matches_a_sort(spark, rows, k):
    from contrail.operators.topk import asc_keys, top_k_per_group
    df = spark.createDataFrame(rows, "g string, v long, t string")
    got = (top_k_per_group(df, ["g"], [F.desc("v"), *asc_keys("t")], k)
           .select("g", "position", "v", "t").collect())
    got = sorted((r["g"] or "", r["position"], r["v"], r["t"] or "~") for r in got)
    expected = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2] is None, r[2] or ""))
        expected += [(g or "", pos, r[1], r[2] or "~") for pos, r in enumerate(members[:k], start=1)]
    assert got == sorted(expected)
