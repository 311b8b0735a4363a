"""Load-order positions, count expansion and hot groups."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from contrail.operators.expand import expand_counts
from contrail.operators.ordinal import load_order_buckets, positions
from contrail.plans.relational import surrogate_flight_id


def test_expand_counts_splits_a_hot_group_in_chunks(spark):
    df = spark.createDataFrame([("hot", 10_000), ("a", 1), ("b", 3)], "k string, n long")
    out = expand_counts(df, "n", "i", chunk=64).groupBy("k").agg(
        F.count(F.lit(1)).alias("rows"), F.min("i").alias("lo"), F.max("i").alias("hi"),
        F.countDistinct("i").alias("distinct"))
    got = {r["k"]: (r["rows"], r["lo"], r["hi"], r["distinct"]) for r in out.collect()}
    assert got == {"hot": (10_000, 0, 9_999, 10_000), "a": (1, 0, 0, 1), "b": (3, 0, 2, 3)}


def test_positions_match_a_global_sort_across_many_buckets(spark):
    # Lines spread over several small buckets; copies of one line count three times.
    data = [("f1", line, 3 if line == 7 else 1) for line in range(2, 400)]
    data += [("f0", line, 1) for line in range(5, 50)]
    df = spark.createDataFrame(data, "source_file string, source_line long, w long")
    out = positions(df, [F.asc("source_file"), F.asc("source_line")], "w",
                    load_order_buckets(block=16), position="pos").toPandas()
    expected = (pd.DataFrame(data, columns=["source_file", "source_line", "w"])
                .sort_values(["source_file", "source_line"]).loc[lambda d: d.index.repeat(d.w)])
    got = out.sort_values("pos")
    assert got["pos"].tolist() == list(range(1, len(expected) + 1))
    assert got["source_file"].tolist() == expected["source_file"].tolist()
    assert got["source_line"].tolist() == expected["source_line"].tolist()


def test_positions_with_limit_cut_inside_a_group_of_copies(spark):
    df = spark.createDataFrame([("f", 1, 2), ("f", 2, 5), ("f", 3, 1)], "source_file string, source_line long, w long")
    out = positions(df, [F.asc("source_file"), F.asc("source_line")], "w", load_order_buckets(block=2),
                    position="pos", limit=4).orderBy("pos").collect()
    assert [(r["source_line"], r["pos"]) for r in out] == [(1, 1), (1, 2), (2, 3), (2, 4)]


def test_surrogate_ids_have_no_gaps_with_repeated_rows(spark):
    from tests.fixtures import EIGHT_ROWS, flights_from
    flights = flights_from(spark, EIGHT_ROWS)
    doubled = flights.unionByName(flights.where(F.col("source_line") == 3))
    ids = surrogate_flight_id(doubled).orderBy("flight_id").collect()
    assert [r["flight_id"] for r in ids] == list(range(1, 10))
    assert [r["source_line"] for r in ids] == [2, 3, 3, 4, 5, 6, 7, 8, 9]


def test_relational_prefix_cuts_inside_repeated_rows(spark):
    from contrail.plans.relational import relational_copy_prefix
    from tests.fixtures import EIGHT_ROWS, flights_from
    flights = flights_from(spark, EIGHT_ROWS)
    tripled = flights.unionByName(flights.where(F.col("source_line") == 3)).unionByName(
        flights.where(F.col("source_line") == 3))
    rows = relational_copy_prefix(tripled, n=3).orderBy("flight_id").collect()
    assert [r["flight_id"] for r in rows] == [1, 2, 3]
    assert [r["flight_number"] for r in rows] == [1, 2, 2]
    assert len(relational_copy_prefix(tripled, n=100).collect()) == 10


def test_relational_prefix_reads_only_the_blocks_it_needs(spark, tmp_path):
    from contrail.plans import relational
    from tests.fixtures import EIGHT_ROWS, flights_from
    later = flights_from(spark, EIGHT_ROWS).withColumn("source_file", F.lit("zz.csv"))
    flights_from(spark, EIGHT_ROWS).unionByName(later).write.parquet(str(tmp_path / "flights"))
    stored = spark.read.parquet(str(tmp_path / "flights"))
    head = stored.where(relational.first_blocks(stored, 8))
    assert head.count() == 8
    assert "EqualTo(source_file,drop_a.csv)" in head._jdf.queryExecution().toString().split("PushedFilters")[1]
    assert stored.where(relational.first_blocks(stored, 9)).count() == 16


def test_repeated_rows_treat_nan_and_signed_zero_alike(spark):
    from contrail.plans.checks import repeated_flight_rows
    from tests.fixtures import EIGHT_ROWS, flights_from
    base = flights_from(spark, EIGHT_ROWS[:2])
    nan_row = base.where(F.col("source_line") == 2).withColumn("taxi_in", F.lit(float("nan")))
    neg_zero = base.where(F.col("source_line") == 3).withColumn("departure_delay", F.lit(-0.0))
    other = base.where(F.col("source_line") == 3).withColumn("arrival_delay", F.lit(99.0))
    rows = base.unionByName(nan_row).unionByName(nan_row).unionByName(neg_zero).unionByName(other)
    got = repeated_flight_rows(rows).first()
    assert (got["rows"], got["distinct_rows"], got["repeated_rows"]) == (6, 4, 2)
