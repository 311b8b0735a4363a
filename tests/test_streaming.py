"""Streaming ingest and the continuously maintained daily table."""

from __future__ import annotations

import os

import pandas as pd

from contrail.plans.layers import flights_daily
from contrail.functions.columns import nan_to_null
from contrail.schema import FLIGHT_ROW_SCHEMA
from contrail.streaming.daily import read_daily_stats, start_daily_stats, update_daily_stats
from contrail.streaming.ingest import ingest_available
from tests.conftest import assert_same_rows, most_tasks


def _drops(spark, sf0001):
    flights = spark.read.parquet(f"{sf0001}/flights.parquet").select(*FLIGHT_ROW_SCHEMA.fieldNames()).toPandas()
    return {name: part for name, part in flights.groupby("source_file")}


def _land(landing, name, part):
    folder = os.path.join(landing, name)
    os.makedirs(folder)
    part.to_csv(os.path.join(folder, "part-0.csv"), index=False, na_rep="")


def test_stream_ingest_appends_each_drop_once_across_restarts(spark, sf0001, tmp_path):
    drops = _drops(spark, sf0001)
    names = sorted(drops)
    landing, table, checkpoint = str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    for name in names[:5]:
        _land(landing, name, drops[name])
    ingest_available(spark, f"{landing}/*", table, checkpoint)
    ingest_available(spark, f"{landing}/*", table, checkpoint)
    for name in names[5:]:
        _land(landing, name, drops[name])
    ingest_available(spark, f"{landing}/*", table, checkpoint)
    got = spark.read.parquet(table).groupBy("source_file").count().toPandas()
    expected = pd.DataFrame({"source_file": names, "count": [len(drops[n]) for n in names]})
    assert_same_rows(got.astype({"count": "int64"}), expected.astype({"count": "int64"}))


def test_daily_stream_counts_late_rows_for_their_day(spark, sf0001, tmp_path):
    drops = _drops(spark, sf0001)
    names = sorted(drops)
    landing, table, checkpoint = str(tmp_path / "landing"), str(tmp_path / "daily"), str(tmp_path / "ckpt")
    for name in names[:8]:
        _land(landing, name, drops[name])
    update_daily_stats(spark, f"{landing}/*", table, checkpoint)
    for name in names[8:]:
        _land(landing, name, drops[name])
    update_daily_stats(spark, f"{landing}/*", table, checkpoint)
    expected = flights_daily(nan_to_null(spark.read.parquet(f"{sf0001}/flights.parquet"))).toPandas()
    assert_same_rows(read_daily_stats(spark, table).toPandas(), expected)


def test_daily_state_is_spread_over_tasks(spark, sf0001, tmp_path):
    name, part = next(iter(_drops(spark, sf0001).items()))
    _land(str(tmp_path / "landing"), name, part)
    query = start_daily_stats(spark, f"{tmp_path}/landing/*", str(tmp_path / "daily"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert most_tasks(spark, query.runId) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(read_daily_stats(spark, str(tmp_path / "daily")).inputFiles()) == 1
