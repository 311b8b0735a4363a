"""Drop by drop, the layers equal a full rebuild; a repeated drop changes nothing and a failed one leaves no trace."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.functions.columns import nan_to_null
from contrail.plans import incremental, layers
from contrail.sources.tables import load_airlines, load_airports, load_raw_flights
from tests.conftest import assert_same_rows, job_group
from tests.fixtures import EIGHT_ROWS, flights_from

TABLES = {"flights_daily": layers.flights_daily, "flights_monthly": layers.flights_monthly,
          "flights_by_airport": layers.flights_by_airport}


def check_layers(spark, root, flights, airlines, airports):
    """Every stored table equals one built from all of ``flights``."""
    for name, build in TABLES.items():
        assert_same_rows(incremental.read_layer(spark, root, name).toPandas(), build(nan_to_null(flights)).toPandas())
    for name, rows in (("flights", flights), ("flights_analytics", layers.gold_flights(flights, airlines, airports))):
        stored = incremental.read_layer(spark, root, name)
        assert stored.columns == rows.columns
        assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()


def test_layers_follow_each_drop(spark, odd, tmp_path):
    root = str(tmp_path)
    flights, airlines, airports = load_raw_flights(spark, odd).cache(), load_airlines(spark, odd), load_airports(spark, odd)
    names = sorted(r.source_file for r in flights.select("source_file").distinct().collect())
    assert incremental.read_layer(spark, root, "flights") is None
    for count in (1, 2, len(names)):
        delivered = flights.where(F.col("source_file").isin(names[:count]))
        report = incremental.update_layers(delivered, airlines, airports, root)
        check_layers(spark, root, delivered, airlines, airports)
    before = {t: incremental.read_layer(spark, root, t).inputFiles() for t in (*TABLES, "flights", "flights_analytics")}
    again = incremental.update_layers(flights, airlines, airports, root)
    assert sorted(report.collect()) == sorted(again.collect()) and report.count() == len(names)
    assert before == {t: incremental.read_layer(spark, root, t).inputFiles() for t in before}
    for row in report.collect():
        drop = flights.where(F.col("source_file") == row.source_file)
        assert row.rows == drop.count() and row.days == drop.select("year", "month", "day").distinct().count()
        assert row.carrier_months == drop.select("month", "airline").distinct().count()
        assert row.airports == drop.select("origin_airport").distinct().count()


@pytest.mark.parametrize("step", ["_updated", "_counts"])
def test_a_failed_drop_leaves_every_table_as_it_was(spark, sf0001, tmp_path, monkeypatch, step):
    root = str(tmp_path)
    flights, airlines, airports = (f(spark, sf0001) for f in (load_raw_flights, load_airlines, load_airports))
    names = sorted(r.source_file for r in flights.select("source_file").distinct().collect())[:2]
    first, both = flights.where(F.col("source_file") == names[0]), flights.where(F.col("source_file").isin(names))
    incremental.update_layers(first, airlines, airports, root)
    original, calls = getattr(incremental, step), []

    def fail_late(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("made to fail by the test")
        return original(*args)

    monkeypatch.setattr(incremental, step, fail_late)
    with pytest.raises(RuntimeError, match="made to fail"):
        incremental.update_layers(both, airlines, airports, root)
    check_layers(spark, root, first, airlines, airports)
    monkeypatch.setattr(incremental, step, original)
    incremental.update_layers(both, airlines, airports, root)
    check_layers(spark, root, both, airlines, airports)


def test_waiting_drops_share_their_jobs_and_each_can_be_read(spark, sf0001, tmp_path):
    airlines, airports = load_airlines(spark, sf0001), load_airports(spark, sf0001)
    flights = flights_from(spark, EIGHT_ROWS).withColumn("source_file", F.concat(F.lit("drop-"), "flight_number")).cache()
    jobs = []
    for count in (1, 8):
        with job_group(spark) as group:
            incremental.update_layers(flights.where(F.col("flight_number") <= count), airlines, airports, str(tmp_path / str(count)))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    assert jobs[1] < 1.5 * jobs[0]

    root = str(tmp_path / "1")  # one drop in a run of its own, then all others in one
    incremental.update_layers(flights, airlines, airports, root)
    for number in (1, 3, 8):
        delivered = flights.where(F.col("flight_number") <= number)
        for name, build in TABLES.items():
            assert_same_rows(incremental.read_layer(spark, root, name, number).toPandas(), build(nan_to_null(delivered)).toPandas())
        assert incremental.read_layer(spark, root, "flights", number).count() == number


def test_no_flights_change_nothing(spark, sf0001, tmp_path):
    none = load_raw_flights(spark, sf0001).limit(0)
    assert incremental.update_layers(none, load_airlines(spark, sf0001), load_airports(spark, sf0001), str(tmp_path)).isEmpty()
