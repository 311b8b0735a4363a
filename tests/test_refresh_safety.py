"""Refreshes replace all Bronze tables or none, and odd lines are accepted or rejected one by one.

The delivered rows and lines are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import layers
from contrail.plans.checks import repeated_flight_rows
from contrail.plans.forecast import monthly_history
from contrail.plans.ingest import parse_csv_lines, refresh_bronze
from contrail.streaming.ingest import ingest_available, read_bronze
from tests.fixtures import EIGHT_ROWS, flights_from

HEADER = "year,month,day,airline,origin_airport,destination_airport,distance,flight_number"


def _inputs(folder, flight: str, airline: str = '"Alpha ""Air"", Inc"') -> dict[str, str]:
    folder.mkdir()
    (folder / "airlines.csv").write_text(f"iata_code,airline\nAA,{airline}\n")
    (folder / "airports.csv").write_text("iata_code,airport,city,state\nLAX,Intl,Los Angeles,CA\n")
    (folder / "flights.csv").write_text(f"{HEADER}\n{flight}\n")
    return {t: str(folder / f"{t}.csv") for t in ("airlines", "airports", "flights")}


def test_refresh_replaces_all_tables_or_none(spark, tmp_path, monkeypatch):
    root, space = str(tmp_path / "lake"), "bronze_refresh_safety"

    def stored():
        return (spark.table(f"{space}.airlines").first().airline, spark.table(f"{space}.flights").first().flight_number)

    assert refresh_bronze(spark, _inputs(tmp_path / "a", "2015,1,1,AA,LAX,LAX,1.5,7"), root, space)[1]["flights"] == 1
    assert stored() == ('Alpha "Air", Inc', 7)
    assert refresh_bronze(spark, _inputs(tmp_path / "b", "2015,1,1,AA,LAX,LAX,NA,NA", "Beta"), root, space)[1]
    assert stored() == ("Beta", None)
    for name, bad in (("c", "abc"), ("d", "1.5"), ("e", "9" * 30)):
        report, written = refresh_bronze(spark, _inputs(tmp_path / name, f"2015,1,1,AA,LAX,LAX,1,{bad}", "New"), root, space)
        assert written is None and stored() == ("Beta", None)
        assert [tuple(r) for r in report.where("violations > 0").collect()] == [("flights", "type", "flight_number", 1)]

    write = layers.write_version

    def fails_for_flights(df, path, partition_by=None):
        if path.endswith("flights"):
            raise OSError("disk full")
        return write(df, path, partition_by)

    monkeypatch.setattr(layers, "write_version", fails_for_flights)
    with pytest.raises(OSError):
        refresh_bronze(spark, _inputs(tmp_path / "f", "2015,1,1,AA,LAX,LAX,1,8", "New"), root, space)
    assert stored() == ("Beta", None)


@pytest.mark.parametrize("number, remark, reason", [
    ("5", "plain", None), ("5.0", '"a, ""b"""', None), ("5", '"' + "x" * 100_000 + '"', None), ("5", 'a "b" c', None),
    ("5.", "x", "bad value in flight_number"), ("9" * 25, "x", "bad value in flight_number"),
    ("5", '"never closed', "unclosed quote")])
def test_each_line_is_judged_by_itself(spark, number, remark, reason):
    lines = spark.createDataFrame([("f", 1, HEADER + ",remarks"), ("f", 2, f"2015,1,1,AA,LAX,JFK,1,{number},{remark}")],
                                  "file_name string, line_no bigint, line string")
    assert parse_csv_lines(lines).first().reason == reason


def test_series_of_thin_months_stay(spark):
    busy = [r for r in EIGHT_ROWS if r[0] == 2015][:1] * 40
    thin = [(2017, 3, 1, "ZZ", *busy[0][4:5], "OLD", "NEW", *busy[0][7:])]
    series, _, _ = monthly_history(flights_from(spark, busy + thin))
    assert series.where("unique_id = 'route=OLD>NEW'").agg(F.sum("y")).first()[0] == 0


def test_rows_that_differ_in_which_column_is_null_are_distinct(spark):
    row = flights_from(spark, EIGHT_ROWS[:1])
    ten = F.lit(10.0)
    rows = row.withColumn("air_system_delay", ten).unionByName(row.withColumn("security_delay", ten))
    assert repeated_flight_rows(rows).first().asDict()["repeated_rows"] == 0


def test_stream_types_values_as_the_batch_load_does(spark, tmp_path):
    flights = flights_from(spark, EIGHT_ROWS)
    text = flights.select(*[F.concat(c, F.lit(".0")).alias(c) if t == "bigint" else F.col(c) for c, t in flights.dtypes])
    text.write.option("header", True).csv(str(tmp_path / "drops"))
    ingest_available(spark, str(tmp_path / "drops"), str(tmp_path / "table"), str(tmp_path / "log"))
    assert sorted(map(str, read_bronze(spark, str(tmp_path / "table")).collect())) == sorted(map(str, flights.collect()))
