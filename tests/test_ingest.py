"""Raw line parsing, header checks, Bronze gate, quarantine and chunked loads."""

from __future__ import annotations

import csv
import io
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.plans import ingest
from contrail.plans.checks import ValidationError
from contrail.schema import FLIGHT_COLUMNS, FLIGHT_TYPES
from pyspark.sql import types as T
from tests.conftest import assert_same_rows, duck

INTEGER = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def brute_force_parse(lines: pd.DataFrame) -> pd.DataFrame:
    """Expected rows: a line-by-line parse with Python's csv module."""
    out = []
    for name, group in lines.groupby("file_name"):
        group = group.sort_values("line_no")
        header = [h.strip().lower() for h in group.iloc[0]["line"].split(",")]
        for line_no, line in zip(group["line_no"].iloc[1:], group["line"].iloc[1:]):
            if line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            if len(fields) != len(header):
                continue
            row, ok = {"file_name": name, "line_no": line_no}, True
            for col in FLIGHT_COLUMNS:
                raw = fields[header.index(col)] if col in header else None
                raw = None if raw in (None, "", "NA") else raw
                dtype = FLIGHT_TYPES[col]
                if raw is not None and isinstance(dtype, T.LongType):
                    ok &= bool(INTEGER.match(raw))
                    raw = int(float(raw)) if ok else None
                elif raw is not None and isinstance(dtype, T.DoubleType):
                    ok &= bool(DECIMAL.match(raw))
                    raw = float(raw) if ok else None
                row[col] = raw
            if ok:
                out.append(row)
    frame = pd.DataFrame(out, columns=["file_name", "line_no", *FLIGHT_COLUMNS])
    for col in FLIGHT_COLUMNS:
        if isinstance(FLIGHT_TYPES[col], T.LongType):
            frame[col] = frame[col].astype("Int64")
    return frame


# Made-up extract lines for the test: padded mixed-case headers, reordered
# columns, an extra quoted remarks column, NA, zero padding and bad values.
HAND_MADE = {
    "a.csv": [
        " Year ,MONTH,day,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DEPARTURE_DELAY,REMARKS",
        '2015,1,2,AA,0005,LAX,JFK,12,"late, inbound"',
        '2015,1.0,3,"AA",7,LAX, JFK,NA,"said ""hi"""',
        "2015,1,4,AA,1.5,LAX,JFK,3,ok",
        "2015,1,5,AA,9,LAX,JFK,x12,ok",
        "2015,1,6,AA,9,LAX",
        "2015,1,7,AA,9,LAX,JFK,1,ok,extra",
        "",
    ],
    "b.csv": [
        "DESTINATION_AIRPORT,ORIGIN_AIRPORT,AIRLINE,DAY,MONTH,YEAR,CANCELLED",
        "SFO,LAX,UA,9,2,2016,",
        "",
    ],
}


def hand_made_lines(spark):
    rows = [(f, i + 1, line) for f, lines in HAND_MADE.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_hand_made_lines(spark, tmp_path):
    accepted, rejected = ingest.ingest_csv_lines(hand_made_lines(spark), str(tmp_path / "parsed"))
    acc = {(r["file_name"], r["line_no"]): r for r in accepted.collect()}
    rej = {(r["file_name"], r["line_no"]): r["reason"] for r in rejected.collect()}
    assert set(acc) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2)}
    assert acc[("a.csv", 2)]["flight_number"] == 5 and acc[("a.csv", 2)]["departure_delay"] == 12.0
    assert acc[("a.csv", 3)]["month"] == 1 and acc[("a.csv", 3)]["departure_delay"] is None
    assert acc[("a.csv", 3)]["destination_airport"] == " JFK"
    assert acc[("b.csv", 2)]["origin_airport"] == "LAX" and acc[("b.csv", 2)]["cancelled"] is None
    assert "flight_number" in rej[("a.csv", 4)]
    assert "departure_delay" in rej[("a.csv", 5)]
    assert rej[("a.csv", 6)].startswith("field count") and rej[("a.csv", 7)].startswith("field count")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lines_match_brute_force(spark, folder, request, tmp_path):
    root = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{root}/flight_csv_lines.parquet")
    accepted, _ = ingest.ingest_csv_lines(lines, str(tmp_path / "parsed"))
    assert_same_rows(accepted.toPandas(), brute_force_parse(lines.toPandas()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_header_check_matches_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = ingest.csv_header_check(spark.read.parquet(f"{root}/flight_csv_lines.parquet")).toPandas()
    assert_same_rows(got, duck(root).execute(ingest.CSV_HEADER_CHECK_SQL).df())


def test_quarantine_reproduces_the_input(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/flights.parquet")
    counts = ingest.quarantine_flights(raw, str(tmp_path)).toPandas()
    assert_same_rows(counts, duck(odd).execute(ingest.BRONZE_FLIGHTS_QUARANTINE_SQL).df())
    loaded = spark.read.parquet(str(tmp_path / "flights"))
    rejected = spark.read.parquet(str(tmp_path / "flights_quarantine"))
    assert loaded.unionByName(rejected.drop("reason")).exceptAll(raw).count() == 0
    assert raw.exceptAll(loaded.unionByName(rejected.drop("reason"))).count() == 0
    assert rejected.where(F.col("reason") == "").count() == 0


def test_chunked_load_resumes_without_loss_or_repeats(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/flights.parquet")
    raw = raw.unionByName(raw.limit(50))
    table, work = str(tmp_path / "bronze"), str(tmp_path / "work")
    ingest.load_in_chunks(raw, table, work, chunk_rows=700, stop_after=2)
    assert spark.read.parquet(table).count() == 1400
    ingest.load_in_chunks(raw, table, work, chunk_rows=700, stop_after=1)
    ingest.load_in_chunks(raw, table, work, chunk_rows=700)
    final = spark.read.parquet(table)
    assert final.exceptAll(raw).count() == 0 and raw.exceptAll(final).count() == 0
    ingest.load_in_chunks(raw, table, work, chunk_rows=700)
    assert spark.read.parquet(table).count() == raw.count()


def test_chunks_are_exact_where_copies_straddle_them(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/flights.parquet").limit(300).cache()
    unplaced = raw.limit(3).withColumn("source_file", F.lit(None).cast("string")).withColumn(
        "source_line", F.lit(None).cast("long"))
    hot = raw.where(F.col("source_line") == raw.agg(F.min("source_line")).first()[0]).limit(1)
    rows = raw.unionByName(unplaced).unionByName(hot.crossJoin(spark.range(950)).drop("id"))
    tagged = ingest.assign_chunks(rows, 100).cache()
    total = rows.count()
    sizes = {r["chunk"]: r["count"] for r in tagged.groupBy("chunk").count().collect()}
    assert sizes == {c: min(100, total - 100 * c) for c in range(-(-total // 100))}
    assert tagged.drop("chunk").exceptAll(rows).count() == 0
    ranges = tagged.where("source_file IS NOT NULL").groupBy("chunk").agg(
        F.min(F.struct("source_file", "source_line")).alias("a"), F.max(F.struct("source_file", "source_line")).alias("b"))
    ordered = ranges.orderBy("chunk").collect()
    assert all(x["b"] <= y["a"] for x, y in zip(ordered, ordered[1:]))


@pytest.mark.parametrize("landed", ["nothing", "a part"])
def test_chunked_load_recovers_from_a_broken_append(spark, sf0001, tmp_path, landed):
    raw = spark.read.parquet(f"{sf0001}/flights.parquet")
    table, work = str(tmp_path / "bronze"), str(tmp_path / "work")
    ingest.load_in_chunks(raw, table, work, chunk_rows=700, stop_after=1)
    note = (1, 1, 3, 700, 2100)  # an append that was begun, and broke off
    spark.createDataFrame([note], ingest.APPEND_SCHEMA).write.mode("append").json(f"{work}/appends")
    if landed == "a part":
        raw.limit(200).write.mode("append").parquet(table)
    ingest.load_in_chunks(raw, table, work, chunk_rows=700)
    final = spark.read.parquet(table)
    assert final.exceptAll(raw).count() == 0 and raw.exceptAll(final).count() == 0


def test_chunked_load_rejects_an_empty_input(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/flights.parquet").limit(0)
    with pytest.raises(ValidationError):
        ingest.load_in_chunks(raw, str(tmp_path / "t"), str(tmp_path / "w"))


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)
    return path


def test_bronze_gate_blocks_writes_and_reports(spark, tmp_path):
    airlines = _write_csv(str(tmp_path / "in/airlines.csv"), ["IATA_CODE", " Airline "], [["AA", "Alpha"]])
    airports = _write_csv(str(tmp_path / "in/airports.csv"), ["IATA_CODE", "AIRPORT", "CITY"],
                          [["LAX", "Los Angeles", "LA"]])
    flights = _write_csv(str(tmp_path / "in/flights.csv"),
                         ["YEAR", "MONTH", "DAY", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"],
                         [[2015, 1, 1, "AA", "LAX", "JFK"], [2015, 1, 2, "", "LAX", "JFK"]])
    inputs = {"airlines": airlines, "airports": airports, "flights": flights}
    report, written = ingest.refresh_bronze(spark, inputs, str(tmp_path / "lake"))
    got = {(r["table_name"], r["check_name"], r["column_name"]): r["violations"] for r in report.collect()}
    assert written is None
    assert got[("airports", "missing", "state")] == 1
    assert got[("flights", "null", "airline")] == 1
    assert got[("airlines", "rows", "*")] == 0
    assert not os.path.exists(tmp_path / "lake" / "bronze" / "flights")


def test_bronze_refresh_writes_and_reruns(spark, tmp_path):
    airlines = _write_csv(str(tmp_path / "in/airlines.csv"), ["IATA_CODE", "AIRLINE"], [["AA", " Alpha "]])
    airports = _write_csv(str(tmp_path / "in/airports.csv"), ["IATA_CODE", "AIRPORT", "CITY", "STATE"],
                          [["LAX", "Los Angeles, Intl", "LA", "CA"]])
    flights = _write_csv(str(tmp_path / "in/flights.csv"),
                         ["YEAR", "MONTH", "DAY", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "ARRIVAL_DELAY"],
                         [[2015, 1, 1, "AA", "LAX", "ZZZ", "12.0"], [2015, "1.0", 2, "AA", "LAX", "JFK", "NaN"]])
    inputs = {"airlines": airlines, "airports": airports, "flights": flights}
    for _ in range(2):
        report, written = ingest.refresh_bronze(spark, inputs, str(tmp_path / "lake"), namespace="bronze_test")
        assert written == {"airlines": 1, "airports": 1, "flights": 2}
    stored = spark.table("bronze_test.flights").orderBy("day").collect()
    assert stored[1]["month"] == 1 and stored[0]["arrival_delay"] == 12.0
    assert spark.table("bronze_test.airlines").first()["airline"] == " Alpha "


def test_bronze_refresh_needs_every_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.refresh_bronze(spark, {"airlines": str(tmp_path / "no.csv"), "airports": str(tmp_path / "no2.csv"),
                                      "flights": str(tmp_path / "no3.csv")}, str(tmp_path / "lake"))


def test_bronze_refresh_rejects_an_unknown_table(spark, tmp_path):
    with pytest.raises(ValidationError):
        ingest.refresh_bronze(spark, {"carriers": "x.csv", "airlines": "a", "airports": "b", "flights": "c"},
                              str(tmp_path / "lake"))


def test_command_line_exit_status(spark, tmp_path):
    from contrail.cli import main
    airlines = _write_csv(str(tmp_path / "in/airlines.csv"), ["IATA_CODE", "AIRLINE"], [["AA", "Alpha"]])
    airports = _write_csv(str(tmp_path / "in/airports.csv"), ["IATA_CODE", "AIRPORT", "CITY", "STATE"],
                          [["LAX", "Los Angeles", "LA", "CA"]])
    good = _write_csv(str(tmp_path / "in/flights.csv"),
                      ["YEAR", "MONTH", "DAY", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"],
                      [[2015, 1, 1, "AA", "LAX", "LAX"]])
    bad = _write_csv(str(tmp_path / "in/bad_flights.csv"), ["YEAR", "MONTH", "DAY", "AIRLINE"], [[2015, 1, 1, "AA"]])
    args = ["--airlines", airlines, "--airports", airports, "--root", str(tmp_path / "lake")]
    assert main(["bronze", *args, "--flights", bad]) == 1
    assert main(["medallion", *args, "--flights", good]) == 0
    assert main(["medallion", *args, "--flights", str(tmp_path / "missing.csv")]) == 1


def test_header_check_flags_collisions_and_missing_columns(spark):
    # Made-up headers for the test: a name repeated after normalising, and one without a required column.
    rows = [("c.csv", 1, " Year ,YEAR,MONTH,DAY,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT"),
            ("d.csv", 1, "YEAR,MONTH,DAY,AIRLINE,ORIGIN_AIRPORT,REMARKS"),
            ("d.csv", 2, "2015,1,1,AA,LAX,ok")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r["file_name"]: r for r in ingest.csv_header_check(lines).collect()}
    assert (got["c.csv"]["fields"], got["c.csv"]["collisions"], got["c.csv"]["ok"]) == (7, 1, False)
    assert got["c.csv"]["missing"] == "" and got["c.csv"]["extra"] == ""
    assert (got["d.csv"]["missing"], got["d.csv"]["extra"], got["d.csv"]["ok"]) == ("destination_airport", "remarks", False)
