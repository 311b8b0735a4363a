"""The stream of extracts against the batch parser, with a batch that fails once.  All lines are made up or given."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from contrail.plans.ingest import parse_csv_lines
from contrail.schema import FLIGHT_COLUMNS
from contrail.sources.tables import load_csv_lines
from contrail.streaming import csv_lines

HEADER = " Month,YEAR,day,airline,origin_airport,destination_airport,distance"


def test_extracts_equal_the_batch_parse_after_a_failed_batch(spark, sf0001, tmp_path, monkeypatch):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    made_up = spark.createDataFrame([("made_up.csv", i, line) for i, line in enumerate([
        HEADER, "1,2015,1,AA,LAX,JFK,5", "x,y,1,AA,LAX,JFK,5", "1,2015", "1,2015,1,AA,LAX,JFK,far", ""], 1)],
        csv_lines.LINE_SCHEMA)
    given = load_csv_lines(spark, sf0001)
    given.repartition("file_name").write.partitionBy("file_name").parquet(landing)
    csv_lines.ingest_extracts(spark, landing, table, checkpoint)
    made_up.coalesce(1).write.mode("append").partitionBy("file_name").parquet(landing)

    judged = csv_lines.judged
    monkeypatch.setattr(csv_lines, "judged", lambda lines: judged(lines).withColumn("line", F.raise_error(F.lit("made to fail"))))
    with pytest.raises(PySparkException, match="made to fail|FOREACH_BATCH"):
        csv_lines.ingest_extracts(spark, landing, table, checkpoint)
    monkeypatch.setattr(csv_lines, "judged", judged)
    for _ in range(2):
        csv_lines.ingest_extracts(spark, landing, table, checkpoint)

    parsed = parse_csv_lines(given.unionByName(made_up)).cache()
    accepted, rejected = csv_lines.read_accepted(spark, table), csv_lines.read_quarantine(spark, table)
    expected = parsed.where("reason is null").select("file_name", "line_no", *FLIGHT_COLUMNS)
    assert accepted.exceptAll(expected).isEmpty() and expected.exceptAll(accepted).isEmpty()
    lines = rejected.select("file_name", "line_no", "line")
    expected = parsed.where("reason is not null").select(*lines.columns)
    assert lines.exceptAll(expected).isEmpty() and expected.exceptAll(lines).isEmpty()
    own = rejected.where("file_name = 'made_up.csv'").orderBy("line_no").select("line_no", "problem", "bad_columns").collect()
    assert [tuple(r) for r in own] == [(3, "values", "month,year"), (4, "fields", None), (5, "values", "distance")]


def test_nothing_is_read_before_the_first_extract(spark, tmp_path):
    assert csv_lines.read_quarantine(spark, str(tmp_path / "none")).isEmpty()
