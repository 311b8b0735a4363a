"""Ingest raw CSV extracts as they arrive; every line goes to Bronze or, with what is wrong with it, aside.

An extract arrives as one file of (file_name, line_no, line).  Each micro-batch writes its accepted and its
rejected lines together, to a folder named by its number.  A batch that is run again after a failure replaces that
folder, so no line is lost, repeated or on both sides.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contrail.plans.ingest import typed_lines
from contrail.schema import FLIGHT_COLUMNS, FLIGHT_TYPES
from contrail.streaming.ingest import FILES_PER_BATCH

LINE_SCHEMA = "file_name string, line_no bigint, line string"
QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, problem string, bad_columns string"


def judged(lines: DataFrame) -> DataFrame:
    """Typed flight rows with ``problem``: ``fields``, ``values`` or, for accepted lines, null.

    ``bad_columns`` lists the columns whose value fails its type, in the order of the line's header.
    """
    bad = F.filter("names", lambda name: F.array_contains("bad", name))
    problem = F.when(F.col("shape").isNotNull(), "fields").when(F.size("bad") > 0, "values")
    return typed_lines(lines).select("file_name", "line_no", "line", problem.alias("problem"), F.when(
        problem == "values", F.array_join(bad, ",")).alias("bad_columns"), *FLIGHT_COLUMNS)


def _write_batch(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("problem").isNull(), "accepted").otherwise("rejected")
        judged(batch).withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(
            f"{table_path}/batch={batch_id}")
    return write


def start_extract_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                         every: str | None = None) -> StreamingQuery:
    """Start ingesting extracts; ``every`` (such as ``"1 minute"``) keeps following new arrivals."""
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(landing)
    writer = lines.writeStream.foreachBatch(_write_batch(table_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def ingest_extracts(spark: SparkSession, landing: str, table_path: str, checkpoint: str) -> None:
    """Ingest every extract not yet seen, then stop."""
    query = start_extract_ingest(spark, landing, table_path, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read(spark: SparkSession, table_path: str, status: str, schema: StructType) -> DataFrame:
    try:
        rows = spark.read.schema(StructType([*schema]).add("status", "string")).parquet(table_path)
    except AnalysisException:  # no extract has arrived yet
        return spark.createDataFrame([], schema)
    return rows.where(F.col("status") == status).select(*schema.fieldNames())


def read_accepted(spark: SparkSession, table_path: str) -> DataFrame:
    """The Bronze flights: typed rows with the file and line that they came from."""
    schema = StructType().add("file_name", "string").add("line_no", "long")
    for name in FLIGHT_COLUMNS:
        schema.add(name, FLIGHT_TYPES[name])
    return _read(spark, table_path, "accepted", schema)


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Every rejected line with its problem."""
    return _read(spark, table_path, "rejected", StructType.fromDDL(QUARANTINE_SCHEMA))
