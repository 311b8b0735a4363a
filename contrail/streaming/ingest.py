"""Append flight drop files to Bronze as they arrive, exactly once each.

The file source remembers which files it has read and the file sink
commits each micro-batch atomically, both under the checkpoint folder, so a
restarted query resumes without losing or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from contrail.plans.ingest import CSV_OPTIONS, delivered
from contrail.schema import FLIGHT_ROW_SCHEMA


# Drops folded into one micro-batch; the results do not depend on how drops
# are grouped, and fewer, larger batches keep the per-batch overhead low.
FILES_PER_BATCH = 16


def read_drops(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of headed flight CSV drops, typed as the batch load types them.

    The header of every file is checked against the declared column names
    (``enforceSchema`` off), so a file with columns in another order fails
    instead of binding values to the wrong columns.
    """
    text = StructType([StructField(f.name, StringType()) for f in FLIGHT_ROW_SCHEMA.fields])
    drops = (spark.readStream.schema(text).options(**CSV_OPTIONS)
             .option("header", True).option("enforceSchema", False)
             .option("maxFilesPerTrigger", files_per_batch)
             .csv(landing))
    return drops.select(*[delivered(f.name, f.dataType)[0].alias(f.name) for f in FLIGHT_ROW_SCHEMA.fields])


def start_bronze_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                        every: str | None = None) -> StreamingQuery:
    """Start appending every new drop under ``landing`` to ``table_path``.

    Without ``every`` the query processes the drops present at start and
    stops (``availableNow``, for scheduled runs); with ``every`` (such as
    ``"1 minute"``) it keeps following new arrivals.
    """
    writer = (read_drops(spark, landing).writeStream.format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def read_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """The Bronze flights written by the stream (empty before the first drop)."""
    return spark.read.schema(FLIGHT_ROW_SCHEMA).parquet(table_path)


def ingest_available(spark: SparkSession, landing: str, table_path: str, checkpoint: str) -> None:
    """Process every drop not yet ingested, then stop."""
    query = start_bronze_ingest(spark, landing, table_path, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
