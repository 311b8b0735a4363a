"""Keep the Silver daily table current while flight drops arrive.

The per-day aggregate is streaming state in the checkpoint, so rows that
arrive in a later drop than their flight day update that day's row, and a
restart continues from the saved state.  Days are a small key space, so each
micro-batch writes the whole (complete-mode) table anew, as one file in a folder
of its own.  Readers take the last one, so they never find a table half written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from contrail.functions.columns import nan_to_null
from contrail.plans.layers import flights_daily
from contrail.schema import FLIGHT_ROW_SCHEMA
from contrail.streaming.ingest import read_drops


def _write_version(table_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Coalescing would put the state of all days through one task; only the finished rows go to one.
        batch.repartition(1).write.mode("overwrite").parquet(f"{table_path}/epoch={epoch_id}")
    return write


def start_daily_stats(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                      every: str | None = None) -> StreamingQuery:
    """Start folding drops into the daily table (``every``: follow arrivals)."""
    daily = flights_daily(nan_to_null(read_drops(spark, landing)))
    writer = (daily.writeStream.outputMode("complete").foreachBatch(_write_version(table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def read_daily_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained daily table (empty before the first drop)."""
    schema = flights_daily(spark.createDataFrame([], FLIGHT_ROW_SCHEMA)).schema
    try:
        versions = spark.read.schema(StructType([*schema, StructField("epoch", LongType())])).parquet(table_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    last = versions.agg(F.max("epoch")).first()[0]
    return versions.where(F.col("epoch") == F.lit(last)).drop("epoch")


def update_daily_stats(spark: SparkSession, landing: str, table_path: str, checkpoint: str) -> None:
    """Fold every drop not yet seen into the daily table, then stop."""
    query = start_daily_stats(spark, landing, table_path, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
