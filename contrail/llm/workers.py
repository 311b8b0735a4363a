"""Prepare a session for operators that read whole texts in Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from contrail.session import ship_package

TEXT_BYTES = "4m"  # handed to a worker at once; one longer text still comes whole


def ready_workers(spark: SparkSession) -> None:
    """Ship the package, and hand texts over in small batches, so that a worker's memory stays small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BYTES)
