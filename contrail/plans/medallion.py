"""One repeatable refresh of every layer: Bronze, then Silver, then Gold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import nan_to_null
from contrail.plans import layers
from contrail.plans.checks import ValidationError, failing
from contrail.plans.ingest import refresh_bronze, with_declared_columns

log = logging.getLogger(__name__)


def refresh_all(spark: SparkSession, inputs: dict[str, str], root: str) -> DataFrame:
    """Rebuild every layer under ``root`` from the CSV inputs, in order.

    A failed step raises, leaving the tables of earlier complete steps
    readable.  Every table is overwritten, so a rerun replaces it.  Returns
    (layer, table_name, rows) for each written table.
    """
    for ns in ("bronze", "silver", "gold"):
        layers.ensure_namespace(spark, ns, f"{root}/{ns}")
    report, written = refresh_bronze(spark, inputs, root)
    if written is None:
        raise ValidationError(f"bronze validation failed: {failing(report)}")
    flights_raw = with_declared_columns(spark.table("bronze.flights"), "flights")
    flights = nan_to_null(flights_raw)
    silver = layers.build_silver(spark, flights, root)
    _, gold_rows = layers.build_gold(spark, flights_raw, with_declared_columns(spark.table("bronze.airlines"), "airlines"),
                                     with_declared_columns(spark.table("bronze.airports"), "airports"), root,
                                     table="flights_analytics")
    rows = [("bronze", t, n) for t, n in written.items()]
    rows += [("silver", t, n) for t, (_, n) in silver.items()]
    rows += [("gold", "flights_analytics", gold_rows)]
    for layer, table, n in rows:
        log.info("%s.%s: %d rows", layer, table, n)
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint").select(
        "layer", "table_name", F.col("rows").cast("long"))
