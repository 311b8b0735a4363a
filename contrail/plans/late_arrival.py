"""How likely a flight is to arrive late, from what is known before it departs."""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import nan_as_null

log = logging.getLogger(__name__)

LATE_MINUTES = 15
FEATURE_BITS = 14  # features are hashed to this many bits, whatever the number of routes
ROWS_PER_TASK = 250_000  # the fit reads its rows once per iteration, so that no task should hold many


def _features() -> list[Column]:
    """Categories as text; a null one takes no part."""
    origin, destination = F.col("origin_airport"), F.col("destination_airport")
    return [
        F.col("month").cast("string").alias("month"),
        F.col("day_of_week").cast("string").alias("weekday"),
        F.col("airline").alias("carrier"),
        origin.alias("origin"),
        destination.alias("destination"),
        F.floor(F.col("scheduled_departure") / 100).cast("string").alias("hour"),
        F.concat_ws(" ", "airline", F.floor(F.col("scheduled_departure") / 100).cast("string")).alias("carrier_hour"),
        F.floor(nan_as_null("distance") / 250).cast("string").alias("reach"),
    ]


def late_arrival_prediction(flights: DataFrame, year: int = 2015) -> DataFrame:
    """The chance of each flight after ``year`` to be over 15 minutes late, learned from that year's flights.

    A logistic regression over hashed categories; what was not seen in the
    year has no weight.  If all its flights were late, or none, or there were
    none, every flight gets their smoothed share.
    """
    known = flights.where((F.col("cancelled") == 0) & nan_as_null("arrival_delay").isNotNull())
    rows = known.select("source_file", "source_line", "year", *_features(),
                        (F.col("arrival_delay") > LATE_MINUTES).cast("int").alias("late"))
    names = rows.columns[3:-1]
    past, later = rows.where(F.col("year") == year), rows.where(F.col("year") > year)
    n, late = past.agg(F.count("*"), F.coalesce(F.sum("late"), F.lit(0))).first()
    if not 0 < late < n:
        return later.select("source_file", "source_line", "late", F.lit((late + 0.5) / (n + 1)).alias("probability"))
    past = past.repartition(math.ceil(n / ROWS_PER_TASK), "source_file", "source_line")
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=1 << FEATURE_BITS)
    model = LogisticRegression(labelCol="late", regParam=0.02, standardization=False, maxIter=30).fit(
        hasher.transform(past).select("features", "late"))
    return model.transform(hasher.transform(later)).select(
        "source_file", "source_line", "late", vector_to_array("probability")[1].alias("probability"))


def log_loss(scored: DataFrame) -> float | None:
    """Mean log loss of the predicted chances; None without rows."""
    p = F.greatest(F.least("probability", F.lit(1 - 1e-15)), F.lit(1e-15))
    loss = scored.agg(F.avg(-F.log(F.when(F.col("late") == 1, p).otherwise(1 - p)))).first()[0]
    log.info("log loss on scored flights: %s", loss)
    return loss
