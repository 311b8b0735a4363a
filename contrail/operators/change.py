"""Change against the previous period present."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import ratio_round


def with_previous(df: DataFrame, value: str, order_cols: Sequence[str],
                  partition_cols: Sequence[str] = (), prev: str = "prev",
                  change: str | None = "abs_change", pct: str | None = None) -> DataFrame:
    """Add the previous row's ``value`` (gaps skipped) and its change.

    ``df`` is an aggregate (one row per period), so each window partition
    holds one series of periods, not raw rows.  ``pct`` is the exact
    percentage change rounded half away from zero, null without a positive
    previous value.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    out = df.withColumn(prev, F.lag(value).over(w))
    if change:
        out = out.withColumn(change, F.col(value) - F.col(prev))
    if pct:
        out = out.withColumn(pct, ratio_round(F.col(value) - F.col(prev), F.col(prev), 100))
    return out
