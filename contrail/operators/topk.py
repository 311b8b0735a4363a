"""Top-k over a whole table and within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a partial top-k per task."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k in ``position``.

    ``row_number() <= k`` lets the optimizer insert a group limit before the
    shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w))
            .where(F.col(position) <= k))


def asc_keys(*names: str) -> list[Column]:
    return [F.asc_nulls_last(n) for n in names]
