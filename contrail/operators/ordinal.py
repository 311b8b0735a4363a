"""Exact positions in a global order without a one-partition window.

The order key is cut into range buckets that are monotone in the order
(for load order: the file and a block of line numbers).  Bucket totals are
a small table whose running sum gives each bucket's offset; a window inside
each bucket gives the offset of every key within it.  Copies of a key are
counted, not sorted, so a group of copies holding a third of the table is
one row until it is expanded again in chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.expand import expand_counts

# Lines per load-order bucket; a bucket holds at most this many distinct keys.
LOAD_ORDER_BLOCK = 1 << 18


def load_order_buckets(source_file: str = "source_file", source_line: str = "source_line",
                       block: int = LOAD_ORDER_BLOCK) -> list[Column]:
    return [F.col(source_file), F.floor(F.col(source_line) / block).alias("_block")]


def with_start(keys: DataFrame, order: Sequence[Column], weight: str,
               buckets: Sequence[Column], start: str = "start") -> DataFrame:
    """Add ``start``: total weight of every key before this one in ``order``.

    ``keys`` has one row per key and a positive ``weight``.  Sorting by
    ``buckets`` then ``order`` must equal sorting by ``order``.
    """
    bucket_names = [f"_b{i}" for i in range(len(buckets))]
    b = keys.select("*", *[c.alias(n) for c, n in zip(buckets, bucket_names)])
    totals = b.groupBy(*bucket_names).agg(F.sum(weight).alias("_bucket_weight"))
    before = Window.orderBy(*[F.asc_nulls_first(n) for n in bucket_names]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *bucket_names,
        F.coalesce(F.sum("_bucket_weight").over(before), F.lit(0)).alias("_bucket_offset"))
    inside = Window.partitionBy(*bucket_names).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    within = b.withColumn("_within", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    joined = within.join(offsets, on=[within[n].eqNullSafe(offsets[n]) for n in bucket_names])
    return joined.select(
        *[within[c] for c in keys.columns],
        (F.col("_bucket_offset") + F.col("_within")).cast("long").alias(start))


def positions(keys: DataFrame, order: Sequence[Column], weight: str,
              buckets: Sequence[Column], position: str = "position",
              limit: int | None = None) -> DataFrame:
    """Expand weighted keys into rows numbered 1.. in ``order``, without gaps.

    With ``limit`` only the first ``limit`` positions are produced.
    """
    started = with_start(keys, order, weight, buckets, "_start")
    if limit is not None:
        started = (started.where(F.col("_start") < limit)
                   .withColumn(weight, F.least(F.col(weight), F.lit(limit) - F.col("_start"))))
    expanded = expand_counts(started, weight, "_copy")
    return (expanded.withColumn(position, F.col("_start") + F.col("_copy") + 1)
            .drop("_start", "_copy", weight))
