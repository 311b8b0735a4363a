"""Turn a count back into that many rows, without a hot task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counts up to this size expand in place; larger ones are split in chunks
# of this size and spread over the cluster before expanding.
EXPAND_CHUNK = 4096


def expand_counts(df: DataFrame, count: str, index: str = "copy",
                  chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Emit each row ``count`` times with ``index`` = 0 .. count-1.

    ``count`` must be at least 1.  A row whose count exceeds ``chunk``
    (a group of copies holding a large share of the table) is first cut
    into chunk rows, which are shuffled apart, so no single task produces
    the whole group.
    """
    c = F.col(count).cast("long")
    zero = F.lit(0).cast("long")
    small = (df.where(c <= chunk)
             .withColumn(index, F.explode(F.sequence(zero, c - 1))))
    cols = df.columns
    big = (df.where(c > chunk)
           .withColumn("_chunk", F.explode(F.sequence(zero, F.floor((c - 1) / chunk).cast("long"))))
           .repartition(F.xxhash64(*cols, "_chunk"))
           .withColumn("_in_chunk", F.explode(F.sequence(
               zero, F.least(F.lit(chunk).cast("long"), c - F.col("_chunk") * chunk) - 1)))
           .withColumn(index, F.col("_chunk") * chunk + F.col("_in_chunk"))
           .drop("_chunk", "_in_chunk"))
    return small.unionByName(big)
