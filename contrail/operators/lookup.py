"""Dimension lookups: size-checked broadcast and name-per-code tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for a broadcast join only if it is proven small.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table is unexpectedly large; beyond the bound the planner keeps its
    shuffle join.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def small_result(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise a small derived table once, then broadcast it if proven small.

    An aggregate over the fact (one row per carrier, one per file) would be
    recomputed by a size check and again by the join that uses it; a
    checkpoint in the cluster's shared folder computes it once and cuts its
    lineage, so the check reads only the stored rows.
    """
    from contrail.session import shared_root

    shared_root(df.sparkSession)
    return bounded_broadcast(df.checkpoint(eager=True), max_rows)


def name_per_code(airports: DataFrame, code: str = "iata_code", name: str = "airport",
                  alias: str = "name") -> DataFrame:
    """One row per code with the smallest name in code-point order.

    A code listed twice (a stale second row) must not multiply the rows it
    is joined to, so lookups that want one name per code use this table.
    """
    return (airports.where(F.col(code).isNotNull())
            .groupBy(code).agg(F.min(name).alias(alias)))
