"""Column expressions shared by the flight queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c: str | Column) -> Column:
    """NaN marks a missing value in the delivered files; read it as null."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: every floating) column."""
    floating = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    targets = set(floating if columns is None else columns) & set(floating)
    if not targets:
        return df
    return df.select(*[
        nan_as_null(f.name).alias(f.name) if f.name in targets else F.col(f.name)
        for f in df.schema.fields
    ])


def zero_if_missing(c: str | Column) -> Column:
    """Null or NaN minutes count as zero."""
    return F.coalesce(nan_as_null(c), F.lit(0.0))


def ratio_round(num: str | Column, den: str | Column, factor: int = 1,
                digits: int = 2) -> Column:
    """``round(factor * num / den, digits)`` computed exactly, halves away from zero.

    ``num`` and ``den`` hold whole numbers (or exact decimals) and ``den`` is
    positive.  The quotient is formed with exact decimal integer division, so
    no intermediate double can move a value across a rounding boundary:
    ``ratio_round(23, 160, 100)`` is 14.38.  Null when ``den`` is null or 0.
    """
    n = col(num).cast("decimal(38,6)")
    d = col(den).cast("decimal(38,6)")
    scale = 10 ** digits * factor
    units = F.call_function("div", F.abs(n) * (2 * scale) + d, d * 2)
    value = F.signum(n) * units / float(10 ** digits)
    return F.when(d > 0, value.cast("double"))


def percent(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` as a double; the caller guards ``whole > 0``."""
    return F.lit(100.0) * col(part).cast("double") / col(whole).cast("double")
