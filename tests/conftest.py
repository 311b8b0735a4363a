"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import contextlib
import math
import os
import tempfile
import uuid
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", checkpoint)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@contextlib.contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    """The name of a group that holds all jobs started inside."""
    group = f"test-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        yield group
    finally:
        for name in ("spark.jobGroup.id", "spark.job.description"):
            spark.sparkContext.setLocalProperty(name, None)


def most_tasks(spark: SparkSession, group: str) -> int:
    """The number of tasks of the widest stage in a group of jobs."""
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("flights", "airlines", "airports", "flight_csv_lines", "aircraft_legs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Equal as multisets of rows: same columns, same row count, same values."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    cols = list(actual.columns)
    actual, expected = actual.copy(), expected.copy()
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(actual[c]) or pd.api.types.is_datetime64_any_dtype(expected[c]):
            actual[c] = pd.to_datetime(actual[c]).dt.date
            expected[c] = pd.to_datetime(expected[c]).dt.date
    a = actual.sort_values(cols, na_position="last", kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(cols, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in cols:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c]):
            av, ev = a[c].astype(float).to_numpy(), e[c].astype(float).to_numpy()
            same = (np.isnan(av) & np.isnan(ev)) | np.isclose(av, ev, rtol=rtol, atol=rtol)
            assert same.all(), f"column {c}: {av[~same][:5]} != {ev[~same][:5]}"
        else:
            def clean(v):
                return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v
            av, ev = [clean(v) for v in a[c]], [clean(v) for v in e[c]]
            assert av == ev, f"column {c} differs"
