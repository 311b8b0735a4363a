"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "contrail", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster the master and most settings come from ``spark-submit``;
    ``master`` and ``shuffle_partitions`` are for local runs.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    It is the folder named by ``spark.checkpoint.dir``.  When a session has
    none (a local test), a fresh folder is made and set as the checkpoint
    directory, so every later checkpoint uses it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/contrail/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``contrail`` importable on the executors' Python workers.

    Grouped and batched pandas maps run library code on the workers.  On a cluster the
    package normally arrives with ``spark-submit --py-files``; when it did
    not, it is zipped once per application into the shared folder and added
    with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    # Each worker fits many tiny systems; threaded BLAS inside every worker
    # would oversubscribe the cores Spark already uses one task per.
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        sc.environment.setdefault(var, "1")
    if "contrail" in (spark.conf.get("spark.submit.pyFiles", "") or ""):
        _SHIPPED.add(app)
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = shared_root(spark)
    local_root = root.removeprefix("file:") if root.startswith(("/", "file:")) else None
    staging = fresh_dir(spark, "package") if local_root else tempfile.mkdtemp(prefix="contrail-pkg-")
    archive = shutil.make_archive(os.path.join(staging.removeprefix("file:"), "contrail"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="contrail")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
