"""Session settings and output locations shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

UTC = "UTC"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Arrow-batched Python stages run on executors, which need the package.  A
    zip of its source files is built on Spark's driver, whose file server
    hands it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="stationstream-package-"), "stationstream.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Feed times are epoch seconds and every text rendering of a time
    ('yyyy-MM-dd HH:mm:ss') and every UTC day or hour is defined in UTC, so
    the session zone must not leak into results.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables and checkpoints under.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder (and the setting is then
    filled in), because a machine-local folder is not visible to executors
    on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for jobs that write tables"
            )
        root = tempfile.mkdtemp(prefix="stationstream-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/stationstream/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local folders can be listed."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether ``path`` holds a readable dataset of ``fmt``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))


def shuffle_width(spark: SparkSession) -> int:
    """Tasks for a shuffle whose partitions should stay as many as configured.

    Run-time coalescing goes by compressed bytes; rows that compress well
    would end up in a few tasks that need much memory.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), default_parallelism(spark))


def spread(df):
    """Spread a batch input over all cores when its scan is too coarse.

    A table stored as few large row groups scans as one task per row group;
    parsing JSON or running Python on it would then use one core.  Only when
    the scan has fewer partitions than the default parallelism is it
    redistributed round-robin; a large input already has more partitions and
    is left untouched (no shuffle).
    """
    if df.isStreaming:
        return df
    n = default_parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)


__all__ = [
    "UTC",
    "checkpoint_root",
    "default_parallelism",
    "ensure_utc",
    "is_local_path",
    "local_path",
    "path_exists",
    "run_folder",
    "shuffle_width",
]
