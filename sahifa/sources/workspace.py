"""Where jobs keep checkpoints and intermediate tables.

Jobs write their checkpoints and stream outputs under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder.  Only a local-mode session with no such setting gets a
private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

COMPRESSION = "zstd"  # article texts take about half the space that they take with Spark's default
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="sahifa-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and read it back.

    Used where a result feeds several branches or must not be recomputed (for
    example replies of paid calls).  One job computes and writes it, later
    reads are columnar and pruned, and a lost executor rereads the files
    instead of recomputing the lineage.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    _write(df, path)
    return spark.read.parquet(path)


@contextmanager
def held(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a table that exists until the block ends.

    It serves several outputs without being computed again, as a cached one would, but takes no
    executor memory.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    try:
        _write(df, path)
        yield spark.read.parquet(path)
    finally:
        fs, jpath = _located(spark, path)
        fs.delete(jpath, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs that run until the block ends remove their shuffle files as soon as they are done.

    Otherwise these files stay until the driver happens to collect its garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def _write(df: DataFrame, path: str) -> None:
    df.write.option("compression", COMPRESSION).parquet(path)


def _located(spark: SparkSession, path: str) -> tuple:
    """A path and its file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system."""
    fs, jpath = _located(spark, path)
    return bool(fs.exists(jpath))


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds the result of a write, rather than hidden leftovers alone."""
    fs, jpath = _located(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return any(n == "_SUCCESS" or n[0] not in "_." for n in names)


def partition_values(spark: SparkSession, path: str, name: str) -> list[str]:
    """The values ``v`` for which ``path`` has a folder ``<name>=<v>``."""
    fs, jpath = _located(spark, path)
    found = [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return [n.partition("=")[2] for n in found if n.startswith(f"{name}=")]


def last_number(spark: SparkSession, path: str, name: str) -> int | None:
    """The highest ``n`` for which ``path`` has a published folder ``<name>=<n>``; None if it has none."""
    numbers = sorted(map(int, partition_values(spark, path, name)), reverse=True)
    return next((n for n in numbers if is_published(spark, join(path, f"{name}={n}"))), None)


def write_once(df: DataFrame, path: str) -> bool:
    """Publish ``df`` as the Parquet folder ``path``, unless that is done already; True if written.

    Every attempt writes to a hidden folder of its own, which takes its final name in one step.
    So an attempt that dies at any point leaves nothing that readers see, and a retry neither
    loses nor repeats rows.  The file system has to rename folders atomically.
    """
    spark = df.sparkSession
    if is_published(spark, path):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = join(parent, f"_attempt-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}")
    _write(df, attempt)
    fs, target = _located(spark, path)
    if fs.exists(target):  # holds leftovers only; they stay, under a hidden name
        fs.rename(target, _located(spark, attempt + "-before")[1])
    if not fs.rename(_located(spark, attempt)[1], target):
        raise RuntimeError(f"could not publish {path}")
    return True
