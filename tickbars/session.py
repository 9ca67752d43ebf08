"""Session settings the tick jobs rely on, and the shared scratch area."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Tick times are UTC by definition; text bounds are rendered in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared, durable location (HDFS, S3,
    ...). Only a local-mode session without the setting gets a private
    temporary folder, registered as the context's checkpoint folder so that
    every later job of the session shares it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickbars-"))
            root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder path under the scratch root for one job
    run; it is created by the first write into it."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether the folder exists; a storage error is raised, not taken for no."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def make_dir(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or folder into another folder of the same storage."""
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{folder}/{path.rsplit('/', 1)[-1]}"))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"{path} could not be moved to {folder}")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
