"""Shared-storage helpers bound to a Spark session.

Jobs that stage intermediate tables, checkpoints or stream state need a folder
that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``, which must then be set; only a local-mode session
without one (unit tests, say) gets a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Of stored tables and intermediates. Report rows take much less space than with Spark's default.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one if unset."""
    root = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="panelspark-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def unique_name(prefix: str) -> str:
    """A table name that does not collide with earlier runs in the same catalog."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def fresh_database(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named database stored under the shared checkpoint folder.

    Jobs that write named tables can run in it without clashing with the
    tables of other runs.
    """
    name = unique_name(purpose)
    location = scratch_dir(spark, purpose)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def materialize(df, purpose: str):
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint
    folder and return it read back.

    Cuts the lineage of an expensive intermediate that later steps read more
    than once; unlike an in-memory cache it survives the loss of executors,
    and unlike an RDD checkpoint it is columnar, so readers prune columns.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | None):
    """Set one session setting for the duration of a block, then restore it.

    ``value`` None leaves the setting as it is.
    """
    if value is None:
        yield
        return
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _on_file_system(spark: SparkSession, path: str):
    """The cluster's file system that holds ``path``, and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run created, through the cluster's file system."""
    fs, hadoop_path = _on_file_system(spark, path)
    fs.delete(hadoop_path, True)


def child_folders(spark: SparkSession, path: str, holding: str) -> list[str]:
    """Names of the folders in ``path`` that hold a file named ``holding``; none if it is missing."""
    fs, found = _on_file_system(spark, f"{path}/*/{holding}")
    return [status.getPath().getParent().getName() for status in fs.globStatus(found) or []]


@contextmanager
def materialized(df, purpose: str):
    """Like :func:`materialize`, for use in a ``with`` block; the folder it wrote
    is deleted when the block ends, so nothing read from it may outlive the block."""
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    try:
        yield spark.read.parquet(path)
    finally:
        delete_folder(spark, path)
