"""Where jobs keep their tables, and small file-system helpers.

Tables live under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session; never a machine-local
temporary folder).  Listing and existence checks go through Hadoop's
FileSystem API, so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job tables: the session's checkpoint directory."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{storage_root(spark)}/tillgate/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as every machine opens it, or None where only Hadoop's FileSystem leads to it."""
    p, fs = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def files_over_tasks(groups: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``groups`` with the number ``_first`` of their first file, and over how many tasks to deal all files.

    Each group, one row, is to be written as ``_files`` files.
    """
    groups = groups.withColumn("_first", F.sum("_files").over(Window.orderBy(key)) - F.col("_files"))
    total, most = groups.agg(F.sum("_files"), F.max("_files")).first()
    tasks = max(most or 1, min(total or 1, int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return groups, tasks


def task_of(file: Column, tasks: int) -> Column:
    """The task that writes a group's ``file``, from 0; no task gets two files of one group."""
    return ((F.col("_first") + file) % tasks).cast("int")
