"""Where jobs keep the files they make: the shared checkpoint folder of the session.

Jobs that write intermediate or side output (prediction logs, saved models, stream checkpoints,
round-trip folders) place it under the folder the cluster names in ``spark.checkpoint.dir``, so
every executor can reach it and a lost executor does not lose it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder named by the session's checkpoint setting.

    Looks at the checkpoint folder set on the context first, then at the
    ``spark.checkpoint.dir`` setting. Raises when neither is set, rather than falling back to a
    machine-local folder that other executors cannot see.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a fresh, not yet existing path under the scratch root for one run's output."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing directory on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def folder_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number of files at ``path``, their bytes and the time of the last change, from the file system alone."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return int(summary.getFileCount()), int(summary.getLength()), int(fs.getFileStatus(hpath).getModificationTime())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern on its file system (driver-side listing, no job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return [] if found is None else [str(st.getPath().toString()) for st in found]


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create an empty ``_COMPLETE`` marker in ``folder`` once everything in it is written."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_COMPLETE")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, False).close()


def new_version(store: str) -> str:
    """A new path in the folder ``store``. Names go by time, so the newest version sorts last."""
    return f"{store.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, store: str) -> str | None:
    """Path of the newest complete version in ``store``, or None when there is none."""
    marks = glob_paths(spark, f"{store.rstrip('/')}/*/_COMPLETE")
    return max((m.rsplit("/", 1)[0] for m in marks), default=None)
