"""Lasting folders whose content is replaced as a whole.

New content is written beside the old and then published by an empty mark, so readers see either
the old or the new, a failed run changes nothing, and no run deletes what another one wrote.
Versions that nobody reads any more can be deleted by hand, the newest published one excepted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_MARKS = "_published"


def new_version() -> str:
    """A name that sorts behind those of all earlier versions."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def publish(spark: SparkSession, folder: str, version: str) -> None:
    """Make ``version`` the current content of ``folder``."""
    files, mark = _path(spark, f"{folder}/{_MARKS}/{version}")
    files.create(mark, False).close()


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The newest published version of ``folder``, or None."""
    files, marks = _path(spark, f"{folder}/{_MARKS}")
    if not files.exists(marks):
        return None
    return max((status.getPath().getName() for status in files.listStatus(marks)), default=None)


def current_folder(spark: SparkSession, folder: str) -> str:
    """Where the current content of ``folder`` lies; raises when nothing was published."""
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"nothing was published in {folder}")
    return f"{folder}/{version}"


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """The names of the folders in ``folder``; none when it is missing."""
    files, path = _path(spark, folder)
    if not files.exists(path):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(path) if s.isDirectory())
