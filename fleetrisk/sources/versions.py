"""Stored tables and models that are replaced as a whole.

Every write goes to a folder of its own, ``<path>/version=<number>``, which counts
only once it is marked as complete. Readers take the newest complete version, so a
write that breaks off leaves the previous one in use, and whoever still reads an
older version isn't disturbed. Versions are never removed here.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession

COMPLETE = "_COMPLETE"
_PREFIX = "version="


def storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of ``path``, or None if it has none."""
    fs, place = storage(spark, path)
    if not fs.exists(place) or not fs.getFileStatus(place).isDirectory():
        return None
    found = [s.getPath() for s in fs.listStatus(place) if s.getPath().getName().startswith(_PREFIX)]
    for folder in sorted(found, key=lambda p: int(p.getName().removeprefix(_PREFIX)), reverse=True):
        if fs.exists(storage(spark, f"{folder.toString()}/{COMPLETE}")[1]):
            return folder.toString()
    return None


def new_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version of ``path``, numbered by the time."""
    newest = current_version(spark, path)
    last = int(newest.rsplit(_PREFIX, 1)[1]) if newest else 0
    return f"{path}/{_PREFIX}{max(time.time_ns(), last + 1)}"


def complete_version(spark: SparkSession, folder: str) -> None:
    """Put a version that was written in full in use."""
    fs, marker = storage(spark, f"{folder}/{COMPLETE}")
    fs.create(marker).close()


def restore_version(spark: SparkSession, folder: str) -> str:
    """Put an older version back in use by copying it as the newest one; returns the copy's folder. Meant for small ones such as models."""
    fs, place = storage(spark, folder)
    target = new_version(spark, folder.rstrip("/").rsplit("/", 1)[0])
    fs.mkdirs(storage(spark, target)[1])
    for part in fs.listStatus(place):
        name = part.getPath().getName()
        if name != COMPLETE:
            copied = storage(spark, f"{target}/{name}")[1]
            spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part.getPath(), fs, copied, False, spark.sparkContext._jsc.hadoopConfiguration())
    complete_version(spark, target)
    return target
