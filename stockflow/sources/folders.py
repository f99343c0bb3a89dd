"""Looking into folders of any file system Spark can reach, and claiming names there."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Entry(NamedTuple):
    name: str
    is_dir: bool


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def children(spark: SparkSession, path: str) -> list[Entry] | None:
    """What lies directly in a folder, without looking further down; None if there is no such folder."""
    files, where = _file_system(spark, path)
    if not files.exists(where):
        return None
    return [Entry(status.getPath().getName(), status.isDirectory()) for status in files.listStatus(where)]


def create_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists, so that of several callers one succeeds."""
    files, where = _file_system(spark, path)
    if files.getScheme() == "file":
        # Hadoop looks and creates in two steps on local disks; the operating system does it in one.
        local = Path(files.makeQualified(where).toUri().getPath())
        local.parent.mkdir(parents=True, exist_ok=True)
        try:
            local.touch(exist_ok=False)
        except FileExistsError:
            return False
        return True
    try:
        files.create(where, False).close()
    except Py4JJavaError:
        if files.exists(where):
            return False
        raise
    return True
