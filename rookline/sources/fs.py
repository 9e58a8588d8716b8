"""Small file-system helpers over Hadoop's FileSystem API.

They work the same on a local disk, HDFS or an object store, because
they go through the session's Hadoop configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that a path or pattern names, in order."""
    fs, p = _fs(spark, pattern)
    return sorted(str(s.getPath()) for s in fs.globStatus(p) or [])


def state(spark: SparkSession, path: str) -> str:
    """Changes whenever files are added to or removed from ``path``, or it is written anew."""
    fs, p = _fs(spark, path)
    held = fs.getContentSummary(p)
    return f"{held.getFileCount()}:{held.getLength()}:{fs.getFileStatus(p).getModificationTime()}"


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
