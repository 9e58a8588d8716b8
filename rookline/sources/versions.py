"""Versioned small tables: each change writes ``<base>/v=<n>/`` and the latest wins.

A version counts once Spark's committer has written its ``_SUCCESS``
marker, so a job that stops while writing leaves the previous version in
force. Nothing is ever removed; older versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.sources import fs

_PREFIX = "v="
_SUCCESS = "_SUCCESS"


def versions(spark: SparkSession, base: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, base):
        if name.startswith(_PREFIX) and fs.exists(spark, f"{base}/{name}/{_SUCCESS}"):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def latest(spark: SparkSession, base: str) -> int | None:
    found = versions(spark, base)
    return found[-1] if found else None


def version_path(base: str, version: int) -> str:
    return f"{base}/{_PREFIX}{version:08d}"


def _highest_started(spark: SparkSession, base: str) -> int:
    numbers = [int(n[len(_PREFIX):]) for n in fs.list_names(spark, base) if n.startswith(_PREFIX)]
    return max(numbers, default=0)


def write_next(spark: SparkSession, base: str, df: DataFrame, schema: T.StructType, one_file: bool = True) -> int:
    """Write ``df`` (cast to ``schema``) as the next version of ``base``.

    The number follows every version folder ever started, so a write that
    stopped midway is never reused or overwritten. ``one_file=False`` keeps the
    partitions of ``df``, for tables that grow with the data.
    """
    version = _highest_started(spark, base) + 1
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    (rows.coalesce(1) if one_file else rows).write.mode("errorifexists").parquet(version_path(base, version))
    return version


def read_latest(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame | None:
    current = latest(spark, base)
    if current is None:
        return None
    return spark.read.schema(schema).parquet(version_path(base, current))
