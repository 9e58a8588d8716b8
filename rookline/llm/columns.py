"""Attach the fields of a computed struct to a table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fields(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``df`` plus the named fields of the struct ``result``.

    A column that already has one of the names is replaced, so a table that
    went through the same operator before can go through it again.
    """
    held = f"_{uuid.uuid4().hex}"
    wide = df.withColumn(held, result)
    return wide.withColumns({name: F.col(held)[name] for name in names}).drop(held)
