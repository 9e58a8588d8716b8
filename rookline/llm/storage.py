"""Intermediate tables on the shared storage that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookline.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once and read back: later steps start from its files.

    A lost executor costs no more than the tasks it ran, and unlike a
    checkpoint the table carries none of the constraints that the optimiser has
    derived for it, which in a loop would grow from round to round.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
