"""The header tags a game keeps, and how the columns made from them are written and read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookline.functions import codecs

# Tag in an archive -> column of the games table.
KEPT_TAGS = {
    "Result": "result",
    "WhiteElo": "white_elo",
    "BlackElo": "black_elo",
    "ECO": "eco",
    "Opening": "opening",
    "TimeControl": "time_control",
}
FEATURE_COLUMNS = list(KEPT_TAGS.values())


def encode_columns(df: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, and every tag's text (in the column named for it) as its stored value."""
    return df.select(
        *keep,
        codecs.encode_result("result").alias("result"),
        codecs.encode_elo("white_elo").alias("white_elo"),
        codecs.encode_elo("black_elo").alias("black_elo"),
        codecs.encode_eco("eco").alias("eco"),
        F.col("opening").cast("string").alias("opening"),
        codecs.encode_time_control("time_control").alias("time_control"))


def decode_columns(df: DataFrame, keep_before: list[str], keep_after: list[str]) -> DataFrame:
    """Stored values as readable text, between the given columns."""
    return df.select(
        *keep_before,
        codecs.decode_result("result").alias("result"),
        F.col("white_elo").cast("string").alias("white_elo"),
        F.col("black_elo").cast("string").alias("black_elo"),
        codecs.decode_eco("eco").alias("eco"),
        "opening",
        codecs.decode_time_control("time_control").alias("time_control"),
        *keep_after)
