"""Fixed schemas of every table the library reads or writes.

Schemas are declared, never inferred, so a scan of a malformed or empty
folder still yields the expected columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rookline.session import table_path

PGN_LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

GAMES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("result", T.ShortType()),
    T.StructField("white_elo", T.IntegerType()),
    T.StructField("black_elo", T.IntegerType()),
    T.StructField("eco", T.ShortType()),
    T.StructField("opening", T.StringType()),
    T.StructField("time_control", T.IntegerType()),
    T.StructField("dataset_id", T.IntegerType()),
])

DATASETS_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("game_count", T.LongType()),
])

INGEST_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

PREDICTION_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("white_elo", T.IntegerType()),
    T.StructField("black_elo", T.IntegerType()),
    T.StructField("eco", T.StringType()),
    T.StructField("time_control", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "pgn_lines": PGN_LINES_SCHEMA,
    "games": GAMES_SCHEMA,
    "datasets": DATASETS_SCHEMA,
    "ingest_requests": INGEST_REQUESTS_SCHEMA,
    "prediction_requests": PREDICTION_REQUESTS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read any Parquet path holding one of the known tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
