"""Streaming jobs over a folder of tables: each takes ``(spark, folder)``.

The table is the stream's source, whether it is one file or a folder of
files; state, checkpoints and outputs go under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookline.learning import scoring
from rookline.plans.model_jobs import model_for
from rookline.session import scratch_path, table_path
from rookline.sources import fs
from rookline.sources.store import GameStore
from rookline.sources.tables import read_table
from rookline.streaming import jobs


def _source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a table from, and the file name to look for if the table is a single file in it."""
    table = table_path(folder, name)
    return (table, None) if fs.is_folder(spark, table) else (folder, f"{name}.parquet")


def opening_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_path(spark, "opening-counts")
    source, glob = _source(spark, folder, "games")
    jobs.opening_counts(spark, source, f"{work}/counts", f"{work}/checkpoint", glob=glob)
    return jobs.current_counts(spark, f"{work}/counts")


def predict_stream(spark: SparkSession, folder: str) -> DataFrame:
    model = model_for(spark, folder)
    work = scratch_path(spark, "predict-stream")
    source, glob = _source(spark, folder, "prediction_requests")
    jobs.predict(spark, source, model, f"{work}/predictions", f"{work}/checkpoint", glob=glob)
    return spark.read.schema(scoring.PREDICTIONS_SCHEMA).parquet(f"{work}/predictions")


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_path(spark, "ingest-stream")
    store = GameStore(spark, f"{work}/store").open()
    store.replace_registry(read_table(spark, folder, "datasets"))
    source, glob = _source(spark, folder, "pgn_lines")
    job = jobs.ingest_lines(spark, source, store, f"{work}/state", f"{work}/checkpoint", glob=glob)
    return job.ingested()
