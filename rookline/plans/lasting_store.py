"""Keep one game store and its model over separate runs: each job opens it where the last one left it.

    python -m rookline.plans.lasting_store STORE ingest ARCHIVE...
    python -m rookline.plans.lasting_store STORE list
    python -m rookline.plans.lasting_store STORE report opening-winrates
    python -m rookline.plans.lasting_store STORE delete rated_standard_2024-03
    python -m rookline.plans.lasting_store STORE train
    python -m rookline.plans.lasting_store STORE predict REQUESTS.parquet

STORE is a folder on shared storage. It also keeps the outcome model, which every
training replaces and every prediction uses. One run at a time may change it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.learning import scoring, train
from rookline.learning.model_store import ModelStore
from rookline.operators import datasets as registry_views
from rookline.operators import ingest
from rookline.plans import saved_queries
from rookline.session import build_session, scratch_path, table_path
from rookline.sources.store import GameStore
from rookline.sources.tables import read_parquet, read_table

LIFECYCLE_MONTH = "2024-03"          # absent from the store, so it is ingested
REFRESH_MONTH = "2024-10"
UNFINISHED_MONTH = "2023-12"         # registered, though its ingest never finished
UNFINISHED_DATASET = "rated_standard_2023-12"


def open_store(spark: SparkSession, root: str) -> GameStore:
    """The store at ``root``, created empty if there is none."""
    return GameStore(spark, root).open()


def ingest_month(spark: SparkSession, root: str, month: str, lines: DataFrame) -> str:
    """Ingest one month's archive if it is there and not registered yet; returns the decision."""
    requests = spark.createDataFrame([(1, month)], "request_id long, month string")
    return ingest.ingest_requests(open_store(spark, root), requests, lines).first()["decision"]


def ingest_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Ingest archive files that aren't registered yet; the registry afterwards."""
    store = open_store(spark, root)
    ingest.ingest_archive_files(store, paths)
    return registry_views.dataset_list(store.datasets())


def delete(spark: SparkSession, root: str, name: str) -> bool:
    """Delete a dataset with its games; False if the store has none of that name."""
    return open_store(spark, root).delete_dataset(name)


def report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A saved query over the store."""
    store = open_store(spark, root)
    return saved_queries.run_saved(spark, store.games(), store.datasets(), name)


def contents(spark: SparkSession, root: str) -> DataFrame:
    """Every dataset with its recorded count, its stored games and how many of them white won."""
    store = open_store(spark, root)
    stored = store.games().groupBy("dataset_id").agg(
        F.count("*").alias("stored"), F.count_if(F.col("result") == 2).alias("won"))
    return store.datasets().join(stored, F.col("id") == F.col("dataset_id"), "left").select(
        "name", "game_count", F.coalesce("stored", F.lit(0)).alias("stored_games"), F.coalesce("won", F.lit(0)).alias("white_wins"))


def model_of(spark: SparkSession, root: str) -> ModelStore:
    """The store's outcome model."""
    return ModelStore(spark, f"{root}/model")


def train_outcomes(spark: SparkSession, root: str) -> None:
    """Train on all stored games and replace the store's model; too few games leave it as it is."""
    store = open_store(spark, root)
    train.train_model(spark, store.games(), store.datasets(), model_of(spark, root))


def predict(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Outcome probabilities from the store's model, with the number of games it was ``trained_on``."""
    model = model_of(spark, root)
    trained_on = int(model.weights()["trained_on"][0])
    return scoring.predict_requests(spark, requests, model).withColumn("trained_on", F.lit(trained_on).cast("long"))


def model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Train, ingest a month, and train again, each in a session of its own; all requests scored after each stage."""
    root = scratch_path(spark, "store")
    GameStore(spark, root).open(registry=read_table(spark, folder, "datasets"), attach=table_path(folder, "games"))
    stages = [
        lambda session: train_outcomes(session, root),
        lambda session: ingest_month(session, root, REFRESH_MONTH, read_table(session, folder, "pgn_lines")),
        lambda session: train_outcomes(session, root),
    ]
    found = None
    for number, stage in enumerate(stages, 1):
        stage(spark.newSession())
        after = predict(spark, root, read_table(spark, folder, "prediction_requests")).select(
            F.lit(number).alias("stage"), "request_id", "trained_on", *scoring.PROBABILITIES, "error")
        found = after if found is None else found.unionByName(after)
    return found


def store_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a month, be refused an unfinished one, delete that and ingest it again, each in a session of its own.

    Returns the store's datasets after each of the four stages.
    """
    root = scratch_path(spark, "store")
    GameStore(spark, root).open(registry=read_table(spark, folder, "datasets"), attach=table_path(folder, "games"))
    stages = [
        lambda session, lines: ingest_month(session, root, LIFECYCLE_MONTH, lines),
        lambda session, lines: ingest_month(session, root, UNFINISHED_MONTH, lines),
        lambda session, lines: delete(session, root, UNFINISHED_DATASET),
        lambda session, lines: ingest_month(session, root, UNFINISHED_MONTH, lines),
    ]
    found = None
    for number, stage in enumerate(stages, 1):
        session = spark.newSession()
        stage(session, read_table(session, folder, "pgn_lines"))
        # Versions and games are never rewritten, so this stays the state after the stage.
        after = contents(spark, root).select(F.lit(number).alias("stage"), "*")
        found = after if found is None else found.unionByName(after)
    return found


def half_moves_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and number of half-moves: stored games, and how many of them White won."""
    return open_store(spark, root).games().groupBy("dataset_id", "half_moves").agg(
        F.count("*").alias("games"), F.count_if(F.col("result") == 2).alias("white_wins"))


def store_add_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Add the number of half-moves to a store in use, in one session, and count by it in another."""
    root = scratch_path(spark, "store")
    GameStore(spark, root).open(registry=read_table(spark, folder, "datasets"), attach=table_path(folder, "games"))
    session = spark.newSession()
    ingest.add_half_moves(open_store(session, root), read_table(session, folder, "pgn_lines"))
    return half_moves_by_dataset(spark, root)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rookline.plans.lasting_store")
    parser.add_argument("store")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)
    jobs.add_parser("ingest").add_argument("archives", nargs="+")
    jobs.add_parser("list")
    jobs.add_parser("train")
    jobs.add_parser("predict").add_argument("requests")
    jobs.add_parser("report").add_argument("name")
    jobs.add_parser("delete").add_argument("name")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "ingest":
        ingest_files(spark, args.store, args.archives).show(1000, truncate=False)
    elif args.job == "report":
        report(spark, args.store, args.name).show(1000, truncate=False)
    elif args.job == "predict":
        predict(spark, args.store, read_parquet(spark, args.requests, "prediction_requests")).show(1000, truncate=False)
    elif args.job == "train":
        train_outcomes(spark, args.store)
    elif args.job == "delete" and not delete(spark, args.store, args.name):
        raise SystemExit(f"the store has no dataset called {args.name!r}")
    else:
        contents(spark, args.store).orderBy("name").show(1000, truncate=False)


if __name__ == "__main__":
    main()
