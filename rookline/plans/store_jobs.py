"""Store-changing jobs over a folder of tables: each takes ``(spark, folder)``.

Each job opens a new store under the session's shared checkpoint folder,
seeds it with the folder's ``datasets`` (copied) and ``games`` (attached
in place, not copied), applies its change, and returns the store's state
afterwards. The folder itself is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.operators import datasets as registry_views
from rookline.operators import ingest, scan
from rookline.session import scratch_path, table_path
from rookline.sources.store import GameStore
from rookline.sources.tables import read_table

DELETE_NAME = "rated_standard_2022-06"
COUNT_NAME = "rated_standard_2023-12"
APPEND_ARCHIVE = "rated_standard_2024-01.pgn.zst"
APPEND_DATASET_ID = 900


def seeded_store(spark: SparkSession, folder: str) -> GameStore:
    """A new store holding the folder's registry and games."""
    return GameStore(spark, scratch_path(spark, "store")).open(
        registry=read_table(spark, folder, "datasets"), attach=table_path(folder, "games"))


def _registry_summary(store: GameStore) -> DataFrame:
    return registry_views.registry_with_stored(store.datasets(), store.games(),
                                               ["name", "game_count"])


def tables_init(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder)
    reopened = GameStore(spark, store.root).open().open()
    return reopened.table_counts()


def dataset_delete(spark: SparkSession, folder: str, name: str = DELETE_NAME) -> DataFrame:
    store = seeded_store(spark, folder)
    store.delete_dataset(name)
    reopened = GameStore(spark, store.root).open()
    return registry_views.registry_with_stored(reopened.datasets(), reopened.games(),
                                               ["id", "name", "game_count"])


def dataset_delete_all(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder)
    store.delete_all()
    return GameStore(spark, store.root).open().table_counts()


def dataset_game_count(spark: SparkSession, folder: str, name: str = COUNT_NAME) -> DataFrame:
    store = seeded_store(spark, folder)
    ids = store.ids_of([name])
    store.set_game_counts(list(ids.values()))
    return store.datasets()


def ingest_guard(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.decide_requests(read_table(spark, folder, "ingest_requests"),
                                  read_table(spark, folder, "datasets"),
                                  ingest.available_archives(read_table(spark, folder, "pgn_lines")))


def dataset_register(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder)
    decisions = ingest.decide_requests(read_table(spark, folder, "ingest_requests"), store.datasets(),
                                       ingest.available_archives(read_table(spark, folder, "pgn_lines")))
    names = ingest.accepted_names(decisions)
    if names:
        store.register(spark.createDataFrame([(n,) for n in names], "name string"))
    return store.datasets()


def games_append(spark: SparkSession, folder: str, archive: str = APPEND_ARCHIVE,
                 dataset_id: int = APPEND_DATASET_ID) -> DataFrame:
    store = seeded_store(spark, folder)
    lines = read_table(spark, folder, "pgn_lines").where(F.col("archive") == archive)
    games = scan.encoded_games(lines).select(F.lit(dataset_id).cast("int").alias("dataset_id"),
                                             "result", "white_elo", "black_elo", "eco", "opening",
                                             "time_control")
    store.append_games(games, [dataset_id])
    return store.games().groupBy("dataset_id").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("result") == 2).alias("white_wins"),
        F.count_if(F.col("result").isNull()).alias("null_results"),
    )


def ingest_archives(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder)
    ingest.ingest_requests(store, read_table(spark, folder, "ingest_requests"),
                           read_table(spark, folder, "pgn_lines"))
    return _registry_summary(store)


def ingest_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every landing archive not registered yet, without a request table."""
    store = seeded_store(spark, folder)
    ingest.ingest_new_archives(store, read_table(spark, folder, "pgn_lines"))
    return _registry_summary(store)


def ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder)
    ingest.restart_unfinished(store, read_table(spark, folder, "pgn_lines"))
    return _registry_summary(store)


def store_refresh_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder)
    ingest.refresh_from_archives(store, read_table(spark, folder, "pgn_lines"))
    return _registry_summary(store)
