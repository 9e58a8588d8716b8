"""Game store and ingestion: the integration behaviours, deletes and crash recovery."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rookline.operators import ingest, scan
from rookline.sources.store import GameStore
from rookline.sources.tables import DATASETS_SCHEMA, INGEST_REQUESTS_SCHEMA, read_table


@pytest.fixture()
def store(spark):
    return GameStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp")).open()


def _requests(spark, months):
    import datetime
    now = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame([(i + 1, m, now) for i, m in enumerate(months)], INGEST_REQUESTS_SCHEMA)


def test_open_is_idempotent_and_found_again(spark, store):
    GameStore(spark, store.root).open().open()
    counts = {r["table_name"]: r["row_count"] for r in GameStore(spark, store.root).table_counts().collect()}
    assert counts == {"datasets": 0, "games": 0}
    assert store.datasets().schema == DATASETS_SCHEMA


def test_ingest_flow(spark, store, sf_tiny):
    lines = read_table(spark, sf_tiny, "pgn_lines")
    decisions = ingest.ingest_requests(store, _requests(spark, ["2024-01", "2024-01", "2031-01", None]), lines)
    got = {r["request_id"]: r["decision"] for r in decisions.collect()}
    assert got == {1: "accepted", 2: "accepted", 3: "missing", 4: "missing"}
    reg = store.datasets().collect()
    assert [r["name"] for r in reg] == ["rated_standard_2024-01"]
    expected = scan.encoded_games(lines.where(F.col("archive") == "rated_standard_2024-01.pgn.zst")).count()
    assert reg[0]["game_count"] == expected == store.games().count()
    # A repeat is refused and changes nothing.
    again = ingest.ingest_requests(store, _requests(spark, ["2024-01"]), lines)
    assert again.first()["decision"] == "registered"
    assert store.games().count() == expected
    ids = [r["id"] for r in store.games().select("id").collect()]
    assert len(ids) == len(set(ids))
    sample = store.games().limit(10).collect()
    assert all(r["dataset_id"] == reg[0]["id"] for r in sample)


def test_delete_then_reopen(spark, store, sf_tiny):
    store.replace_registry(read_table(spark, sf_tiny, "datasets"))
    store.attach_games(f"{sf_tiny}/games.parquet")
    before = store.games().count()
    victim = store.games().where(F.col("dataset_id") == 7).count()
    assert store.delete_dataset("rated_standard_2022-06")
    assert not store.delete_dataset("no_such_dataset")
    reopened = GameStore(spark, store.root).open()
    assert reopened.games().count() == before - victim
    assert reopened.datasets().where(F.col("name") == "rated_standard_2022-06").count() == 0
    reopened.delete_all()
    again = GameStore(spark, store.root).open()
    assert again.games().count() == 0 and again.datasets().count() == 0
    assert again.games().schema.fieldNames()[0] == "id"


def test_unfinished_ingest_is_restarted(spark, store, sf_tiny):
    lines = read_table(spark, sf_tiny, "pgn_lines")
    names = spark.createDataFrame([("rated_standard_2024-02",)], "name string")
    new = store.register(names).first()
    # Simulate a crash after part of the games were written: count stays NULL.
    partial = ingest.games_of_archives(lines, {"rated_standard_2024-02": new["id"]}).limit(3)
    store.append_games(partial, [new["id"]])
    assert store.datasets().first()["game_count"] is None
    assert ingest.restart_unfinished(store, lines) == ["rated_standard_2024-02"]
    full = scan.encoded_games(lines.where(F.col("archive") == "rated_standard_2024-02.pgn.zst")).count()
    assert store.datasets().first()["game_count"] == full == store.games().count()
    assert ingest.restart_unfinished(store, lines) == []


def test_refresh_keeps_ids(spark, store, sf_tiny):
    lines = read_table(spark, sf_tiny, "pgn_lines")
    store.replace_registry(read_table(spark, sf_tiny, "datasets"))
    store.attach_games(f"{sf_tiny}/games.parquet")
    old_id = store.ids_of(["rated_standard_2023-12"])["rated_standard_2023-12"]
    ingest.refresh_from_archives(store, lines)
    ingest.refresh_from_archives(store, lines)
    assert store.ids_of(["rated_standard_2023-12"])["rated_standard_2023-12"] == old_id
    per = {r["dataset_id"]: r["count"] for r in store.games().groupBy("dataset_id").count().collect()}
    for row in store.datasets().where(F.col("name").startswith("rated_standard_2024")).collect():
        assert per[row["id"]] == row["game_count"]


def test_new_ids_are_above_those_of_orphan_games(spark, sf_tiny, tmp_path):
    """Games stored under an id that the registry lacks don't join a new dataset."""
    store = GameStore(spark, str(tmp_path / "store")).open()
    orphan = read_table(spark, sf_tiny, "games").limit(1).drop("id").withColumn("dataset_id", F.lit(7))
    store.append_games(orphan, [7])
    added = store.register(spark.createDataFrame([("rated_standard_2030-01",)], "name string")).first()
    assert added["id"] == 8
