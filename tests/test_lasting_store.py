"""One store used by several runs."""

import pytest
import zstandard
from pyspark.sql import functions as F
from rookline.operators import scan
from rookline.plans import lasting_store
from rookline.sources.tables import read_table


def test_a_later_session_finds_what_earlier_ones_left(spark, tmp_path):
    root = str(tmp_path / "store")
    for month in ("2030-01", "2030-02"):  # made-up games
        game = f'[Event "{month}"]\n[Result "1-0"]\n[Opening "Test"]\n\n1. e4 1-0\n\n'.encode()
        (tmp_path / f"rated_standard_{month}.pgn.zst").write_bytes(zstandard.ZstdCompressor().compress(game * 101))
    pattern = f"{tmp_path}/*.pgn.zst"
    lasting_store.ingest_files(spark.newSession(), root, [pattern])
    lasting_store.ingest_files(spark.newSession(), root, [pattern])  # already registered: nothing happens
    assert lasting_store.report(spark.newSession(), root, "opening-winrates").first()["opening"] == "Test"
    assert lasting_store.delete(spark.newSession(), root, "rated_standard_2030-01")
    assert not lasting_store.delete(spark.newSession(), root, "rated_standard_2030-01")
    assert [tuple(r) for r in lasting_store.contents(spark.newSession(), root).collect()] == [("rated_standard_2030-02", 101, 101, 101)]


def test_lifecycle_changes_only_what_each_stage_names(spark, sf_tiny):
    found = lasting_store.store_lifecycle(spark, sf_tiny)
    assert found.columns == ["stage", "name", "game_count", "stored_games", "white_wins"]
    stages = {n: {r["name"]: tuple(r)[2:] for r in found.where(F.col("stage") == n).collect()} for n in (1, 2, 3, 4)}
    before = {r["name"]: r["game_count"] for r in read_table(spark, sf_tiny, "datasets").collect()}
    games = scan.encoded_games(read_table(spark, sf_tiny, "pgn_lines")).groupBy("dataset").agg(
        F.count("*").alias("n"), F.count_if(F.col("result") == 2).alias("won"))
    want = {r["dataset"]: (r["n"], r["n"], r["won"]) for r in games.collect()}
    march, december = "rated_standard_2024-03", "rated_standard_2023-12"
    assert stages[1].pop(march) == want[march] and {n: x[0] for n, x in stages[1].items()} == before
    stages[1][march] = want[march]
    assert stages[2] == stages[1] and stages[1][december][0] is None
    assert stages[3] == {n: x for n, x in stages[1].items() if n != december}
    assert stages[4] == stages[3] | {december: want[december]}
