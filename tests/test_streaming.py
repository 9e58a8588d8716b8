"""Streaming jobs: results over the whole input equal the batch jobs, across restarts."""

import tempfile

from pyspark.sql import functions as F

from rookline.operators import analytics, scan
from rookline.sources.store import GameStore
from rookline.sources.tables import read_table
from rookline.streaming import jobs


def _split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, one part per write, so each arrives on its own."""
    pieces = df.withColumn("_part", F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(parts)))
    for i in range(parts):
        pieces.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_opening_counts_survive_restart(spark, sf_tiny):
    games = read_table(spark, sf_tiny, "games")
    work = tempfile.mkdtemp(prefix="counts-", dir="/tmp")
    landing = f"{work}/landing"
    first, second = games.where(F.col("id") % 2 == 0), games.where(F.col("id") % 2 == 1)
    _split_into_files(first, landing, 2, ["id"])
    jobs.opening_counts(spark, landing, f"{work}/out", f"{work}/ckpt", files_per_trigger=1)
    _split_into_files(second, landing, 2, ["id"])
    jobs.opening_counts(spark, landing, f"{work}/out", f"{work}/ckpt", files_per_trigger=1)
    got = sorted(jobs.current_counts(spark, f"{work}/out").collect(), key=lambda r: (r[0] is None, r[0] or ""))
    want = sorted(analytics.opening_counts(games).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    assert got == want


def test_line_ingest_survives_restart(spark, sf_tiny):
    lines = read_table(spark, sf_tiny, "pgn_lines")
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    landing = f"{work}/landing"
    store = GameStore(spark, f"{work}/store").open()
    registry = read_table(spark, sf_tiny, "datasets")
    store.replace_registry(registry)
    # Lines arrive out of order: by line-number ranges, later ranges first.
    late = lines.where(F.col("line_no") >= 100)
    early = lines.where(F.col("line_no") < 100)
    late.coalesce(1).write.mode("append").parquet(landing)
    job = jobs.LineIngest(spark, store, f"{work}/state")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    q = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", f"{work}/ckpt") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    early.coalesce(1).write.mode("append").parquet(landing)
    restarted = jobs.ingest_lines(spark, landing, store, f"{work}/state", f"{work}/ckpt", files_per_trigger=1)
    got = {r["dataset"]: (r["games"], r["white_wins"], r["null_results"]) for r in restarted.ingested().collect()}

    registered = {r["name"] for r in registry.collect()}
    enc = scan.encoded_games(lines).where(~F.col("dataset").isin(sorted(registered)))
    want = {r["dataset"]: (r["games"], r["w"], r["n"]) for r in enc.groupBy("dataset").agg(
        F.count("*").alias("games"), F.count_if(F.col("result") == 2).alias("w"),
        F.count_if(F.col("result").isNull()).alias("n")).collect()}
    assert got == want
    ids = store.games().select("id")
    assert ids.count() == ids.distinct().count()


def test_line_ingest_goes_on_after_a_pause(spark, sf_tiny):
    """A second run gets a new archive, and more lines for an old one, into the same store."""
    lines = read_table(spark, sf_tiny, "pgn_lines")
    old, new = [r[0] for r in lines.select("archive").distinct().orderBy("archive").limit(2).collect()]
    middle = lines.where(F.col("archive") == old).agg((F.max("line_no") / 2).cast("long")).first()[0]
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    landing = f"{work}/landing"
    store = GameStore(spark, f"{work}/store").open()
    early = (F.col("archive") == old) & (F.col("line_no") <= middle)
    late = (F.col("archive") == new) | ((F.col("archive") == old) & (F.col("line_no") > middle))
    for part in (early, late):
        lines.where(part).coalesce(1).write.mode("append").parquet(landing)
        job = jobs.ingest_lines(spark, landing, store, f"{work}/state", f"{work}/ckpt")
    columns = ["result", "white_elo", "black_elo", "eco", "opening", "time_control"]
    want = scan.encoded_games(lines.where(F.col("archive").isin(old, new))).select(*columns)
    got = store.games().select(*columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    assert {r["game_count"] for r in store.datasets().collect()} == {r["games"] for r in job.ingested().collect()}


def test_a_batch_reads_only_parts_with_open_records(spark, tmp_path):
    """Games made up for the test: one more arrives with each batch, and every batch leaves one record open."""
    store = GameStore(spark, str(tmp_path / "store")).open()
    job = jobs.LineIngest(spark, store, str(tmp_path / "state"))
    for batch in range(4):
        rows = [("m.pgn.zst", batch * 10 + i, line) for i, line in enumerate(['[Event "x"]', '[Result "1-0"]', "", "1. e4 1-0"])]
        job.process(spark.createDataFrame(rows, "archive string, line_no long, line string"), batch)
        row = job.progress().first()
        assert row["done_before"] == batch * 10 and [part["last_line"] for part in row["open_parts"]] == [batch * 10 + 3]
    job.finish()
    assert store.games().where("result = 2").count() == 4
