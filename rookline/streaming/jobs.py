"""Structured Streaming jobs.

* :func:`opening_counts` keeps games-per-opening counts current while
  games are appended to a folder; the running counts live in the
  checkpointed state store, so a restart neither loses nor double counts.
* :func:`predict` scores prediction requests as they arrive into an
  exactly-once file sink.
* :func:`ingest_lines` ingests archive lines as they arrive into a game
  store. A record is complete once its archive's next record start has
  arrived, or once the stream has ended.

All three run with ``availableNow`` triggers here, which process
everything present and stop; with a processing-time trigger the same
queries run continuously.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.learning import scoring
from rookline.learning.model_store import ModelStore
from rookline.operators import scan
from rookline.sources import fs, versions
from rookline.sources.store import GameStore
from rookline.sources.tables import GAMES_SCHEMA, PGN_LINES_SCHEMA, PREDICTION_REQUESTS_SCHEMA

COUNTS_SCHEMA = T.StructType([T.StructField("opening", T.StringType()), T.StructField("games", T.LongType())])


def _stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None,
            files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


# -- running opening counts --------------------------------------------------------

def opening_counts(spark: SparkSession, games_folder: str, output: str, checkpoint: str,
                   glob: str | None = None, files_per_trigger: int | None = None) -> None:
    """Run the counting query until the folder is drained; counts go to ``output``."""
    games = _stream(spark, games_folder, GAMES_SCHEMA, glob, files_per_trigger)
    counts = games.groupBy("opening").agg(F.count("*").alias("games"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: each batch carries every count, so the newest
        # version is the answer and a replayed batch writes the same rows.
        versions.write_next(spark, output, batch.select("opening", "games"), COUNTS_SCHEMA, one_file=False)

    query = counts.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    df = versions.read_latest(spark, output, COUNTS_SCHEMA)
    return df if df is not None else spark.createDataFrame([], COUNTS_SCHEMA)


# -- streamed scoring --------------------------------------------------------------

def predict(spark: SparkSession, requests_folder: str, model: ModelStore, output: str, checkpoint: str,
            glob: str | None = None, files_per_trigger: int | None = None) -> None:
    """Score arriving requests into a Parquet file sink (exactly once across restarts)."""
    requests = _stream(spark, requests_folder, PREDICTION_REQUESTS_SCHEMA, glob, files_per_trigger)
    scored = scoring.predict_requests(spark, requests, model)
    query = scored.writeStream.format("parquet").option("path", output) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# -- streamed ingestion --------------------------------------------------------------

PROGRESS_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("done_before", T.LongType()),  # records starting before this line are ingested
    T.StructField("dataset_id", T.IntegerType()),  # NULL: archive skipped
    T.StructField("last_batch", T.LongType()),
    T.StructField("dirty", T.BooleanType()),  # a line arrived inside an already ingested range
    T.StructField("open_parts", T.ArrayType(T.StructType([  # staged parts with lines from done_before on
        T.StructField("path", T.StringType()), T.StructField("last_line", T.LongType())]))),
])
META_SCHEMA = T.StructType([T.StructField("start_max_id", T.IntegerType())])
STAGED_SCHEMA = T.StructType(PGN_LINES_SCHEMA.fields + [T.StructField("batch", T.LongType()),
                                                         T.StructField("attempt", T.StringType())])
OPEN_RECORDS = "stream-open"  # tag of the games that more lines may still change


class LineIngest:
    """Exactly-once ingestion of streamed archive lines into a game store.

    Each micro-batch's lines are staged under ``work/lines/batch=<id>``.
    Per archive, a progress table records the line before which every
    record has been ingested; the records between that line and the latest
    start seen are complete and are appended as one tagged game batch. A
    new line below an archive's ingested range (lines out of order) marks
    the archive to be read whole whenever the stream pauses.

    When the stream pauses, each archive's last record is taken as complete and
    its games go to a batch of their own. Progress doesn't move, so lines that
    arrive later replace that batch and the same work folder serves any number
    of runs.
    Replaying a batch after a restart finds its staged lines, its game
    batch and its progress row already written and repeats none of them.
    Archives whose dataset was registered before the stream began are
    skipped; the others are registered once, when first seen.
    """

    def __init__(self, spark: SparkSession, store: GameStore, work: str):
        self.spark, self.store, self.work = spark, store, work.rstrip("/")
        meta = versions.read_latest(spark, f"{self.work}/meta", META_SCHEMA)
        if meta is None:
            top = store.datasets().agg(F.coalesce(F.max("id"), F.lit(0)).alias("start_max_id"))
            versions.write_next(spark, f"{self.work}/meta", top, META_SCHEMA)
            meta = versions.read_latest(spark, f"{self.work}/meta", META_SCHEMA)
        self.start_max_id = meta.first()["start_max_id"]

    def staged_lines(self) -> DataFrame:
        return self.spark.read.schema(STAGED_SCHEMA).option("basePath", f"{self.work}/lines") \
            .parquet(f"{self.work}/lines")

    def _open_lines(self, parts: dict[str, list[tuple[str, int]]], archives: list[str]) -> DataFrame:
        """Staged lines of these archives, from the parts that hold lines not ingested yet."""
        paths = sorted({path for archive in archives for path, _ in parts.get(archive, [])})
        if not paths:
            return self.spark.createDataFrame([], PGN_LINES_SCHEMA)
        return self.spark.read.schema(PGN_LINES_SCHEMA).parquet(*paths).where(F.col("archive").isin(archives))

    def progress(self) -> DataFrame:
        df = versions.read_latest(self.spark, f"{self.work}/progress", PROGRESS_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], PROGRESS_SCHEMA)

    def _ids(self, archives: list[str], known: dict[str, int | None]) -> dict[str, int | None]:
        """Dataset ids of the archives; register the new ones once."""
        ids = {a: known[a] for a in archives if a in known}
        fresh = [a for a in archives if a not in known]
        if fresh:
            names = {a: a[: -len(".pgn.zst")] if a.endswith(".pgn.zst") else a for a in fresh}
            taken = self.store.ids_of(list(names.values()))
            todo = [n for n in names.values() if n not in taken]
            if todo:
                self.store.register(self.spark.createDataFrame([(n,) for n in todo], "name string"))
            now = self.store.ids_of(list(names.values()))
            for a, n in names.items():
                i = now.get(n)
                ids[a] = i if i is not None and i > self.start_max_id else None
        return ids

    def process(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.work}/lines/batch={batch_id}"
        done = [a for a in fs.list_names(self.spark, folder)
                if fs.exists(self.spark, f"{folder}/{a}/_SUCCESS")]
        if not done:
            # A new attempt folder each time: a stopped attempt is never reused.
            attempt = f"attempt={uuid.uuid4().hex}"
            batch.select(*PGN_LINES_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(f"{folder}/{attempt}")
            done = [attempt]
        self._advance(f"{folder}/{done[0]}", batch_id)

    def _late_archives(self, staged: DataFrame, batch_id: int, done: dict[str, int | None]) -> set[str]:
        """Archives that received a new line below their ingested range in this batch."""
        bounds = [(a, lo) for a, lo in done.items() if lo is not None]
        if not bounds:
            return set()
        cond = F.lit(False)
        for a, lo in bounds:
            cond = cond | ((F.col("archive") == a) & (F.col("line_no") < lo))
        late = staged.where(cond).select("archive", "line_no").distinct()
        spans = late.groupBy("archive").agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi")).collect()
        if not spans:
            return set()
        # Only earlier lines inside the late lines' span can be their twins;
        # the span filter reaches the Parquet scan.
        window = F.lit(False)
        for r in spans:
            window = window | ((F.col("archive") == r["archive"]) & F.col("line_no").between(r["lo"], r["hi"]))
        earlier = self.staged_lines().where((F.col("batch") != batch_id) & window).select("archive", "line_no")
        fresh = late.join(earlier, ["archive", "line_no"], "left_anti")
        return {r[0] for r in fresh.select("archive").distinct().collect()}

    def _advance(self, part: str, batch_id: int) -> None:
        staged = self.spark.read.schema(PGN_LINES_SCHEMA).parquet(part)
        rows = self.progress().collect()
        if rows and max(r["last_batch"] for r in rows) >= batch_id:
            return  # applied before a restart
        done = {r["archive"]: r["done_before"] for r in rows}
        known = {r["archive"]: r["dataset_id"] for r in rows}
        dirty = {r["archive"] for r in rows if r["dirty"]}
        reach = {r["archive"]: r["last"] for r in staged.groupBy("archive").agg(F.max("line_no").alias("last")).collect()}
        archives = sorted(reach)
        parts = _open_parts(rows)
        for archive, last in reach.items():
            parts.setdefault(archive, []).append((part, last))
        dirty |= self._late_archives(staged, batch_id, done)
        ids = self._ids(archives, known)
        # The latest start so far: this batch's latest, or the range already ingested.
        newest = staged.where(F.col("line").startswith(scan.RECORD_START)) \
            .groupBy("archive").agg(F.max("line_no").alias("frontier")).collect()
        frontier = {r["archive"]: max(r["frontier"], done.get(r["archive"]) or r["frontier"]) for r in newest}
        live = [a for a in archives if ids.get(a) is not None]
        upper = {a: frontier[a] for a in live if a in frontier and a not in dirty}
        tag = f"stream-{batch_id}"
        if upper and not self.store.has_batch(tag):
            self.store.drop_batches(OPEN_RECORDS)  # written anew when the stream pauses
            ranges = [(a, done.get(a), hi) for a, hi in upper.items()]
            self._append(self._open_lines(parts, sorted(upper)), ranges, ids, tag)
        for a, hi in upper.items():
            done[a] = max(hi, done.get(a) or hi)
        # Later batches read only the parts that reach beyond what is ingested, however long the stream has run.
        table = [(a, done.get(a), ids.get(a, known.get(a)), batch_id, a in dirty,
                  [(path, last) for path, last in parts.get(a, []) if done.get(a) is None or last >= done[a]])
                 for a in sorted(set(done) | set(ids) | set(known))]
        versions.write_next(self.spark, f"{self.work}/progress",
                            self.spark.createDataFrame(table, PROGRESS_SCHEMA), PROGRESS_SCHEMA)

    def _append(self, lines: DataFrame, ranges: list[tuple[str, int | None, int | None]],
                ids: dict[str, int | None], tag: str) -> None:
        """Append the games of each archive's lines from the first number up to, not including, the second."""
        wanted = F.lit(False)
        for archive, start, stop in ranges:
            inside = F.col("archive") == archive
            inside = inside if start is None else inside & (F.col("line_no") >= start)
            wanted = wanted | (inside if stop is None else inside & (F.col("line_no") < stop))
        games = scan.encoded_games(lines.where(wanted))
        pairs = [x for archive, _, _ in ranges for x in (F.lit(archive.removesuffix(".pgn.zst")), F.lit(ids[archive]))]
        tagged = games.select(F.create_map(*pairs)[F.col("dataset")].cast("int").alias("dataset_id"),
                              "result", "white_elo", "black_elo", "eco", "opening", "time_control")
        self.store.append_games(tagged, sorted({ids[archive] for archive, _, _ in ranges}), tag=tag)

    def finish(self) -> None:
        """The stream pauses: ingest every archive's last record, then record the counts.

        An archive that received lines out of order is read whole once more
        and replaces its earlier games, so the store is exact for any arrival
        order.
        """
        live = [r for r in self.progress().collect() if r["dataset_id"] is not None]
        self.store.drop_batches(OPEN_RECORDS)
        if late := [r["dataset_id"] for r in live if r["dirty"]]:
            self.store.drop_games(late)
        if live:
            ranges = [(r["archive"], None if r["dirty"] else r["done_before"], None) for r in live]
            lines = self.staged_lines().drop("batch", "attempt") if late else self._open_lines(_open_parts(live), [r["archive"] for r in live])
            self._append(lines, ranges,
                         {r["archive"]: r["dataset_id"] for r in live}, OPEN_RECORDS)
        ids = sorted({r["dataset_id"] for r in self.progress().collect() if r["dataset_id"] is not None})
        self.store.set_game_counts(ids)

    def ingested(self) -> DataFrame:
        """Per dataset ingested by the stream: games and outcome counts."""
        ids = [r["dataset_id"] for r in self.progress().collect() if r["dataset_id"] is not None]
        games = self.store.games().where(F.col("dataset_id").isin(ids))
        per = games.groupBy("dataset_id").agg(
            F.count("*").alias("games"),
            F.count_if(F.col("result") == 2).alias("white_wins"),
            F.count_if(F.col("result") == 1).alias("draws"),
            F.count_if(F.col("result") == 0).alias("black_wins"),
            F.count_if(F.col("result").isNull()).alias("null_results"),
        )
        names = self.store.datasets().select(F.col("id").alias("dataset_id"), F.col("name").alias("dataset"))
        return per.join(names, "dataset_id").select("dataset", "games", "white_wins", "draws",
                                                     "black_wins", "null_results")


def _open_parts(progress: list[Row]) -> dict[str, list[tuple[str, int]]]:
    """Of each archive, the staged parts with lines not ingested yet, and the last line number in each."""
    return {r["archive"]: [tuple(part) for part in r["open_parts"]] for r in progress}


def ingest_lines(spark: SparkSession, lines_folder: str, store: GameStore, work: str, checkpoint: str,
                 glob: str | None = None, files_per_trigger: int | None = None) -> LineIngest:
    """Run the streamed ingest until the landing folder is drained, then finish it."""
    job = LineIngest(spark, store, work)
    stream = _stream(spark, lines_folder, PGN_LINES_SCHEMA, glob, files_per_trigger)
    query = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    job.finish()
    return job
