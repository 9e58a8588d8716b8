"""Ingestion: decide requests, register datasets, encode and append games.

The order of steps is what keeps the store consistent when a job stops:
a dataset is registered (with a NULL count) before any of its games are
written, its games are appended as one committed batch, and only then is
its ``game_count`` set. A registered dataset whose count is still NULL is
therefore an unfinished ingest, which :func:`restart_unfinished` repairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookline.operators import moves, scan
from rookline.sources import fs
from rookline.sources.archives import archive_for_dataset, dataset_for_month, dataset_of_file, read_archive_records
from rookline.sources.store import GameStore

MISSING, REGISTERED, ACCEPTED = "missing", "registered", "accepted"


def available_archives(lines: DataFrame) -> DataFrame:
    """Archive names present in the landing lines (one row per archive)."""
    return lines.select("archive").distinct()


def decide_requests(requests: DataFrame, datasets: DataFrame, archives: DataFrame) -> DataFrame:
    """One decision per request: ``missing``, ``registered`` or ``accepted``.

    Both lookup sides hold one row per archive month, so the joins are
    small; the request table itself may be any size.
    """
    asked = requests.select("request_id", "month", dataset_for_month(F.col("month")).alias("dataset"))
    present = archives.select(F.col("archive").alias("wanted"), F.lit(True).alias("present"))
    known = datasets.select(F.col("name").alias("dataset"), F.lit(True).alias("known")).distinct()
    joined = asked.join(present, archive_for_dataset(F.col("dataset")) == F.col("wanted"), "left") \
        .join(known, "dataset", "left")
    decision = F.when(F.col("dataset").isNull() | F.col("present").isNull(), F.lit(MISSING)) \
        .when(F.col("known").isNotNull(), F.lit(REGISTERED)) \
        .otherwise(F.lit(ACCEPTED))
    return joined.select("request_id", "month", "dataset", decision.alias("decision"))


def accepted_names(decisions: DataFrame) -> list[str]:
    """Distinct accepted dataset names (at most one per archive month)."""
    rows = decisions.where(F.col("decision") == ACCEPTED).select("dataset").distinct().collect()
    return sorted(r["dataset"] for r in rows)


def games_of_archives(lines: DataFrame, id_by_name: dict[str, int]) -> DataFrame:
    """Encoded games of the named datasets' archives, tagged with their ids.

    The archive filter reaches the Parquet scan; the name-to-id lookup is a
    literal map with one entry per archive month, so no join is needed.
    """
    archives = [n + ".pgn.zst" for n in id_by_name]
    chosen = lines.where(F.col("archive").isin(archives))
    return _with_ids(scan.encoded_games(chosen).drop("first_line_no"), id_by_name)


def _with_ids(games: DataFrame, id_by_name: dict[str, int]) -> DataFrame:
    """``games`` with a ``dataset_id`` in place of the ``dataset`` name."""
    ids = F.create_map(*[F.lit(x) for pair in sorted(id_by_name.items()) for x in pair])
    return games.withColumn("dataset_id", F.try_element_at(ids, F.col("dataset")).cast("int")).drop("dataset")


def ingest_archive_files(store: GameStore, paths: list[str] | str) -> list[str]:
    """Ingest compressed archive files whose datasets aren't registered yet; returns their names.

    Records go from the files to the games table without a shuffle.
    """
    names = {dataset_of_file(file): file for path in ([paths] if isinstance(paths, str) else paths)
             for file in fs.matching(store.spark, path)}
    known = store.ids_of(sorted(names))
    fresh = sorted(set(names) - set(known))
    if fresh:
        store.register(store.spark.createDataFrame([(n,) for n in fresh], "name string"))
        ids = store.ids_of(fresh)
        games = scan.encode_records(read_archive_records(store.spark, [names[n] for n in fresh]), ["dataset"])
        store.append_games(_with_ids(games, ids), sorted(ids.values()))
        store.set_game_counts(sorted(ids.values()))
    return fresh


def ingest_datasets(store: GameStore, lines: DataFrame, id_by_name: dict[str, int]) -> None:
    """Append the archives' games under the given ids, then record their counts."""
    if not id_by_name:
        return
    store.append_games(games_of_archives(lines, id_by_name), sorted(id_by_name.values()))
    store.set_game_counts(sorted(id_by_name.values()))


def ingest_requests(store: GameStore, requests: DataFrame, lines: DataFrame) -> DataFrame:
    """The whole ingest job; returns the request decisions.

    Refused requests change nothing. Several requests for one accepted
    archive ingest it once.
    """
    # The decisions read the registry version current at this point, so
    # they stay the same after registration writes a newer one.
    decisions = decide_requests(requests, store.datasets(), available_archives(lines))
    names = accepted_names(decisions)
    if names:
        names_df = store.spark.createDataFrame([(n,) for n in names], "name string")
        store.register(names_df)
        ingest_datasets(store, lines, store.ids_of(names))
    return decisions


def ingest_new_archives(store: GameStore, lines: DataFrame) -> list[str]:
    """Ingest every archive in the landing lines whose dataset is not registered yet.

    Returns the ingested dataset names.
    """
    present = available_archives(lines).select(F.regexp_replace("archive", r"\.pgn\.zst$", "").alias("name"))
    fresh = present.join(store.datasets().select("name"), "name", "left_anti")
    names = sorted(r["name"] for r in fresh.collect())
    if names:
        store.register(store.spark.createDataFrame([(n,) for n in names], "name string"))
        ingest_datasets(store, lines, store.ids_of(names))
    return names


def restart_unfinished(store: GameStore, lines: DataFrame) -> list[str]:
    """Re-ingest every unfinished dataset whose archive is present.

    Its partial games are removed first, then it is ingested again under
    the same id and its count set. Running it again finds nothing to do.
    Returns the restarted dataset names.
    """
    unfinished = store.datasets().where(F.col("game_count").isNull()).select("name", "id")
    present = available_archives(lines).select(F.regexp_replace("archive", r"\.pgn\.zst$", "").alias("name"))
    todo = {r["name"]: r["id"] for r in unfinished.join(present, "name").collect()}
    if todo:
        store.drop_games(sorted(todo.values()))
        ingest_datasets(store, lines, todo)
    return sorted(todo)


def refresh_from_archives(store: GameStore, lines: DataFrame) -> list[str]:
    """Make every archive a dataset, replacing stored games of the same name.

    Existing names keep their ids; new names get new ones. Datasets with no
    archive are untouched. Safe to run again. Returns the refreshed names.
    """
    present = available_archives(lines).select(F.regexp_replace("archive", r"\.pgn\.zst$", "").alias("name"))
    names = sorted(r["name"] for r in present.collect())
    if not names:
        return []
    existing = store.ids_of(names)
    if existing:
        store.drop_games(sorted(existing.values()))
    fresh = [n for n in names if n not in existing]
    if fresh:
        store.register(store.spark.createDataFrame([(n,) for n in fresh], "name string"))
    ingest_datasets(store, lines, store.ids_of(names))
    return names


def add_half_moves(store: GameStore, lines: DataFrame) -> list[int]:
    """Give the store's games a column ``half_moves``, filled wherever their archive is still there.

    The games of each registered dataset whose archive has lines are replaced by
    all records of that archive. Other games keep their values and have NULL. Safe
    to run again. Returns the ids of the replaced datasets.
    """
    store.add_column("half_moves", "int")
    archive = archive_for_dataset(F.col("name"))
    present = store.datasets().select("id", "name", archive.alias("archive")) \
        .join(lines.select("archive").distinct(), "archive").select("id", "name", "archive").collect()  # a row per dataset
    ids = sorted(row["id"] for row in present)
    if ids:
        wanted = store.spark.createDataFrame([(row["name"], row["id"]) for row in present], "dataset string, dataset_id int")
        records = scan.scan_records(lines.where(F.col("archive").isin(sorted({row["archive"] for row in present}))))
        games = scan.encode_records(moves.with_half_move_count(records), ["dataset", "half_moves"]).join(F.broadcast(wanted), "dataset")
        store.drop_games(ids)
        store.append_games(games.drop("dataset"), ids)
        store.set_game_counts(ids)
    return ids
