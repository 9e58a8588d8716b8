"""The game store: a ``datasets`` registry and a ``games`` table on shared storage.

Layout under the store's root folder::

    registry/v=<n>/    full snapshot of the datasets registry, version n
    manifest/v=<n>/    live game batches, version n: (path, dataset_id) pairs
    columns/v=<n>/     columns added to the games table since, version n
    games/b=<batch>/dataset_id=<id>/part-*.parquet   appended game batches

Game files are written once and never changed. A change to the store
writes a new registry or manifest version, and a version counts only once
Spark's committer has marked it complete (``_SUCCESS``), so a job that
stops midway leaves the previous version in force. Deleting a dataset
writes a manifest without its batches: its rows disappear from every later
read, in this session or a new one, without rewriting other datasets'
files and without removing any file. Superseded versions and batches are
left for a retention job run by the store's owner.

A manifest entry may also point at an existing Parquet table of games
(``attach_games``); reads then select that table's rows by dataset id, so
an existing table joins the store without a copy.

The store assumes one writer at a time. Registry and manifest are small
(one row per dataset or batch), so they are read into the Spark driver as
metadata; game rows never are.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.sources import versions
from rookline.sources.tables import DATASETS_SCHEMA, GAMES_SCHEMA

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("dataset_id", T.IntegerType()),
    T.StructField("max_id", T.LongType()),  # largest game id the batch holds
])
COLUMNS_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])


class GameStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- versions -------------------------------------------------------------
    def _latest(self, table: str) -> int | None:
        return versions.latest(self.spark, f"{self.root}/{table}")

    def _write_version(self, table: str, df: DataFrame, schema: T.StructType) -> int:
        return versions.write_next(self.spark, f"{self.root}/{table}", df, schema)

    def _read_version(self, table: str, schema: T.StructType) -> DataFrame:
        df = versions.read_latest(self.spark, f"{self.root}/{table}", schema)
        if df is None:
            raise FileNotFoundError(f"store at {self.root} has no {table}; open it first")
        return df

    # -- opening ----------------------------------------------------------------
    def open(self, registry: DataFrame | None = None, attach: str | None = None) -> "GameStore":
        """Create the registry and game tables if absent; keep existing rows.

        A new store can be seeded in the same step with registry rows and an
        existing games table to attach. Opening an existing store changes
        nothing, so running it again equals running it once.
        """
        if self._latest("registry") is None:
            initial = registry if registry is not None else self.spark.createDataFrame([], DATASETS_SCHEMA)
            self._write_version("registry", initial, DATASETS_SCHEMA)
        if self._latest("manifest") is None:
            entries = self._entries_of(attach) if attach else []
            self._write_version("manifest", self.spark.createDataFrame(entries, MANIFEST_SCHEMA), MANIFEST_SCHEMA)
        return self

    # -- reading ----------------------------------------------------------------
    def datasets(self) -> DataFrame:
        return self._read_version("registry", DATASETS_SCHEMA)

    def manifest(self) -> list[tuple[str, int | None]]:
        rows = self._read_version("manifest", MANIFEST_SCHEMA).collect()
        return [(r["path"], r["dataset_id"]) for r in rows]

    def _entries(self) -> DataFrame:
        return self._read_version("manifest", MANIFEST_SCHEMA)

    def games_schema(self) -> T.StructType:
        """The games table's columns, added ones last."""
        added = versions.read_latest(self.spark, f"{self.root}/columns", COLUMNS_SCHEMA)
        rows = [] if added is None else added.orderBy("name").collect()
        return T.StructType(GAMES_SCHEMA.fields + [T.StructField(r["name"], T.DataType.fromDDL(r["type"])) for r in rows])

    def games(self) -> DataFrame:
        """Every live game: one pruned scan per batch, unioned. Added columns are NULL in older batches."""
        schema = self.games_schema()
        by_path: dict[str, list[int | None]] = {}
        for path, dataset_id in self.manifest():
            by_path.setdefault(path, []).append(dataset_id)
        scans = []
        for path in sorted(by_path):
            ids = by_path[path]
            scans.append(self.spark.read.schema(schema).parquet(path)
                         .where(_id_filter(ids)).select(*schema.fieldNames()))
        if not scans:
            return self.spark.createDataFrame([], schema)
        return functools.reduce(DataFrame.unionByName, scans)

    def table_counts(self) -> DataFrame:
        """Rows per table: ``datasets`` and ``games``."""
        reg = self.datasets().agg(F.count("*").alias("row_count")).select(
            F.lit("datasets").alias("table_name"), "row_count")
        games = self.games().agg(F.count("*").alias("row_count")).select(
            F.lit("games").alias("table_name"), "row_count")
        return reg.unionByName(games)

    # -- registry changes -----------------------------------------------------------
    def replace_registry(self, registry: DataFrame) -> None:
        """Write a new registry version (the given rows become the registry)."""
        self._write_version("registry", registry, DATASETS_SCHEMA)

    def register(self, names: DataFrame) -> DataFrame:
        """Add one row per new name (column ``name``); existing names are skipped.

        New ids continue after the largest id, in name order; ``game_count``
        stays NULL until the games are written. Returns the new rows.
        """
        current = self.datasets()
        fresh = names.select("name").where(F.col("name").isNotNull()).distinct() \
            .join(current.select("name"), "name", "left_anti")
        # Games may be stored under ids that the registry no longer (or never) held.
        used = current.select("id").unionByName(self._entries().select(F.col("dataset_id").alias("id")))
        top = used.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        # The registry holds one row per archive month, so numbering the new
        # names in one ordered window is a tiny single-task step.
        numbered = fresh.select(
            (F.lit(top) + F.row_number().over(Window.orderBy("name"))).cast("int").alias("id"),
            "name",
            F.localtimestamp().alias("ingested_at"),
            F.lit(None).cast("long").alias("game_count"),
        )
        before = current.select("name")
        self.replace_registry(current.unionByName(numbered))
        return self.datasets().join(before, "name", "left_anti") \
            .select(*DATASETS_SCHEMA.fieldNames())

    def set_game_counts(self, ids: list[int]) -> None:
        """Record, for each given id, the number of games stored under it."""
        if not ids:
            return
        current = self.datasets()
        stored = self.games().where(F.col("dataset_id").isin(ids)) \
            .groupBy("dataset_id").agg(F.count("*").alias("stored"))
        updated = current.join(stored.withColumnRenamed("dataset_id", "id"), "id", "left").select(
            "id", "name", "ingested_at",
            F.when(F.col("id").isin(ids), F.coalesce("stored", F.lit(0))).otherwise(F.col("game_count"))
            .cast("long").alias("game_count"),
        )
        self.replace_registry(updated)

    def ids_of(self, names: list[str]) -> dict[str, int]:
        rows = self.datasets().where(F.col("name").isin(names)).select("name", "id").collect()
        return {r["name"]: r["id"] for r in rows}

    # -- game changes -------------------------------------------------------------
    def add_column(self, name: str, kind: str) -> None:
        """Add a column (``kind``: its SQL type) to the games table; one that exists stays as it is."""
        fields = self.games_schema().fields
        if name not in [field.name for field in fields]:
            added = [(field.name, field.dataType.simpleString()) for field in fields[len(GAMES_SCHEMA.fields):]]
            self._write_version("columns", self.spark.createDataFrame([*added, (name, kind)], COLUMNS_SCHEMA), COLUMNS_SCHEMA)

    def next_game_id(self) -> int:
        """One past the largest id of any live batch, read from the manifest alone."""
        top = self._entries().agg(F.max("max_id")).first()[0]
        return 1 if top is None else int(top) + 1

    def append_games(self, games: DataFrame, dataset_ids: list[int | None], tag: str | None = None) -> str:
        """Append games (with ``dataset_id`` set) as a new batch; returns its path.

        Rows get new ids unique in the store; nothing is deduplicated. Added
        columns that ``games`` lacks are NULL.
        ``dataset_ids`` lists the ids the batch may contain; ``tag`` names
        the batch so that a repeated job can see it was already appended.
        """
        base = self.next_game_id()
        name = f"{tag}-{uuid.uuid4().hex}" if tag else uuid.uuid4().hex
        path = f"{self.root}/games/b={name}"
        with_ids = games.withColumn("id", F.lit(base) + F.monotonically_increasing_id())
        with_ids.select(*[(F.col(f.name) if f.name in with_ids.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in self.games_schema().fields]) \
            .write.mode("errorifexists").partitionBy("dataset_id").parquet(path)
        # Parquet footers answer this without reading the rows.
        top = self.spark.read.schema(GAMES_SCHEMA).parquet(path).agg(F.max("id")).first()[0]
        self._add_entries([(path, i, top) for i in dataset_ids])
        return path

    def has_batch(self, tag: str) -> bool:
        marker = f"/games/b={tag}-"
        return any(marker in p for p, _ in self.manifest())

    def drop_batches(self, tag: str) -> None:
        """Remove the batches whose tag is, or begins with, ``tag``."""
        current = self._read_version("manifest", MANIFEST_SCHEMA)
        marked = F.contains("path", F.lit(f"/games/b={tag}-"))
        if not current.where(marked).isEmpty():
            self._write_version("manifest", current.where(~marked), MANIFEST_SCHEMA)

    def attach_games(self, path: str) -> None:
        """Make an existing Parquet games table part of the store, without a copy."""
        self._add_entries(self._entries_of(path))

    def _entries_of(self, path: str) -> list[tuple[str, int | None, int | None]]:
        """Manifest entries for an existing games table: one per dataset id in it."""
        rows = self.spark.read.schema(GAMES_SCHEMA).parquet(path).groupBy("dataset_id") \
            .agg(F.max("id").alias("max_id")).collect()
        return [(path, r["dataset_id"], r["max_id"]) for r in rows]

    def _add_entries(self, entries: list[tuple[str, int | None, int | None]]) -> None:
        added = self.spark.createDataFrame(entries, MANIFEST_SCHEMA)
        current = self._read_version("manifest", MANIFEST_SCHEMA)
        self._write_version("manifest", current.unionByName(added), MANIFEST_SCHEMA)

    def drop_games(self, dataset_ids: list[int | None]) -> None:
        """Remove the games of these dataset ids from the store."""
        current = self._read_version("manifest", MANIFEST_SCHEMA)
        self._write_version("manifest", current.where(~_id_filter(dataset_ids)), MANIFEST_SCHEMA)

    # -- dataset management -------------------------------------------------------
    def delete_dataset(self, name: str) -> bool:
        """Delete one dataset: first its games, then its registry row.

        An unknown name changes nothing and returns False.
        """
        ids = self.ids_of([name])
        if name not in ids:
            return False
        self.drop_games([ids[name]])
        self.replace_registry(self.datasets().where(F.col("id") != ids[name]))
        return True

    def delete_all(self) -> None:
        """Empty both tables, keeping their schemas."""
        self._write_version("manifest", self.spark.createDataFrame([], MANIFEST_SCHEMA), MANIFEST_SCHEMA)
        self.replace_registry(self.spark.createDataFrame([], DATASETS_SCHEMA))


def _id_filter(ids: list[int | None]) -> Column:
    """True for rows whose dataset_id is one of ``ids`` (None meaning NULL); never NULL."""
    known = sorted({i for i in ids if i is not None})
    cond = F.coalesce(F.col("dataset_id").isin(known), F.lit(False)) if known else F.lit(False)
    if any(i is None for i in ids):
        cond = cond | F.col("dataset_id").isNull()
    return cond
