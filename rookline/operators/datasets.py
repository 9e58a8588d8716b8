"""Read-only views of the dataset registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRUPTED = "corrupted"


def dataset_list(datasets: DataFrame) -> DataFrame:
    """Every registered dataset, newest name first; unfinished ones marked corrupted."""
    games = F.when(F.col("game_count").isNull(), F.lit(CORRUPTED)) \
        .otherwise(F.concat(F.col("game_count").cast("string"), F.lit(" games")))
    ingested = F.coalesce(F.date_format("ingested_at", "yyyy-MM-dd HH:mm"), F.lit(CORRUPTED))
    return datasets.select("name", games.alias("games"), ingested.alias("ingested")) \
        .orderBy(F.desc("name"))


def dataset_total(datasets: DataFrame) -> DataFrame:
    """Recorded games over all datasets, an unfinished count taken as 0."""
    return datasets.agg(F.coalesce(F.sum("game_count"), F.lit(0)).cast("long").alias("total_games"))


def stored_per_dataset(games: DataFrame) -> DataFrame:
    return games.groupBy("dataset_id").agg(F.count("*").alias("stored_games"))


def registry_with_stored(datasets: DataFrame, games: DataFrame, columns: list[str]) -> DataFrame:
    """Registry rows with the number of games stored under each id (0 if none)."""
    stored = stored_per_dataset(games).withColumnRenamed("dataset_id", "id")
    joined = datasets.join(stored, "id", "left")
    return joined.select(*columns, F.coalesce("stored_games", F.lit(0)).cast("long").alias("stored_games"))


def dataset_audit(datasets: DataFrame, games: DataFrame) -> DataFrame:
    """Recorded against stored counts per dataset id, registered or not."""
    stored = stored_per_dataset(games)
    reg = datasets.select(F.col("id").alias("dataset_id"), "name", "game_count", F.lit(True).alias("known"))
    joined = reg.join(stored, "dataset_id", "full_outer")
    stored_games = F.coalesce("stored_games", F.lit(0)).cast("long")
    status = F.when(F.col("known").isNull(), F.lit("orphan")) \
        .when(F.col("game_count").isNull(), F.lit(CORRUPTED)) \
        .when(F.col("game_count") == stored_games, F.lit("ok")) \
        .otherwise(F.lit("mismatch"))
    return joined.select("dataset_id", "name", "game_count", stored_games.alias("stored_games"),
                         status.alias("status"))
