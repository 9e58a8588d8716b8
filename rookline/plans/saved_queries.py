"""Saved SQL queries, run by kebab-case name over the store's tables.

Every ``.sql`` file in ``saved/`` is a query; ``opening-winrates`` runs
``saved/opening_winrates.sql``. Queries see the tables ``games`` and
``datasets`` and may take named parameters (``:name`` markers), bound by
Spark SQL rather than pasted into the text.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

_FOLDER = "saved"


class UnknownQuery(KeyError):
    """No saved query has the name asked for; the message lists those there are."""


def saved_files() -> dict:
    """Name of every saved query (its file's name with hyphens) and the file."""
    files = resources.files(__package__).joinpath(_FOLDER).iterdir()
    return {file.name.removesuffix(".sql").replace("_", "-"): file for file in files if file.name.endswith(".sql")}


def query_text(name: str) -> str:
    files = saved_files()
    if name not in files:
        raise UnknownQuery(f"no saved query is called {name!r}; choose one of {', '.join(sorted(files))}")
    return files[name].read_text()


def run_saved(spark: SparkSession, games: DataFrame, datasets: DataFrame, name: str,
              params: dict | None = None) -> DataFrame:
    """Run the saved query ``name`` with ``games`` and ``datasets`` as its tables."""
    text = query_text(name)
    games.createOrReplaceTempView("games")
    datasets.createOrReplaceTempView("datasets")
    return spark.sql(text, args=params or None)


DEFAULT_QUERY = "opening-winrates"


def named_query(spark: SparkSession, folder: str, name: str = DEFAULT_QUERY) -> DataFrame:
    """Run a saved query by name over a folder's ``games`` and ``datasets`` tables."""
    from rookline.sources.tables import read_table
    return run_saved(spark, read_table(spark, folder, "games"), read_table(spark, folder, "datasets"), name)
