"""Jobs over whole game records, moves and players' names included: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookline.operators import moves, scan
from rookline.sources.tables import read_table


def game_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every half-move of the archives, with clock times and engine evaluations."""
    return moves.half_moves(scan.scan_records(read_table(spark, folder, "pgn_lines")))


def opening_explorer(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of common opening moves, with how often each was played and how it ended."""
    return moves.common_openings_tree(spark, scan.scan_records(read_table(spark, folder, "pgn_lines")))


def move_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How accurately every player plays by the engine evaluations in the archives."""
    return moves.move_accuracy(scan.scan_records(read_table(spark, folder, "pgn_lines")))


def player_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's record over all archives."""
    return moves.player_records(read_table(spark, folder, "pgn_lines"))
