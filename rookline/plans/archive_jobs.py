"""Jobs that write archives: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.operators import rewrite, sampling, scan
from rookline.session import scratch_path
from rookline.sources import archives
from rookline.sources.tables import read_table

EXAMPLE_SIZE = 1000


def newest_archive(lines: DataFrame) -> str | None:
    """Name of the archive with the latest ``YYYY-MM`` before ``.pgn.zst``."""
    month = F.regexp_extract("archive", r"([0-9]{4}-[0-9]{2})\.pgn\.zst$", 1)
    row = lines.select("archive").distinct().where(month != "") \
        .orderBy(F.desc(month), F.desc("archive")).first()
    return None if row is None else row["archive"]


def export_example(spark: SparkSession, lines: DataFrame, target: str, n: int = EXAMPLE_SIZE,
                   seed: int = sampling.DEFAULT_SEED) -> str | None:
    """Write ``n`` games drawn uniformly from the newest archive as one archive.

    Returns the folder written to, holding ``example_games.pgn.zst``.
    """
    newest = newest_archive(lines)
    if newest is None:
        return None
    records = scan.scan_records(lines.where(F.col("archive") == newest))
    picked = sampling.uniform_sample(records, n, seed, identity=["dataset", "first_line_no"])
    example = picked.select(F.lit(archives.EXAMPLE_DATASET).alias("dataset"), "first_line_no", "pgn")
    archives.write_archives(example, target, ["first_line_no"], level=archives.EXPORT_LEVEL).collect()
    return target


def pgn_sample_export(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_path(spark, "example")
    export_example(spark, read_table(spark, folder, "pgn_lines"), target)
    back = archives.read_archive_lines(spark, f"{target}/{archives.EXAMPLE_DATASET}{archives.ARCHIVE_SUFFIX}")
    return scan.scan_records(back).select("pgn")


def clean_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All archives rewritten: each game once, in the month it was played; one row per distinct record."""
    return rewrite.rewrite_archives(scan.scan_records(read_table(spark, folder, "pgn_lines")), scratch_path(spark, "clean-archives"))
