"""Landing-area checks over raw archive lines, before anything is ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookline.functions.registry import FEATURE_COLUMNS
from rookline.operators import scan


def _line_counts(lines: DataFrame) -> DataFrame:
    """Per archive: rows, and distinct line numbers (redelivered copies removed)."""
    return lines.groupBy("archive", "line_no").agg(F.count("*").alias("copies")) \
        .groupBy("archive").agg(F.sum("copies").alias("rows"), F.count("*").alias("lines"))


def archive_ingest_stats(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per archive: lines, records, and whether its dataset is registered or unfinished."""
    counts = _line_counts(lines)
    records = scan.header_records(lines).groupBy("dataset").agg(F.count("*").alias("records"))
    registry = datasets.select(F.col("name").alias("dataset"), F.lit(True).alias("registered"),
                               F.col("game_count").isNull().alias("corrupted")) \
        .groupBy("dataset").agg(F.max("registered").alias("registered"), F.max("corrupted").alias("corrupted"))
    out = counts.select("archive", scan.dataset_name("archive").alias("dataset"), "lines") \
        .join(records, "dataset", "left").join(registry, "dataset", "left")
    return out.select(
        "archive", "dataset", "lines",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("corrupted", F.lit(False)).alias("corrupted"),
    )


def ingest_quality_report(lines: DataFrame) -> DataFrame:
    """Per archive: records, redelivered lines, and records losing each feature."""
    games = scan.encoded_games(lines)
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FEATURE_COLUMNS]
    all_null = F.count_if(F.greatest(*[F.col(c).isNotNull() for c in FEATURE_COLUMNS]) == F.lit(False))
    per = games.groupBy("dataset").agg(F.count("*").alias("records"), *nulls, all_null.alias("all_null"))
    counts = _line_counts(lines).select(
        scan.dataset_name("archive").alias("dataset"),
        (F.col("rows") - F.col("lines")).alias("repeated_lines"))
    out = counts.join(per, "dataset", "left")
    cols = ["records", "repeated_lines"] + [f"null_{c}" for c in FEATURE_COLUMNS] + ["all_null"]
    return out.select("dataset", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def duplicate_records(records: DataFrame) -> DataFrame:
    """Record texts occurring more than once, with their first occurrence.

    Texts are told apart by their SHA-256, so one pass does and no text is
    shuffled to be compared.
    """
    first = F.min(F.struct("dataset", "first_line_no"))
    grouped = records.groupBy(F.sha2("pgn", 256).alias("digest")).agg(first.alias("first"), F.count("*").alias("copies")) \
        .where(F.col("copies") > 1)
    return grouped.select(F.col("first.dataset").alias("dataset"),
                          F.col("first.first_line_no").alias("first_line_no"), "copies")


def late_games_by_archive(lines: DataFrame) -> DataFrame:
    """Per archive: records dated before the archive's month (late arrivals).

    The game date is the ``UTCDate`` tag (``YYYY.MM.DD``), else ``Date``;
    the archive month is the ``YYYY-MM`` in its name. Records without a
    readable date are counted apart.
    """
    records = scan.header_records(lines, extra_tags=["UTCDate", "Date"])
    header = scan.header_block(F.col("pgn"))
    raw = F.coalesce(scan.tag_value(header, "UTCDate"), scan.tag_value(header, "Date"))
    played = F.try_to_date(F.when(raw.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"), raw), "yyyy.MM.dd")
    month = F.try_to_date(F.concat(F.regexp_extract("dataset", r"([0-9]{4}-[0-9]{2})$", 1), F.lit("-01")),
                          "yyyy-MM-dd")
    dated = records.select("dataset", played.alias("played"), month.alias("month"))
    return dated.groupBy("dataset").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("played") < F.col("month")).alias("late_records"),
        F.count_if(F.col("played").isNull()).alias("undated_records"),
        F.min("played").alias("earliest"),
        F.max("played").alias("latest"),
    )
