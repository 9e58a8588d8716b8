"""Rewrite archives so that every game stands once, in its own month and in order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookline.operators import scan
from rookline.sources import archives

ROW_BITS = 33  # of monotonically_increasing_id: the row's number within its partition
SET_APART = "set-apart"


def played_on(pgn: Column | str) -> Column:
    """Text of the record's ``UTCDate`` if it is a real date written ``YYYY.MM.DD``, else NULL."""
    raw = scan.tag_value(scan.header_block(pgn), "UTCDate")
    iso = F.when(raw.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"), F.replace(raw, F.lit("."), F.lit("-")))
    return F.when(iso.try_cast("date").isNotNull(), iso)


def rewrite_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write each distinct ``pgn`` to the archive of the month it was played in, under ``folder``.

    Archives are ordered by date, then ``UTCTime`` (absent first), then text.
    Records that don't open with an event tag or have no real ``UTCDate`` go to
    the Parquet folder ``set-apart`` instead. Returns one row per distinct text:
    ``pgn``, its ``month`` (``YYYY-MM``) and its ``position`` in that archive, from 1;
    both are NULL for records set apart.

    A month is not sorted in one task: ranges of the whole order are sorted on
    their own, and a row's position is its place in its range plus the rows of its
    month in earlier ranges.
    """
    spark = records.sparkSession
    day = F.when(F.col("pgn").startswith(archives.RECORD_START), played_on("pgn"))
    order = ["day", "time", "pgn"]
    texts = records.select("pgn").distinct() \
        .select("pgn", day.alias("day"), scan.tag_value(scan.header_block("pgn"), "UTCTime").alias("time"))
    texts.repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("pgn", F.substring("day", 1, 7).alias("month"), F.monotonically_increasing_id().alias("place")) \
        .write.parquet(f"{folder}/ordered")
    ordered = spark.read.schema("pgn string, month string, place long").parquet(f"{folder}/ordered") \
        .withColumn("range", F.shiftright("place", ROW_BITS))

    earlier = Window.partitionBy("month").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.where("month is not null").groupBy("month", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows")) \
        .select("month", "range", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # At most one row per month and one per range.
    placed = ordered.join(F.broadcast(starts), ["month", "range"], "left").select("pgn", "month", (F.col("place") + F.col("shift")).alias("position"))

    dated = placed.where("month is not null").select(archives.dataset_for_month(F.col("month")).alias("dataset"), "position", "pgn")
    archives.write_archives(dated, f"{folder}/archives", ["position"]).collect()  # a row per archive
    placed.where("month is null").select("pgn").write.parquet(f"{folder}/{SET_APART}")
    return placed
