"""Split archive lines into game records and extract their header tags.

Input is a table of archive lines ``(archive, line_no, line)``. A record
starts at every line beginning with ``[Event `` and runs to the line
before the next start; lines before an archive's first start form one
record too.

Assigning lines to records is a running maximum of start positions, which
a window over a whole archive would compute in a single task. Instead each
archive is cut into fixed blocks of line numbers:

1. a small per-block table (one row per block) holds each block's first
   start and the latest start of all earlier blocks;
2. before any shuffle, every line is tagged with the block where its
   record starts: its own block, or, for lines that precede their block's
   first start, the block of the record still open at the edge;
3. the lines are hash-partitioned once by ``(archive, record block)``;
   inside each partition a window finds the latest start at or before each
   line, drops redelivered copies, and the records are gathered in place.

So the text moves through exactly one shuffle, every record is whole in
one partition, and a hot archive spreads over as many tasks as it has
blocks. The block table is broadcast when its row count is within a fixed
bound; beyond it, Spark joins it by shuffle instead. When some block holds
many redelivered copies of its lines, copies are dropped with a map-side
partial aggregation before the main shuffle, so a storm of copies cannot
land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookline.functions import codecs
from rookline.functions.registry import KEPT_TAGS, encode_columns
from rookline.session import checkpoint_root
from rookline.sources.archives import RECORD_START

# Line numbers per block: 2**18 lines bound the sort inside one window
# partition while keeping the per-block table small.
BLOCK_BITS = 18
# Largest block table broadcast to every task (about 40 bytes a row).
MAX_BROADCAST_BLOCKS = 2_000_000
# Above this many rows per distinct line in a block, copies are dropped
# before the main shuffle (at the price of one more shuffle).
MAX_COPY_RATIO = 3.0
# Record block of lines that precede every start of their archive.
PREAMBLE_BLOCK = -1

ARCHIVE_SUFFIX = r"\.pgn\.zst$"
# Placeholder for a line that can neither end a header block nor be a kept tag.
OTHER_LINE = "~"

def _tag_line_pattern(tags: list[str]) -> str:
    """A line holding one of ``tags`` once surrounding white space is set aside;
    anchored at the start, so move lines fail on their first character."""
    return "(?s)^\\s*\\[(" + "|".join(tags) + ") \".*\"\\]\\s*$"


_KEPT_TAG_LINE = _tag_line_pattern([*KEPT_TAGS])
_BLANK_LINE = "^\\s*$"


def dataset_name(archive: Column | str) -> Column:
    """Archive file name without its ``.pgn.zst`` ending."""
    c = F.col(archive) if isinstance(archive, str) else archive
    return F.regexp_replace(c, ARCHIVE_SUFFIX, "")


def clean_lines(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Drop a trailing carriage return, flag record starts and assign blocks."""
    raw = F.col("line")
    line = F.when(raw.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(raw)
    return lines.select(
        "archive", "line_no", line.alias("line"),
    ).withColumn("is_start", F.col("line").startswith(RECORD_START)) \
     .withColumn("block", F.shiftright(F.col("line_no"), block_bits))


def header_view(lines: DataFrame, extra_tags: list[str] | None = None) -> DataFrame:
    """Keep only what the header parser can see.

    Kept-tag lines and blank lines stay verbatim; every other line (moves,
    other tags, garbage) becomes a one-character placeholder. Record
    boundaries, emptiness and header blocks are unchanged, but the moves,
    the bulk of the bytes, never reach a shuffle.
    """
    pattern = _tag_line_pattern([*KEPT_TAGS, *extra_tags]) if extra_tags else _KEPT_TAG_LINE
    keep = F.col("line").rlike(pattern) | F.col("line").rlike(_BLANK_LINE)
    return lines.withColumn("line", F.when(keep, F.col("line")).otherwise(F.lit(OTHER_LINE)))


def _assign_records(lines: DataFrame, block_bits: int) -> DataFrame:
    """Attach ``group`` (the record's block) and ``record_start`` to each line, copies dropped."""
    start_pos = F.when(F.col("is_start"), F.col("line_no"))

    # One row per (archive, block): its first start and the latest start of
    # every earlier block. Partial aggregation keeps this shuffle tiny.
    # Checkpointed (to the shared checkpoint folder): the table is read for its
    # size and by the join, and must not cost a second pass over the lines.
    checkpoint_root(lines.sparkSession)
    counted = lines.groupBy("archive", "block").agg(
        F.min(start_pos).alias("first_start"), F.max(start_pos).alias("last_start"),
        F.count("*").alias("rows"), F.approx_count_distinct("line_no", 0.05).alias("distinct_lines")) \
        .checkpoint(eager=True)
    earlier = Window.partitionBy("archive").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.select("archive", "block", "first_start",
                            F.max("last_start").over(earlier).alias("carry"))
    size = counted.agg(F.count("*").alias("blocks"),
                       F.max(F.col("rows") / F.greatest(F.col("distinct_lines"), F.lit(1))).alias("copies")).first()
    side = F.broadcast(blocks) if size["blocks"] <= MAX_BROADCAST_BLOCKS else blocks

    tail = F.col("first_start").isNull() | (F.col("line_no") < F.col("first_start"))
    group = F.when(~tail, F.col("block")) \
        .when(F.col("carry").isNotNull(), F.shiftright(F.col("carry"), block_bits)) \
        .otherwise(F.lit(PREAMBLE_BLOCK).cast("long"))
    tagged = lines.join(side, ["archive", "block"], "left") \
        .select("archive", "line_no", "line", "is_start", group.alias("group"))
    if (size["copies"] or 0) > MAX_COPY_RATIO:
        # Many redelivered copies in some block: drop them map-side first,
        # so no copy storm reaches a single task of the main shuffle.
        tagged = tagged.dropDuplicates(["archive", "group", "line_no"])

    # The one shuffle of the lines. Ordered by line number, a record's tail
    # lines from later blocks follow the lines of its own block, so the
    # running maximum of starts is the record's start; a redelivered copy
    # is the row right after its twin.
    in_group = Window.partitionBy("archive", "group").orderBy("line_no")
    upto_here = in_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tagged.repartition("archive", "group").select(
        "archive", "group", "line_no", "line",
        F.max(start_pos).over(upto_here).alias("record_start"),
        F.lag("line_no").over(in_group).alias("_prev"),
    ).where(F.col("_prev").isNull() | (F.col("_prev") != F.col("line_no"))).drop("_prev")


def _gather(assigned: DataFrame) -> DataFrame:
    """Group lines into records inside their partition (no further shuffle)."""
    records = assigned.groupBy("archive", "group", "record_start").agg(
        F.min("line_no").alias("first_line_no"),
        F.collect_list(F.struct("line_no", "line")).alias("parts"),
    )
    text = F.array_join(F.transform(F.sort_array("parts"), lambda p: p["line"]), "\n")
    return records.select(
        dataset_name("archive").alias("dataset"),
        "first_line_no",
        codecs.strip_ws(text).alias("pgn"),
    ).where(F.col("pgn") != "")


def scan_records(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Full game records: ``(dataset, first_line_no, pgn)``."""
    return _gather(_assign_records(clean_lines(lines, block_bits), block_bits))


def header_records(lines: DataFrame, block_bits: int = BLOCK_BITS,
                   extra_tags: list[str] | None = None) -> DataFrame:
    """Records reduced to what header parsing needs (see :func:`header_view`)."""
    return _gather(_assign_records(header_view(clean_lines(lines, block_bits), extra_tags), block_bits))


def header_block(pgn: Column | str) -> Column:
    """The record's lines up to its first empty line."""
    c = F.col(pgn) if isinstance(pgn, str) else pgn
    return F.get(F.split(c, "\n\n", 2), 0)


def tag_value(header: Column, tag: str) -> Column:
    """Raw value of the last ``[Tag "Value"]`` line, NULL when absent.

    The value is everything between the first and last double quote of the
    line, verbatim. Only ``\\n`` ends a line (flag ``d``), so other control
    characters inside a value cannot split it.
    """
    pattern = "(?md)^\\[" + tag + " \"(.*)\"\\]$"
    return F.try_element_at(F.regexp_extract_all(header, F.lit(pattern), 1), F.lit(-1))


def parse_headers(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Raw text of the six kept tags of every record, one column per feature."""
    keys = keys if keys is not None else ["dataset", "first_line_no"]
    header = header_block(F.col("pgn"))
    return records.select(*keys, *[tag_value(header, tag).alias(column) for tag, column in KEPT_TAGS.items()])


def encode_records(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Typed games from records: tags parsed, then every registry encoder applied."""
    keys = keys if keys is not None else ["dataset", "first_line_no"]
    return encode_columns(parse_headers(records, keys), keys)


def parsed_games(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Raw tag text per record, computed from the light header view."""
    return parse_headers(header_records(lines, block_bits))


def encoded_games(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Encoded games per record, keyed by ``(dataset, first_line_no)``."""
    return encode_records(header_records(lines, block_bits))
