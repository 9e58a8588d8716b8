"""Monthly PGN archives on shared storage: naming, reading and writing.

An archive is one zstd-compressed UTF-8 PGN file per month, named
``rated_standard_YYYY-MM.pgn.zst``. Its dataset name is the file name
without ``.pgn.zst``; a request for month ``example`` names the example
sample ``example_games``.

Ingestion takes game records straight from the files. Reading lines turns them into the same ``(archive, line_no, line)``
table the record scan works on. A zstd file cannot be split, so each file
is decoded by one task in order, and the task's increasing row ids give
the lines' order within their file. Parallelism comes from the many
archives of an ingest; a single huge month can be restaged once as many
parts.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.functions import codecs
from rookline.session import scratch_path
from rookline.sources import fs
from rookline.sources.tables import PGN_LINES_SCHEMA

# Archive naming: file prefix, file ending, and the example sample's names.
ARCHIVE_PREFIX = "rated_standard_"
ARCHIVE_SUFFIX = ".pgn.zst"
EXAMPLE_MONTH = "example"
EXAMPLE_DATASET = "example_games"

EXPORT_LEVEL = 20  # zstd level for exported example archives
RENDER_LEVEL = 3   # zstd level for bulk archive rendering
ROWS_PER_FRAME = 1 << 18  # compressed by one task, about
COPY_BYTES = 1 << 22

RECORD_START = "[Event "  # a line that begins so opens a game record


def dataset_for_month(month: Column) -> Column:
    """Dataset name a month request asks for; NULL for a NULL month."""
    return F.when(month.isNull(), F.lit(None).cast("string")) \
        .when(month == EXAMPLE_MONTH, F.lit(EXAMPLE_DATASET)) \
        .otherwise(F.concat(F.lit(ARCHIVE_PREFIX), month))


def archive_for_dataset(dataset: Column) -> Column:
    return F.concat(dataset, F.lit(ARCHIVE_SUFFIX))


def read_archive_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Archive files as ``(archive, line_no, line)`` rows, in file order.

    Only a line feed ends a line. Bytes that aren't UTF-8 become U+FFFD.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(paths, lineSep="\n")
    return raw.select(
        F.col("_metadata.file_name").alias("archive"),
        F.monotonically_increasing_id().alias("line_no"),
        F.make_valid_utf8("value").alias("line"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in PGN_LINES_SCHEMA.fields])


def read_archive_records(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Game records straight from archive files: ``(dataset, record_no, pgn)``, in file order.

    The reader itself splits the text where a line begins with ``[Event ``, so no
    line becomes a row and nothing is shuffled. Text before a file's first record
    is a record too; blank ones are left out. Only a line feed ends a line, and
    bytes that aren't UTF-8 become U+FFFD. ``paths`` may hold patterns.
    """
    files = [file for path in ([paths] if isinstance(paths, str) else paths) for file in fs.matching(spark, path)]
    found = [_file_records(spark, file) for file in files]
    if not found:
        return spark.createDataFrame([], "dataset string, record_no long, pgn string")
    return functools.reduce(DataFrame.unionAll, found)


def _file_records(spark: SparkSession, file: str) -> DataFrame:
    raw = spark.read.schema("value string").text(file, lineSep="\n" + RECORD_START)
    # A compressed file is read by one task, which numbers its rows from 0 in the lower 33 bits.
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    text = F.make_valid_utf8("value")
    whole = F.when(F.col("record_no") == 0, text).otherwise(F.concat(F.lit(RECORD_START), text))
    return raw.select("value", number.alias("record_no")).select(
        F.lit(dataset_of_file(file)).alias("dataset"), "record_no",
        codecs.strip_ws(F.replace(whole, F.lit("\r\n"), F.lit("\n"))).alias("pgn")).where("pgn <> ''")


def dataset_of_file(file: str) -> str:
    return file.rsplit("/", 1)[-1].removesuffix(ARCHIVE_SUFFIX)


def _filesystem(folder: str):
    """The file system of a shared folder, and the folder's path there."""
    import pyarrow.fs as pafs

    where = urlparse(folder)
    return (pafs.LocalFileSystem(), where.path) if where.scheme in ("", "file") else pafs.FileSystem.from_uri(folder)


def _frame_writer(folder: str, level: int):
    """Compresses the records of a task into one frame for each of its datasets, as files under ``folder``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        filesystem, base = _filesystem(folder)
        filesystem.create_dir(base, recursive=True)
        part, frames, sink, writer = TaskContext.get().partitionId(), [], None, None
        for batch in batches:
            for dataset, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                if dataset is None:
                    raise ValueError("a record without a dataset name cannot be written to an archive")
                if not frames or frames[-1]["dataset"] != dataset:
                    if writer:
                        writer.close()
                        sink.close()
                    # A task that runs again writes files of its own; only those it reports are joined.
                    frames.append({"dataset": dataset, "part": part, "frame": f"{base}/{uuid.uuid4().hex}", "records": 0})
                    sink = filesystem.open_output_stream(frames[-1]["frame"], compression=None)
                    writer = zstandard.ZstdCompressor(level=level).stream_writer(sink, closefd=False)
                writer.write(content.as_buffer())
                frames[-1]["records"] += 1
        if writer:
            writer.close()
            sink.close()
        yield pa.RecordBatch.from_pylist(frames, pa.schema([
            ("dataset", pa.string()), ("part", pa.int32()), ("frame", pa.string()), ("records", pa.int64())]))

    return write


def _frame_joiner(frames: str, folder: str):
    """Joins the frames of each dataset, in order, into its archive."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, _ = _filesystem(frames)
        target, base = _filesystem(folder)
        target.create_dir(base, recursive=True)
        rows = pd.concat([*batches, pd.DataFrame(columns=["dataset", "part", "frame", "records"])])
        out = []
        for dataset, own in rows.groupby("dataset", sort=True):
            path = f"{base}/{dataset}{ARCHIVE_SUFFIX}"
            with target.open_output_stream(path, compression=None) as archive:
                for frame in own.sort_values("part")["frame"]:
                    with source.open_input_stream(frame, compression=None) as held:
                        while chunk := held.read(COPY_BYTES):
                            archive.write(chunk)
            out.append((dataset, path, int(own["records"].sum())))
        yield pd.DataFrame(out, columns=["dataset", "path", "records"])

    return join


def write_contents(contents: DataFrame, folder: str, order_by: list[str], level: int = RENDER_LEVEL) -> DataFrame:
    """Write one ``<dataset>.pgn.zst`` per dataset under ``folder`` from rows of bytes (``dataset``, ``content``).

    The bytes follow one another in ``order_by`` order. Tasks compress ranges of
    that order, each as a frame of its own, and only the compressed frames of an
    archive meet in one task, which joins them. Returns one row per written
    archive with its number of rows (the write happens when that result is
    computed).
    """
    spark = contents.sparkSession
    frames, tasks = scratch_path(spark, "archive-frames"), contents.count() // ROWS_PER_FRAME + 1
    return contents.repartitionByRange(tasks, "dataset", *order_by).sortWithinPartitions("dataset", *order_by) \
        .select("dataset", "content").mapInArrow(_frame_writer(frames, level), "dataset string, part int, frame string, records long") \
        .repartition("dataset").mapInPandas(_frame_joiner(frames, folder), "dataset string, path string, records long")


def write_archives(records: DataFrame, folder: str, order_by: list[str], level: int = RENDER_LEVEL) -> DataFrame:
    """Write the ``pgn`` of each record, followed by a blank line, to its dataset's archive (see :func:`write_contents`)."""
    content = F.encode(F.concat("pgn", F.lit("\n\n")), "UTF-8")
    return write_contents(records.select("dataset", *order_by, content.alias("content")), folder, order_by, level)


LINES_PER_PART = 1 << 22  # about 4 million lines per restaged file


def restage_archives(spark: SparkSession, paths: list[str] | str, target: str,
                     lines_per_part: int = LINES_PER_PART) -> DataFrame:
    """Decode archives once into a Parquet lines table that later jobs read in parallel.

    A zstd file is decoded by one task; every later scan of the restaged
    table splits into many. Lines are range-partitioned by
    ``(archive, line_no)``, so each part holds a contiguous stretch of one
    archive and Parquet statistics prune line-number filters. Returns the
    restaged table.
    """
    lines = read_archive_lines(spark, paths)
    total = lines.count()
    parts = max(1, -(-total // lines_per_part))
    lines.repartitionByRange(parts, "archive", "line_no").sortWithinPartitions("archive", "line_no") \
        .write.mode("errorifexists").parquet(target)
    return spark.read.schema(PGN_LINES_SCHEMA).parquet(target)
