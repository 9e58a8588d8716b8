"""Compressed archives: writing then reading keeps every record, in order."""

import os
import tempfile

import zstandard
from pyspark.sql import functions as F

from rookline.operators import scan
from rookline.plans import archive_jobs
from rookline.sources import archives
from rookline.sources.tables import read_table


def test_write_then_read_keeps_records(spark, sf_tiny):
    lines = read_table(spark, sf_tiny, "pgn_lines")
    records = scan.scan_records(lines)
    folder = tempfile.mkdtemp(prefix="archives-", dir="/tmp")
    written = archives.write_archives(records, folder, ["first_line_no"]).collect()
    assert sum(r["records"] for r in written) == records.count()
    back = scan.scan_records(archives.read_archive_lines(spark, f"{folder}/*.pgn.zst"))
    a = records.select("dataset", "pgn")
    b = back.select("dataset", "pgn")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Order within each archive is kept: record order follows line order.
    ordered = [r["pgn"] for r in back.where(F.col("dataset") == written[0]["dataset"])
               .orderBy("first_line_no").collect()]
    expected = [r["pgn"] for r in records.where(F.col("dataset") == written[0]["dataset"])
                .orderBy("first_line_no").collect()]
    assert ordered == expected


def test_archive_is_plain_zstd(spark):
    # Made-up records for the test.
    df = spark.createDataFrame([("m", 1, '[Event "a"]\n\n1. e4 1-0'), ("m", 2, '[Event "b"]\n\n1. d4 0-1')],
                               "dataset string, k int, pgn string")
    folder = tempfile.mkdtemp(prefix="zst-", dir="/tmp")
    archives.write_archives(df, folder, ["k"]).collect()
    with open(os.path.join(folder, "m.pgn.zst"), "rb") as f:
        text = zstandard.ZstdDecompressor().stream_reader(f).read().decode()
    assert text == '[Event "a"]\n\n1. e4 1-0\n\n[Event "b"]\n\n1. d4 0-1\n\n'


def test_example_export(spark, sf_tiny):
    lines = read_table(spark, sf_tiny, "pgn_lines")
    newest = archive_jobs.newest_archive(lines)
    assert newest == "rated_standard_2024-12.pgn.zst"
    target = tempfile.mkdtemp(prefix="example-", dir="/tmp")
    archive_jobs.export_example(spark, lines, target, n=5)
    back = scan.scan_records(archives.read_archive_lines(spark, f"{target}/example_games.pgn.zst"))
    source = scan.scan_records(lines.where(F.col("archive") == newest)).select("pgn")
    got = back.select("pgn")
    assert got.count() == 5 and got.exceptAll(source).count() == 0


def test_restaged_archives_scan_the_same(spark, sf_tiny):
    lines = read_table(spark, sf_tiny, "pgn_lines")
    records = scan.scan_records(lines)
    folder = tempfile.mkdtemp(prefix="restage-", dir="/tmp")
    archives.write_archives(records, f"{folder}/zst", ["first_line_no"]).collect()
    restaged = archives.restage_archives(spark, f"{folder}/zst/*.pgn.zst", f"{folder}/lines", lines_per_part=500)
    assert restaged.rdd.getNumPartitions() > 1
    direct = scan.scan_records(archives.read_archive_lines(spark, f"{folder}/zst/*.pgn.zst"))
    again = scan.scan_records(restaged)
    assert sorted(direct.collect()) == sorted(again.collect())


def test_only_line_feeds_end_lines(spark, tmp_path):
    """A bare carriage return stays in its line, and bytes that aren't UTF-8 are replaced (text made up)."""
    path = str(tmp_path / "rated_standard_2030-01.pgn.zst")
    with open(path, "wb") as file:
        file.write(zstandard.ZstdCompressor().compress(b"A\rB\nC\xffD\n"))
    got = archives.read_archive_lines(spark, path).orderBy("line_no").collect()
    assert [r["line"] for r in got] == ["A\rB", "C\ufffdD"]


# Made-up games: blank lines and stray text before the first one, line ends of two kinds, a broken byte,
# a record start inside a move comment, and two equal games.
ODD_ARCHIVE = (b'\n\nstray text\n[White "nobody"]\n[Event "a"]\r\n[Result "1-0"]\r\n[Opening "Caf\xff"]\r\n\r\n1. e4 {see [Event "x"]} 1-0\r\n\r\n'
               b'[Event "b"]\n[EventDate "?"]\n\n1. d4 0-1\n\n\n[Event "b"]\n[EventDate "?"]\n\n1. d4 0-1')


def test_records_from_files_equal_records_from_lines(spark, tmp_path):
    for name, content in (("m-1", ODD_ARCHIVE), ("m-2", b""), ("m-3", b"\n \n"), ("m-4", ODD_ARCHIVE[len(b"\n\nstray text\n[White \"nobody\"]\n"):])):
        (tmp_path / f"{name}.pgn.zst").write_bytes(zstandard.ZstdCompressor().compress(content))
    pattern = f"{tmp_path}/*.pgn.zst"
    direct = archives.read_archive_records(spark, pattern)
    from_lines = scan.scan_records(archives.read_archive_lines(spark, pattern))
    assert sorted((r["dataset"], r["pgn"]) for r in direct.collect()) == sorted((r["dataset"], r["pgn"]) for r in from_lines.collect())
    assert direct.count() == 7 and "Exchange" not in direct._jdf.queryExecution().executedPlan().toString()
    assert archives.read_archive_records(spark, f"{tmp_path}/none*").isEmpty()


def test_tasks_compress_parts_of_one_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "ROWS_PER_FRAME", 100)
    rows = spark.range(1000).select(F.when(F.col("id") < 900, "large").otherwise("small").alias("dataset"), "id",
                                    F.format_string('[Event "%d"]', "id").alias("pgn"))
    written = {r["dataset"]: r["records"] for r in archives.write_archives(rows.repartition(7), str(tmp_path), ["id"]).collect()}
    assert written == {"large": 900, "small": 100}
    data = (tmp_path / "large.pgn.zst").read_bytes()
    assert data.count(zstandard.FRAME_HEADER) > 5
    text = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read().decode()
    assert text == "".join(f'[Event "{i}"]\n\n' for i in range(900))
    assert archives.read_archive_records(spark, f"{tmp_path}/large.pgn.zst").count() == 900
