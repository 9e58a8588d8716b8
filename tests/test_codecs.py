"""Tag codecs: fixed vectors, edge cases and round trips."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.functions import codecs
from rookline.functions.arith import rounded_ratio
from rookline.functions.registry import FEATURE_COLUMNS, KEPT_TAGS


def _map(spark, fn, values, dtype=T.StringType()):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_encode_result(spark):
    got = _map(spark, codecs.encode_result, ["0-1", "1/2-1/2", "1-0", "*", "", None, "1-0 ", "½-½"])
    assert got == [0, 1, 2, None, None, None, None, None]


def test_encode_elo(spark):
    got = _map(spark, codecs.encode_elo, ["1500", "+25", " 1500 ", "-5", "?", "1.5", "1_0", "15 00", "", None,
                                          "99999999999"])
    assert got == [1500, 25, 1500, -5, None, None, None, None, None, None, None]


def test_encode_eco(spark):
    got = _map(spark, codecs.encode_eco, ["A00", "b14", "E99", "C60", "F00", "?", "A1", "A100", " B40", "A-1",
                                          "B+5", "", None, "c6O"])
    assert got == [0, 114, 499, 260, None, None, None, None, None, None, None, None, None, None]


def test_encode_time_control(spark):
    got = _map(spark, codecs.encode_time_control,
               ["180+2", "300", "0+1", "1+2+3", "3 + 2", "600+0", "10800+180", "-", "", "180+", "+5",
                "40/7200", "1_0", "abc", None, "2147483647+1"])
    assert got == [260, 300, 40, 81, 83, 600, 18000, None, None, None, None, None, None, None, None, None]


def test_decoders(spark):
    assert _map(spark, codecs.decode_result, [0, 1, 2, 7, None], T.ShortType()) == ["0-1", "1/2-1/2", "1-0", "7", None]
    assert _map(spark, codecs.decode_eco, [5, 499, 0, 260, -1, 500, None], T.ShortType()) == \
        ["A05", "E99", "A00", "C60", None, None, None]
    assert _map(spark, codecs.decode_time_control, [29, 30, 179, 180, 599, 600, 1799, 1800, None], T.IntegerType()) == \
        ["UltraBullet", "Bullet", "Bullet", "Blitz", "Blitz", "Rapid", "Rapid", "Classical", "Unknown"]


def test_all_eco_codes_round_trip(spark):
    df = spark.range(500).select(F.col("id").cast("smallint").alias("code"))
    back = df.select("code", codecs.encode_eco(codecs.decode_eco("code")).alias("again"),
                     codecs.encode_eco(F.lower(codecs.decode_eco("code"))).alias("lower"))
    assert back.where((F.col("code") != F.col("again")) | (F.col("code") != F.col("lower"))).count() == 0


def test_result_round_trip(spark):
    got = _map(spark, lambda c: codecs.encode_result(codecs.decode_result(c)), [0, 1, 2], T.ShortType())
    assert got == [0, 1, 2]


@pytest.mark.parametrize("num,den,places,expected", [
    (7, 112, 3, 0.063), (1, 8, 2, 0.13), (-1, 8, 2, -0.13), (5, 1000, 2, 0.01), (1, 3, 3, 0.333),
    (2, 3, 3, 0.667), (0, 5, 3, 0.0), (66, 119, 3, 0.555), (1, 0, 3, None),
])
def test_rounded_ratio_halves_away_from_zero(spark, num, den, places, expected):
    got = spark.range(1).select(rounded_ratio(F.lit(num), F.lit(den), places)).first()[0]
    assert got == expected


def test_registry_names():
    assert KEPT_TAGS["WhiteElo"] == "white_elo"
    assert FEATURE_COLUMNS == ["result", "white_elo", "black_elo", "eco", "opening", "time_control"]
