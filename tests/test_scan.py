"""Record scan and header parsing, against a brute-force reading of the lines."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rookline.functions.registry import FEATURE_COLUMNS
from rookline.operators import scan
from rookline.sources.tables import PGN_LINES_SCHEMA, read_table

from oracle import assert_same_rows

# Made-up archive lines for the test: a blank preamble, a game with comments
# in its moves, a repeated WhiteElo tag, escaped quotes, an [EventDate tag,
# a truncated game, garbage after a game and a carriage-return line.
LINES = [
    "", "",
    '[Event "Rated Blitz game"]', '[EventDate "2024.01.01"]', '[Result "1-0"]', '[WhiteElo "1500"]',
    '[WhiteElo "1510"]', '[BlackElo "1490"]', '[ECO "C60"]', '[Opening "Ruy Lopez: \\"Fried\\" Line"]',
    '[TimeControl "180+2"]', "", '1. e4 { [%clk 0:03:00] } [Result "0-1"] e5 1-0', "",
    '[Event "Truncated"]', '[Result "*"]',
    '[Event "Third"]', '[Result "0-1"]\r', '[ECO "b14"]', "", "1. d4 0-1", "", "garbage line", "",
]


def _lines_df(spark, rows=None, archive="rated_standard_2024-01.pgn.zst"):
    rows = rows if rows is not None else LINES
    data = [(archive, i + 1, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, PGN_LINES_SCHEMA)


def test_records_split_on_event_space_only(spark):
    recs = sorted(scan.scan_records(_lines_df(spark)).collect(), key=lambda r: r["first_line_no"])
    assert [r["first_line_no"] for r in recs] == [3, 15, 17]
    assert recs[0]["dataset"] == "rated_standard_2024-01"
    assert recs[0]["pgn"].startswith('[Event "Rated Blitz game"]\n[EventDate')
    assert recs[0]["pgn"].endswith("1-0")
    assert recs[2]["pgn"].endswith("garbage line")
    assert "\r" not in recs[2]["pgn"]


@pytest.mark.parametrize("bits", [1, 2, 3, 18])
def test_block_size_does_not_change_records(spark, bits):
    expected = scan.scan_records(_lines_df(spark), block_bits=18).collect()
    assert sorted(scan.scan_records(_lines_df(spark), block_bits=bits).collect()) == sorted(expected)


def test_redelivered_lines_count_once(spark):
    df = _lines_df(spark)
    doubled = df.unionByName(df.where(F.col("line_no").between(4, 12)))
    assert sorted(scan.scan_records(doubled).collect()) == sorted(scan.scan_records(df).collect())


def test_headers(spark):
    got = {r["first_line_no"]: r for r in scan.parsed_games(_lines_df(spark)).collect()}
    first = got[3]
    assert first["result"] == "1-0"  # the move text's [Result ...] is not a tag
    assert first["white_elo"] == "1510"  # last tag wins
    assert first["opening"] == 'Ruy Lopez: \\"Fried\\" Line'  # escapes kept verbatim
    assert first["time_control"] == "180+2"
    assert got[15]["result"] == "*" and got[15]["eco"] is None
    assert got[17]["result"] == "0-1" and got[17]["eco"] == "b14"


def test_header_view_matches_full_text(spark, sf_small):
    lines = read_table(spark, sf_small, "pgn_lines")
    full = scan.parse_headers(scan.scan_records(lines))
    light = scan.parsed_games(lines)
    assert full.exceptAll(light).count() == 0 and light.exceptAll(full).count() == 0


def test_garbage_record_is_all_null(spark):
    # Made-up garbage text with no tag lines.
    rows = ["this is not a game", "at all"]
    got = scan.encoded_games(_lines_df(spark, rows)).collect()
    assert len(got) == 1 and all(got[0][c] is None for c in FEATURE_COLUMNS)


def test_encoded_vectors(spark):
    # Games made up for the test: all tags, an odd time control, and most tags absent.
    rows = [
        '[Event "Club evening"]', '[Result "1/2-1/2"]', '[WhiteElo "1701"]', '[BlackElo "1688"]', '[ECO "D37"]',
        '[Opening "Queen\'s Gambit"]', '[TimeControl "900+10"]', "", "1. d4 d5 1/2-1/2", "",
        '[Event "Simul"]', '[Result "1-0"]', '[WhiteElo "2410"]', '[BlackElo "?"]', '[ECO "e99"]',
        '[Opening "King\'s Indian"]', '[TimeControl "3000000000+-50000000"]', "", "1. d4 Nf6 1-0", "",
        '[Event "Blitz"]', '[Result "0-1"]', "", "1. g4 0-1",
    ]
    got = sorted(scan.encoded_games(_lines_df(spark, rows)).collect(), key=lambda r: r["first_line_no"])
    assert [(r["result"], r["white_elo"], r["black_elo"], r["eco"], r["time_control"]) for r in got] == [
        (1, 1701, 1688, 337, 1300), (2, 2410, None, 499, 1000000000), (0, None, None, None, None)]


@pytest.mark.parametrize("control", ["\r", "\x0b", "\x85", "\u2028", "\u2029"])
def test_control_characters_stay_in_values(spark, control):
    # An opening name made up to hold a character that some parsers take for a line end.
    lines = _lines_df(spark, ['[Event "x"]', f'[Opening "A{control}B"]', "", "1. e4 *"])
    assert scan.parsed_games(lines).first()["opening"] == f"A{control}B"
    assert scan.parse_headers(scan.scan_records(lines)).first()["opening"] == f"A{control}B"


BRUTE_FORCE = """
with l as (select distinct archive, line_no, regexp_replace(line, '\\r$', '') as line from '{p}'),
s as (select *, max(case when starts_with(line, '[Event ') then line_no end)
          over (partition by archive order by line_no rows between unbounded preceding and current row) rs from l),
g as (select archive, rs, min(line_no) fl, string_agg(line, chr(10) order by line_no) t from s group by all)
select * from (
  select regexp_replace(archive, '\\.pgn\\.zst$', '') as dataset, fl as first_line_no,
         regexp_replace(t, '^\\s+|\\s+$', '', 'g') as pgn from g) where pgn <> ''
"""


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_scan_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = duckdb.connect().execute(BRUTE_FORCE.format(p=os.path.join(folder, "pgn_lines.parquet"))).df()
    assert_same_rows(scan.scan_records(read_table(spark, folder, "pgn_lines")), expected)


def test_copy_storm_is_dropped_before_the_shuffle(spark):
    df = _lines_df(spark)
    storm = df.where(F.col("line_no") == 5)
    for _ in range(5):
        storm = storm.unionByName(storm)
    heavy = df.unionByName(storm)
    assert sorted(scan.scan_records(heavy, block_bits=3).collect()) == sorted(scan.scan_records(df).collect())
