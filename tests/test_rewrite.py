"""Rewritten archives against a plain sort of the same records. All games are made up for the tests."""

import random
import re
from collections import defaultdict

from rookline.operators import rewrite, scan
from rookline.sources import archives

DAYS = ["2024.02.29", "2024.02.03", "2024.03.01", "2023.02.29", "2024.3.01", "????.??.??", "2023.12.31", None]
TIMES = ["10:00:00", "09:59:59", "", None]


def made_up_games(n):
    draw, games = random.Random(2), ["garbled text before any game", '[EventDate "2024.02.03"]\n[UTCDate "2024.02.03"]']
    for _ in range(n):
        tags = [f'[{name} "{value}"]' for name, value in (("UTCDate", draw.choice(DAYS)), ("UTCTime", draw.choice(TIMES))) if value is not None]
        games.append("\n".join([f'[Event "{draw.choice("aäz")}"]', *tags]) + f"\n\n1. {draw.choice(['e4', 'd4', 'c4'])} *")
    return games


def expected(games):
    months, rows = defaultdict(list), set()
    for game in set(games):
        tags = dict(re.findall(r'^\[(\w+) "(.*)"\]$', game, re.M))
        day = tags.get("UTCDate")
        if game.startswith("[Event ") and day in ("2024.02.29", "2024.02.03", "2024.03.01", "2023.12.31"):
            time = tags.get("UTCTime")
            months[day[:7].replace(".", "-")].append((day, time is not None, time or "", game.encode(), game))
        else:
            rows.add((game, None, None))
    return rows | {(key[-1], month, i) for month, own in months.items() for i, key in enumerate(sorted(own), 1)}


def test_every_game_once_in_its_month_and_in_order(spark, tmp_path):
    games = made_up_games(500)
    records = spark.createDataFrame([(game,) for game in games], "pgn string").repartition(5)
    target = str(tmp_path / "one")
    found = [tuple(row) for row in rewrite.rewrite_archives(records, target).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(games)

    written = archives.read_archive_records(spark, f"{target}/archives/*.pgn.zst").orderBy("dataset", "record_no").collect()
    in_order = sorted((month, place, game) for game, month, place in found if month)
    assert [(row["dataset"][-7:], row["pgn"]) for row in written] == [(month, game) for month, _, game in in_order]
    apart = spark.read.parquet(f"{target}/{rewrite.SET_APART}").collect()
    assert {row["pgn"] for row in apart} == {game for game, month, _ in found if month is None}

    twice = rewrite.rewrite_archives(records.union(records), str(tmp_path / "two"))
    assert {tuple(row) for row in twice.collect()} == set(found)


def test_no_records(spark, tmp_path):
    assert rewrite.rewrite_archives(spark.createDataFrame([], "pgn string"), str(tmp_path / "none")).isEmpty()
