"""Half-moves, opening trees and players' records against plain Python readings of the same rules.

All games and names are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import pytest

from rookline.operators import moves, scan

TEXTS = [
    "1. e4 { [%eval 0.17] [%clk 0:03:00] } 1... e5 { [%clk 0:02:59] } 2. Nf3 {[%eval #-4]}{ [%clk 1:00:00] [%clk 0:00:01] } 1-0 3. d4",
    "1.e4 e5{unclosed [%clk 0:01:00] 1-0",
    "{only a comment} *",
    "1/2-1/2",
    "12 1... 2. d4 { [%clk 3:00] [%clk 0:00:09] [%eval ?] } d5 { [%eval -2] } {[%eval 7.5]} c4\t0-1",
    "1. e4 e5 2. Nf3 Nc6 {a } b } 3. Bb5\n\na6 4. Ba4",
    "1. e4 { [%clk 0:01:00.5] [%eval +0.3] } 1... { [%clk 0:00:50] } c5 *",
]


def read_moves(pgn):
    """Rows ``(ply, san, clock, eval, mate)`` of one record."""
    _, _, text = pgn.partition("\n\n")
    rows, place = [], 0
    while place < len(text):
        if text[place] == "{":
            end = text.find("}", place)
            end = len(text) if end < 0 else end + 1
            if rows:
                rows[-1][1] += text[place:end]
            place = end
            continue
        if text[place].isspace():
            place += 1
            continue
        end = place
        while end < len(text) and text[end] != "{" and not text[end].isspace():
            end += 1
        token, place = text[place:end], end
        if token in ("1-0", "0-1", "1/2-1/2", "*"):
            break
        if not re.fullmatch(r"\d+\.+", token):
            rows.append([token, ""])
    out = []
    for ply, (san, comments) in enumerate(rows, 1):
        clock, score = (re.search(rf"\[%{name} ([^\]{{}}]*)\]", comments) for name in ("clk", "eval"))
        clock = clock and re.fullmatch(r"(\d+):(\d\d):(\d\d)", clock[1])
        number = score and re.fullmatch(r"[+-]?\d+(\.\d+)?", score[1])
        mate = score and re.fullmatch(r"#([+-]?\d+)", score[1])
        out.append((ply, san, sum(int(x) * y for x, y in zip(clock.groups(), (3600, 60, 1))) if clock else None,
                    float(number[0]) if number else None, int(mate[1]) if mate else None))
    return out


@pytest.fixture(scope="module")
def games():
    draw = random.Random(4)
    found = []
    for i in range(400):
        tags = [f'[{tag} "{draw.choice(values)}"]' for tag, values in (
            ("White", ["?", "?", "Ann", "Ben ", "ben", ""]), ("Black", ["?", "Ann", "Cy"]), ("Result", ["1-0", "0-1", "1/2-1/2", "*"]),
            ("WhiteElo", ["1500", "?", "1700"]), ("BlackElo", ["900", "2000"])) if draw.random() < 0.9]
        text = TEXTS[i % len(TEXTS)] if i % 3 else " ".join(draw.choice(["e4", "d4", "e4"]) for _ in range(draw.randrange(40)))
        found.append("\n".join(['[Event "x"]', *tags]) + "\n\n" + text)
    return [game.strip() for game in found]


@pytest.fixture(scope="module")
def lines(spark, games):
    rows = [line for game in games for line in [*game.split("\n"), ""]]
    return spark.createDataFrame([("m.pgn.zst", i, line) for i, line in enumerate(rows)], "archive string, line_no long, line string")


def test_half_moves_equal_a_plain_reading(lines, games):
    found = moves.half_moves(scan.scan_records(lines))
    by_record = defaultdict(list)
    for row in found.collect():
        by_record[row["first_line_no"]].append(tuple(row)[2:])
    want = [rows for rows in map(read_moves, games) if rows]
    assert [sorted(rows) for _, rows in sorted(by_record.items())] == want
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("share", [5, 50, 1000])
def test_tree_equals_counting_every_beginning(spark, lines, games, share):
    counts, total = defaultdict(Counter), 0
    for game in games:
        played = [row[1] for row in read_moves(game)]
        total += bool(played)
        results = re.findall(r'^\[Result "(.*)"\]$', game, re.M)
        for plies in range(1, len(played) + 1):
            counts[" ".join(played[:plies]), plies].update(["games", *results])
    want = {(*key, n["games"], n["1-0"], n["1/2-1/2"], n["0-1"]) for key, n in counts.items() if n["games"] * share >= total}
    found = moves.common_openings_tree(spark, scan.scan_records(lines), share).collect()
    assert {tuple(row) for row in found} == want and len(found) == len(want)


def test_player_records_equal_a_plain_count(lines, games):
    found = defaultdict(lambda: [0, 0, 0, 0, 0, set(), None])
    for game in games:
        tags = dict(re.findall(r'^\[(\w+) "(.*)"\]$', game, re.M))
        for own, other, win, loss in (("White", "Black", "1-0", "0-1"), ("Black", "White", "0-1", "1-0")):
            if own in tags:
                row, result, rating = found[tags[own]], tags.get("Result"), tags.get(own + "Elo", "?")
                for i, counts in enumerate((True, own == "White", result == win, result == "1/2-1/2", result == loss)):
                    row[i] += counts
                row[5] |= {tags[other]} if other in tags else set()
                row[6] = max(row[6] or 0, int(rating)) if rating != "?" else row[6]
    want = {(name, *row[:5], len(row[5]), row[6]) for name, row in found.items()}
    assert {tuple(row) for row in moves.player_records(lines).collect()} == want


def test_no_lines_give_no_rows(spark, lines):
    records = scan.scan_records(lines.limit(0))
    assert moves.half_moves(records).isEmpty() and moves.common_openings_tree(spark, records).isEmpty()
    assert moves.player_records(lines.limit(0)).isEmpty()


def test_accuracy_equals_a_plain_reading(spark, lines, games):
    draw = random.Random(9)
    scores = ["0.3", "-1.25", "#3", "#-2", "#0", "14.5", "-99", "?", ""]
    more = [f'[Event "y"]\n[White "{draw.choice("AB?")}"]\n[Black "{draw.choice("AB")}"]\n\n' +
            " ".join(f"m{i} {{ [%eval {draw.choice(scores)}] }}" for i in range(draw.randrange(30))) for _ in range(200)]
    games = [*games, *(game.strip() for game in more)]
    rows = [line for game in games for line in [*game.split("\n"), ""]]
    found = defaultdict(lambda: [set(), 0, 0.0])
    for number, game in enumerate(games):
        tags = dict(re.findall(r'^\[(\w+) "(.*)"\]$', game, re.M))
        before = None
        for ply, _, _, score, mate in read_moves(game):
            value = (-10 if mate < 0 else 10) if mate is not None else score if score is None else max(-10, min(10, score))
            name = tags.get("White" if ply % 2 else "Black")
            if None not in (value, before, name):
                found[name][0].add(number)
                found[name][1] += 1
                found[name][2] += max(0, before - value if ply % 2 else value - before)
            before = value
    got = moves.move_accuracy(scan.scan_records(spark.createDataFrame(
        [("m.pgn.zst", i, line) for i, line in enumerate(rows)], lines.schema))).collect()
    assert {row["player"]: tuple(row)[1:] for row in got} == \
        {name: (len(played), n, pytest.approx(lost / n)) for name, (played, n, lost) in found.items()}
