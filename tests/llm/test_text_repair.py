"""Conversation repair, spelling variants and fingerprints against brute-force versions.

All conversations, words and texts are made up for the tests.
"""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookline.llm import conversation_repair, simhash, spelling_variants

TURNS = "conv_id long, turn long, role string, text string, audit string, key int"
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Faults, cost, audit and repaired lines by trying edits in order of cost, then letters."""
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, place, last, lines = heapq.heappop(queue)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(rows) and last in ("", "a"):
            return faults, cost, audit, lines
        speakers = [s for s in "ua" if s in FOLLOWING[last]]
        for s in speakers:
            heapq.heappush(queue, (cost + 2, audit + "I", place, s, (*lines, NAMES[s] + ":")))
        if place < len(rows):
            _, role, text = rows[place]
            heapq.heappush(queue, (cost + 3, audit + "D", place + 1, last, lines))
            if faults[place] not in ("blank", "duplicate"):
                cut = int(faults[place] == "truncated")
                if role and role[0] in FOLLOWING[last]:
                    heapq.heappush(queue, (cost + cut, audit + "K", place + 1, role[0], (*lines, f"{role}:{text}")))
                for s in speakers:
                    heapq.heappush(queue, (cost + cut + 2, audit + "R", place + 1, s, (*lines, f"{NAMES[s]}:{text}")))


def test_repairs_equal_trying_every_edit(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice([None, *range(6)]), draw.choice(["system", "user", "assistant", "tool", "", None]),
             draw.choice(["Yes.", "No!", "cut off", " \n", "", None, "Why?  ", "é."]), "x", 1)
            for i in range(300) for _ in range(draw.randrange(1, 9))]
    rows += [(1000, i, ("user", "assistant")[i % 2], f"Message {i}.", "x", 1) for i in range(3000)]
    found = {r["conv_id"]: r for r in conversation_repair.repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(found) == 301 and found[1000]["audit"] == "K" * 3000
    for key in range(300):
        own = sorted(((t, r if r is not None else " ", x if x is not None else " ") for k, t, r, x, *_ in rows if k == key),
                     key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
        faults, cost, audit, lines = cheapest(own)
        turns = {t for t, *_ in own if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert tuple(found[key]) == (key, max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"),
                                     faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit,
                                     hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_no_conversations_give_no_rows(spark):
    assert conversation_repair.repair_conversations(spark.createDataFrame([], TURNS)).isEmpty()


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(5, 10))) for _ in range(700)} | {"aaaaa", "aaaaaa", "x" * 3000, "x" * 2999}
    return {word: draw.randrange(3, 400) for word in words}


def test_forms_equal_comparing_all_words(spark, counts):
    found = {r["word"]: tuple(r) for r in spelling_variants.group_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()}
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [x for x in counts if one_edit(word, x)]
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word] == (word, forms[word], root, n, len(near[word]), counts.get(forms[word]))
    assert len(found) == len(counts)


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([("Hello hello HELLO, ÉCOLE école-École",), (None,), ("",), ("École École abcd 12345",)], "text string")
    assert {tuple(r) for r in spelling_variants.count_words(docs).collect()} == {("hello", 3), ("École", 4)}
    nothing = spelling_variants.count_words(docs.limit(0))
    assert spelling_variants.group_variants(nothing).isEmpty()


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(words))


def test_fingerprints_follow_how_much_texts_share(spark):
    base = prose(1, 600)
    texts = [base, base, base.upper(), " ".join(base.split()[:300]) + " " + prose(2, 300), prose(3, 600), None, "", "word", "long " * 200_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("found", simhash.fingerprint("text"))
    found = {r["id"]: r for r in rows.crossJoin(rows.where("id = 0").select(F.col("found").alias("first")))
             .select("id", "found", simhash.likeness(F.col("found"), F.col("first")).alias("like"), simhash.readable(F.col("found")).alias("text")).collect()}
    assert found[0]["found"] == found[1]["found"] == found[2]["found"] and found[5]["found"] == found[6]["found"]
    assert found[1]["like"] == 1 and 0.6 < found[3]["like"] < 0.8 and 0.38 < found[4]["like"] < 0.62
    assert all(re.fullmatch("[0-9a-f]{64}", r["text"]) for r in found.values())


def test_neighbours_equal_comparing_all_fingerprints(spark):
    draw = np.random.default_rng(7)
    bits = np.repeat(draw.random((40, simhash.BITS)) < 0.5, 60, axis=0)
    bits ^= draw.random(bits.shape) < draw.choice([0, 0.01, 0.03], (len(bits), 1))  # groups that lie close, some members equal
    words = np.packbits(bits, axis=1).view(np.int64)
    rows = spark.createDataFrame([(w.tolist(),) for w in words] + [(None,)], "fingerprint array<long>")
    found = {tuple(r["fingerprint"]): r["n_near"] for r in simhash.count_neighbours(rows).collect()}
    apart = (bits[:, None] ^ bits).sum(2)
    assert [found[tuple(w.tolist())] for w in words] == ((apart <= simhash.RADIUS).sum(1) - 1).tolist()
    assert simhash.count_neighbours(rows.limit(0)).isEmpty()


def test_neighbours_in_one_crowded_bucket(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 32)
    words = [[1 << i, 1 << j, 0, 0] for i in range(12) for j in range(12)]
    found = simhash.count_neighbours(spark.createDataFrame([(w,) for w in words], "fingerprint array<long>")).collect()
    assert len(found) == 144 and all(r["n_near"] == 143 for r in found)
