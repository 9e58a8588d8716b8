"""Group the spellings of a corpus: words one edit apart, each with the common form it leads to.

Comparing every two words is out of the question, so each word keeps its rarest
bigrams, three of them (its prefix), and two of these that don't overlap (its
pivots). One edit leaves one pivot intact, and everything on one side of it too.
So for any two words one edit apart, a pivot of the one is in the prefix of the
other, with the same beginning before it or the same ending after it. In what
remains of the word, the letters nearest to that stretch or those farthest from
it are the same as well. Words that share all this are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookline.llm.storage import stored

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE = 2        # how many times as frequent a word's form must be
GRAM = 2
PIVOTS = 2           # one more than the edits between two spellings
PREFIX = GRAM * (PIVOTS - 1) + 1
NEIGHBOURS = 2       # letters compared on either end of a word's remainder
GRAM_SLOTS = 1 << 16  # bigrams share a frequency by hash, so the table stays small for any alphabet


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case; letters with accents stay as they are."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def count_words(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: runs of Latin letters, A-Z in lower case, long and frequent enough. A NULL text has none."""
    runs = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).where(F.char_length("word") >= min_length).select(lower_ascii(F.col("word")).alias("word")) \
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _slot(gram: str) -> int:
    return (ord(gram[0]) * 31337 + ord(gram[1])) % GRAM_SLOTS


def rare_prefix(word: str, counts: np.ndarray) -> tuple[list[tuple[tuple[int, int], int]], tuple[int, int]]:
    """A word's rarest bigrams as ``(rank, place)`` by place, and the rank of the last of them; ties all stay."""
    grams = []
    for place in range(len(word) - GRAM + 1):
        slot = _slot(word[place:place + GRAM])
        grams.append(((int(counts[slot]), slot), place))
    last = sorted(grams)[min(PREFIX, len(grams)) - 1][0]
    return [gram for gram in grams if gram[0] <= last], last


def choose_pivots(prefix: list[tuple[tuple[int, int], int]]) -> list[int]:
    """Places of ``PIVOTS`` bigrams that don't overlap and are rarest together."""
    best = [{0: (0, [])}]  # by number of bigrams considered, then of those chosen: total frequency and places
    for number, ((count, _), place) in enumerate(prefix):
        before = next((i for i in range(number, 0, -1) if prefix[i - 1][1] + GRAM <= place), 0)
        here = dict(best[-1])
        for chosen, (cost, places) in best[before].items():
            if chosen < PIVOTS:
                here[chosen + 1] = min(here.get(chosen + 1, (float("inf"), [])), (cost + count, [*places, place]))
        best.append(here)
    return best[-1][PIVOTS][1]


def shared_stretches(word: str, place: int) -> list[str]:
    """What a word has in common with any other that is one edit away and has the bigram at ``place`` too.

    The edit comes after the bigram (``<``) or before it (``>``).
    """
    keys = []
    for side, same, rest in (("<", word[:place + GRAM], word[place + GRAM:]), (">", word[place:][::-1], word[:place][::-1])):
        if len(rest) <= 2 * NEIGHBOURS:  # either word's remainder may be too short to have both ends
            keys.append(f"{side}{same}")
        if len(rest) >= 2 * NEIGHBOURS:
            keys += [f"{side}{same}+{rest[:NEIGHBOURS]}", f"{side}{same}-{rest[-NEIGHBOURS:]}"]
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two words that differ by exactly one letter, in both directions."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.bincount([_slot(x[i:i + GRAM]) for x in batch.column(0).to_pylist() for i in range(len(x) - GRAM + 1)], minlength=1)
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["slot", "n"])

    table = np.zeros(GRAM_SLOTS, np.int64)
    for row in words.select("word").mapInArrow(slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        table[row["slot"]] = row["n"]  # GRAM_SLOTS rows at most
    counts = words.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("last long, pivots array<string>, prefix array<string>")
    def stretches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for word in batch.to_pylist():
                prefix, (count, slot) = rare_prefix(word, counts.value)
                pivots, places = choose_pivots(prefix), [place for _, place in prefix]
                rows.append({"last": count * GRAM_SLOTS + slot, **{
                    name: [key for place in at for key in shared_stretches(word, place)]
                    for name, at in (("pivots", pivots), ("prefix", places))}})
            yield pa.array(rows, pa.struct([("last", pa.int64()), ("pivots", pa.list_(pa.string())), ("prefix", pa.list_(pa.string()))]))

    cut = stored(words.select("word", "n", stretches("word").alias("cut")).select("word", "n", "cut.*"), "word-stretches")
    one = cut.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("last").alias("a_last"), F.explode("pivots").alias("stretch"))
    other = cut.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("last").alias("b_last"), F.explode("prefix").alias("stretch"))
    pairs = one.join(other, "stretch").where(
        (F.col("a_last") <= F.col("b_last")) & (F.abs(F.char_length("a") - F.char_length("b")) <= 1)
        & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """The common form of every word of ``(word, n)``; words are distinct and have at least four letters.

    ``n_near`` counts the words one letter away. ``form`` is the most frequent of
    these (of several, the first by code points) if it is ``dominance`` times as
    frequent as the word, else NULL, and ``form_n`` its count. ``root`` is where
    forms lead in the end, the word itself if it has none. An empty table gives
    an empty table.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    known = stored(words.join(near, "word", "left").withColumn("led", -F.col("best.order") >= F.col("n") * dominance).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("led"), F.col("best.near")).alias("form"),
        F.when(F.col("led"), -F.col("best.order")).alias("form_n")), "word-forms")

    # Each round doubles how far a word has followed; counts double from form to form, so chains are short.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = stored(roots.join(onward, "root", "left").select("word", "root", "further"), "word-roots")
        roots = followed.select("word", F.coalesce("further", "root").alias("root"))
        if followed.where("further is not null").isEmpty():
            break
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
