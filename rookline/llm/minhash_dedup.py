"""Near-duplicate documents by SuperMinHash signatures.

1. Every text becomes its set of word shingles, the set a SuperMinHash
   signature, and the signature a few band keys. Texts with equal sets form
   one class, which goes on as a single row however many copies there are.
2. Classes that share a band are compared: first each with a few pivots of its
   bands, which joins all but stray members of a large group; then what a band
   still holds apart, stray members with all others. No step lists the pairs
   within a group that is already one.
3. Every link is confirmed on the full sets, read again from the texts.
   Connected components of the links are the groups.

In a SuperMinHash signature an element draws one value for each slot in the
order of a random permutation, the j-th between j and j + 1. Once all slots are
below j, later draws can't lower any, so most elements draw once; and the
draws' mutual exclusion makes signatures less noisy than plain MinHash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookline.llm.columns import with_fields
from rookline.llm.components import connected_components
from rookline.llm.storage import stored
from rookline.llm.words import Memo, lower_words, mix, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 85  # per cent
BANDS, ROWS = 21, 6  # at a similarity of 0.85 about one pair in 20,000 shares no band
ELEMENTS_AT_ONCE = 1 << 16  # shingles whose signatures are drawn together
BLOCK_ROWS = 1024            # texts of one band compared in one task


def signatures(sets: list[np.ndarray], slots: int = BANDS * ROWS) -> np.ndarray:
    """SuperMinHash signatures of non-empty sets of 64-bit hashes, one row each.

    The j-th draw of an element is held as j * 2**32 plus 32 random bits.
    """
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    least = np.full((len(sets), slots), np.iinfo(np.uint64).max)
    order = None  # each element's permutation of the slots, shuffled as far as needed
    for turn in range(slots):
        open_sets = least.max(1) >> np.uint64(32) >= turn
        if not open_sets.all():
            going = open_sets[owner]
            elements, owner = elements[going], owner[going]
            order = None if order is None else order[going]
        if not len(elements):
            break
        rows = np.arange(len(elements))
        if turn == 1:  # most sets are complete by now, so only here permutations are laid out
            order = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
            order[rows, _picks(_draws(elements, 0), 0, slots)] = 0
        draws = _draws(elements, turn)
        chosen = picks = _picks(draws, turn, slots)
        if turn:
            chosen = order[rows, picks]
            order[rows, picks] = order[:, turn]
        np.minimum.at(least.reshape(-1), owner * slots + chosen, draws & np.uint64(0xFFFFFFFF) | np.uint64(turn << 32))
    return least


def _draws(elements: np.ndarray, turn: int) -> np.ndarray:
    return mix(elements ^ np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def _picks(draws: np.ndarray, turn: int, slots: int) -> np.ndarray:
    """The place, from ``turn`` on, that each element draws: the top bits, scaled."""
    return ((draws >> np.uint64(32)) * np.uint64(slots - turn) >> np.uint64(32)).astype(np.int64) + turn


def band_keys(least: np.ndarray) -> np.ndarray:
    """64-bit keys of the bands of each signature."""
    rows = least.reshape(len(least), BANDS, ROWS)
    keys = np.zeros((len(least), BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + rows[:, :, row])
    return keys.view(np.int64)


def _sketched(sets: list[np.ndarray]) -> Iterator[dict]:
    full = [x for x in sets if len(x)]
    bands = iter(band_keys(signatures(full)) if full else ())
    for found in sets:
        row = {"n_shingles": len(found)}
        if len(found):
            row |= {"set_id": xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63), "bands": next(bands)}
        yield row


def sketch_texts(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``n_shingles``, ``set_id`` (equal for equal sets, NULL for none) and ``bands`` to each row."""
    fields = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sketch(texts: Iterator[bytes | None]) -> Iterator[dict]:
        """Rows in order, some texts at a time."""
        sets, held = [], 0
        for text in texts:
            sets.append(shingle_hashes(word_hashes(lower_words(text or b"")), shingle_words))
            held += len(sets[-1])
            if held > ELEMENTS_AT_ONCE:
                yield from _sketched(sets)
                sets, held = [], 0
        yield from _sketched(sets)

    @F.arrow_udf("n_shingles long, set_id long, bands array<long>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(sketch(x.as_py() for x in texts.cast(pa.binary())), fields)

    return with_fields(docs, sketched(F.col(text)), ["n_shingles", "set_id", "bands"])


def _confirmed(pairs: DataFrame, texts: DataFrame, min_similarity: int, shingle_words: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sets = Memo(lambda text: shingle_hashes(word_hashes(lower_words(text)), shingle_words), 64)

        def test(a: bytes, b: bytes) -> bool:
            one, other = sets[a], sets[b]
            if 100 * min(len(one), len(other)) < min_similarity * max(len(one), len(other)):
                return False
            common = len(np.intersect1d(one, other, assume_unique=True))
            return 100 * common >= min_similarity * (len(one) + len(other) - common)

        for left, right in batches:
            yield pa.array(test(a.as_py(), b.as_py()) for a, b in zip(left.cast(pa.binary()), right.cast(pa.binary())))

    with_texts = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_texts.where(similar("text_a", "text_b")).select("a", "b")


def _links_across(apart: DataFrame, min_similarity: int, shingle_words: int) -> DataFrame:
    """Pairs of groups ``(a, b)`` that a link within some band connects.

    Texts are compared where they meet; every two blocks of a large band meet in a task of their own.
    """
    def compare(band: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_hashes(word_hashes(lower_words(text.encode())), shingle_words) for text in band["text"]]
        group, sizes = band["group"].to_numpy(), np.array([len(x) for x in sets])
        elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        found = []
        for stray in np.flatnonzero(group != band["largest"].iat[0]):
            place = np.minimum(np.searchsorted(sets[stray], elements), sizes[stray] - 1)
            common = np.bincount(owner[sets[stray][place] == elements], minlength=len(sets))
            near = 100 * common >= min_similarity * (sizes + sizes[stray] - common)
            found += [(group[stray], other) for other in np.unique(group[near]) if other != group[stray]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    parts = F.expr(f"cast(ceil(n / {BLOCK_ROWS}) as int)")
    blocks = apart.withColumn("block", F.pmod(F.xxhash64("id"), parts).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return blocks.select("group", "largest", "text", "band", "bucket", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high")) \
        .groupBy("band", "bucket", "low", "high").applyInPandas(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          min_similarity: int = MIN_SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of near-duplicate texts, one row per row of ``docs``.

    Returns ``key``, ``text_hash`` (``xxhash64`` of the text, to find the row by),
    ``n_shingles``, ``component_id`` (the group's smallest key) and ``kept`` (true
    for the row of that key). Texts link when their shingle sets have at least
    ``min_similarity`` per cent in common. A NULL or wordless text links with
    nothing. A row without a key is kept only if its whole group has no key.
    """
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    sketches = stored(sketch_texts(texts, "text", shingle_words).drop("text"), "sketches")

    # One row per distinct set, and the row to read its text from.
    classes = sketches.where("set_id is not null").groupBy(F.col("set_id").alias("id")).agg(
        F.min(F.struct("key", "text_hash")).alias("row"), F.min("key").alias("key"), F.first("bands").alias("bands"))
    classes = stored(classes, "text-classes")

    # Bands with more than one member. Each has a pivot: the member whose bands are the fullest,
    # which in a group of copies is the one most like all others.
    members = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    sizes = members.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(sizes, ["band", "bucket"]), "shared-bands")
    fullness = shared.groupBy("id").agg(F.sum("n").alias("fullness"))
    pivots = shared.join(fullness, "id").groupBy("band", "bucket") \
        .agg(F.max_by("id", F.struct("fullness", "id")).alias("pivot"))
    near_pivot = shared.join(pivots, ["band", "bucket"]).where("id <> pivot") \
        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()

    suspects = shared.select("id").distinct().join(classes.select("id", "row"), "id").select("id", "row.*")
    read = texts.alias("t").join(suspects.alias("s"), F.col("t.key").eqNullSafe(F.col("s.key"))
                                 & (F.col("t.text_hash") == F.col("s.text_hash"))).select("id", "text")
    full = stored(read.dropDuplicates(["id"]), "suspect-texts")
    links = stored(_confirmed(near_pivot, full, min_similarity, shingle_words), "near-links")

    # What a band of three or more still holds apart: members outside its largest group, with all others.
    groups = connected_components(links)
    placed = shared.where("n > 2").join(groups, F.col("id") == F.col("node"), "left") \
        .select("band", "bucket", "id", "n", F.coalesce("component", "id").alias("group"))
    largest = placed.groupBy("band", "bucket", "group").agg(F.count("*").alias("k")) \
        .groupBy("band", "bucket").agg(F.max_by("group", F.struct("k", "group")).alias("largest"), F.count("*").alias("groups")) \
        .where("groups > 1").select("band", "bucket", "largest")
    apart = placed.join(largest, ["band", "bucket"]).join(full, "id")
    merged = connected_components(_links_across(apart, min_similarity, shingle_words))

    named = classes.select("id", "key")
    for step, start in ((groups, "id"), (merged, "group")):
        named = named.join(step, F.col(start) == F.col("node"), "left") \
            .select("id", "key", F.coalesce("component", start).alias("group"))
    smallest = named.groupBy("group").agg(F.min("key").alias("component_id"))
    named = named.join(smallest, "group").select(F.col("id").alias("set_id"), "component_id")
    first = F.coalesce("component_id", "key")
    return sketches.drop("bands").join(named, "set_id", "left").select(
        F.col("key").alias(key), "text_hash", "n_shingles", first.alias("component_id"),
        F.coalesce(F.col("key") == first, first.isNull()).alias("kept"))
