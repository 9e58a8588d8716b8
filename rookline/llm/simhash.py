"""SimHash fingerprints of texts, and a search for all that lie close together.

Every term of a text, a pair of neighbouring words, votes for or against each
bit by its own hash, with a weight that grows with the logarithm of its count; a
fingerprint keeps the sign of each bit's sum. The share of equal bits so follows
the angle between the texts' term weights.

Fingerprints that differ in at most ``RADIUS`` bits agree on at least one of
``RADIUS + 1`` blocks. There is a table for each block, with that block moved to
the front as its key; whoever meets there is compared on all bits. Equal
fingerprints go on as one row, large buckets are cut into parts that meet two by
two in tasks of their own, and pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.llm.storage import stored
from rookline.llm.words import lower_words, mix, word_hashes

FINGERPRINT = T.ArrayType(T.LongType())
WORDS = 4                  # 64-bit words of a fingerprint
BITS = 64 * WORDS
RADIUS = 8                 # keys of 28 bits: enough buckets for billions of texts
BUCKET_ROWS = 2048         # of one bucket compared at once
TERMS_AT_ONCE = 1 << 9     # few enough for the processor's cache
TASK_ROWS = 1 << 14        # of small buckets compared in one task, about

SEEDS = np.arange(1, WORDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _fingerprint(text: bytes) -> np.ndarray:
    """The words of one text's fingerprint; all zero for a text without words."""
    words = word_hashes(lower_words(text))
    if not len(words):
        return np.zeros(WORDS, np.uint64)
    # The first word stands alone, so a text of one word has a term too.
    terms, counts = np.unique(np.concatenate([words[:1], mix(mix(words[:-1]) + words[1:])]), return_counts=True)
    weight, votes = 0, np.zeros(BITS, np.int64)
    while len(terms):  # a term votes once for every power of two that its count reaches
        for start in range(0, len(terms), TERMS_AT_ONCE):
            hashes = mix(terms[start:start + TERMS_AT_ONCE, None] + SEEDS)
            votes += np.unpackbits(hashes.view(np.uint8), axis=1).sum(0, dtype=np.uint16)
        weight += len(terms)
        counts >>= 1
        terms, counts = terms[counts > 0], counts[counts > 0]
    return np.packbits(2 * votes > weight).view(np.uint64)


@F.arrow_udf(FINGERPRINT)
def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The fingerprint of a text, as 64-bit words. NULL counts as empty; equal texts have equal fingerprints."""
    for batch in texts:
        found = [_fingerprint(text.as_py() or b"") for text in batch.cast(pa.binary())]
        flat = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
        yield pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * WORDS, flat)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    differing = F.aggregate(F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    return 1 - differing / F.lit(float(BITS))


def readable(found: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(found, lambda word: F.lower(F.lpad(F.hex(word), 16, "0"))), "")


def _keys(words: np.ndarray, radius: int) -> np.ndarray:
    """One key for each block of every fingerprint."""
    bits = np.unpackbits(words.view(np.uint8).reshape(len(words), -1), axis=1)
    edges = np.linspace(0, BITS, radius + 2).astype(int)
    return np.stack([bits[:, a:b] @ (np.int64(1) << np.arange(b - a)) for a, b in zip(edges, edges[1:])], 1)


def _compare(group: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Neighbours within the buckets of one table, or between two parts of a bucket."""
    group = group.sort_values("bucket", ignore_index=True)
    words = np.stack(group["fingerprint"]).astype(np.int64).view(np.uint64)
    buckets, parts, copies = (group[name].to_numpy() for name in ("bucket", "part", "copies"))
    table, keys = group["table"].iat[0], _keys(words, radius)
    two_parts = group["low"].iat[0] != group["high"].iat[0]  # neighbours within one part are found elsewhere
    near = np.zeros(len(group), np.int64)
    for step in range(1, len(group)):  # every row with the one so many places on, while buckets are that large
        rows = np.flatnonzero(buckets[:-step] == buckets[step:])
        if not len(rows):
            break
        if two_parts:
            rows = rows[parts[rows] != parts[rows + step]]
        rows = rows[np.bitwise_count(words[rows] ^ words[rows + step]).sum(1) <= radius]
        # Who meets in several tables counts in the first.
        rows = rows[(keys[rows] == keys[rows + step]).argmax(1) == table]
        near[rows] += copies[rows + step]
        near[rows + step] += copies[rows]
    return group.assign(near=near).loc[near > 0, ["fingerprint", "near"]]


def count_neighbours(fingerprints: DataFrame, column: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """``(fingerprint, n_near)`` for every distinct fingerprint.

    ``n_near`` counts the other rows whose fingerprint differs in at most
    ``radius`` bits. It is exact: no bucket is capped. An empty table gives an
    empty table; NULL fingerprints are left out.
    """
    classes = stored(fingerprints.select(F.col(column).alias("fingerprint")).where("fingerprint is not null")
                     .groupBy("fingerprint").agg(F.count("*").alias("copies")), "fingerprints")

    @F.arrow_udf(FINGERPRINT)
    def keys(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in values:
            found = _keys(batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), WORDS), radius)
            yield pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * (radius + 1), found.ravel())

    entries = classes.select("fingerprint", "copies", F.posexplode(keys("fingerprint")).alias("table", "bucket"))
    shared = stored(classes.select(F.posexplode(keys("fingerprint")).alias("table", "bucket"))
                    .groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1"), "fingerprint-buckets")
    met = entries.join(shared, ["table", "bucket"]) \
        .withColumn("parts", F.expr(f"cast(ceil(n * 2 / {BUCKET_ROWS}) as int)")) \
        .withColumn("part", F.expr("cast(pmod(xxhash64(fingerprint), parts) as int)")) \
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))) \
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    # A bucket in one part shares its task with others; each pair of parts of a larger one has its own.
    tasks = shared.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // ((radius + 1) * TASK_ROWS) + 1
    met = met.withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("bucket"), F.lit(tasks))).otherwise(F.col("bucket")))

    near = met.select("fingerprint", "copies", "table", "bucket", "part", "low", "high", "task", "parts") \
        .groupBy("table", "task", "parts", "low", "high").applyInPandas(lambda group: _compare(group, radius), "fingerprint array<long>, near long")
    return classes.join(near.groupBy("fingerprint").agg(F.sum("near").alias("near")), "fingerprint", "left") \
        .select("fingerprint", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_near"))
