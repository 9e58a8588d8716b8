"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

A Bloom filter holds each word and word pair of the training texts once for
every power of two its count reaches; probing with rising powers until one is
absent gives the count back to within a factor of two, in a few bits per entry.
One shuffle deals the counts out by hash, and the task that receives a part of
them fills that part of the filter, as large as its own entries need. The parts
stay on shared storage; every machine copies them into one file, which its workers
map into memory together, so neither a worker nor the session's driver has to
hold the filter. A pair's share of its first word's count is mixed with the
second word's own share, so unseen pairs still have a probability.

The base score needs exact word counts. The few words that make up most of any
text go to the workers as a table; there are at most ``HEAVY_WORDS`` of
them, as each has at least that share of all tokens. Counts of the others are
joined in, and by the same token none of them is frequent enough to skew a join.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookline.llm.words import lower_words, mix, word_hashes
from rookline.session import scratch_path

HEAVY_WORDS = 1 << 17
BITS_PER_ENTRY = 12
PART_TEXT = 1 << 23         # bytes of text whose counts one part of the filter holds
PROBES = 4
PAIR_WEIGHT = 0.2           # of the pair's share against the single word's
TOKENS_AT_ONCE = 1 << 16    # of many short texts, scored together
END = b"\n"                 # the token after a text's last word; never a word itself


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it (an end token before the first)."""
    before = np.concatenate([tokens[-1:], tokens[:-1]])
    return mix(mix(before) + tokens)


class Filter(NamedTuple):
    """Bits of all parts one after another; each part's first byte and its size in bytes."""
    filled: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _part(grams: np.ndarray, parts: int) -> np.ndarray:
    return ((grams >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)


def _bits(grams: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    """The ``PROBES`` bits of each gram for one level, in a part of ``size`` bytes."""
    drawn = mix(grams + np.uint64(level + 1))
    step = (drawn >> np.uint64(32)) | np.uint64(1)
    bits = drawn[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (bits % (np.asarray(size, np.uint64) * np.uint64(8)).reshape(-1, 1)).astype(np.int64)


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams with the sum of their counts."""
    if not len(grams):
        return grams, counts
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.add.reduceat(counts, first)


def _fill(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One part of the filter, with ``BITS_PER_ENTRY`` for each power of two that a count reaches."""
    entries = int(np.frexp(counts)[1].sum())
    filled, level = np.zeros(entries * BITS_PER_ENTRY // 8 + 1, np.uint8), 0
    while len(grams):
        where = _bits(grams, level, len(filled)).ravel()
        np.bitwise_or.at(filled, where >> 3, (1 << (where & 7)).astype(np.uint8))
        level += 1
        grams, counts = grams[counts >> level > 0], counts[counts >> level > 0]
    return filled


def train(docs: DataFrame, text: str = "text") -> tuple[str, int]:
    """Count words and pairs: the folder of ``(part, bits, words, counts)``, and the number of parts.

    ``words`` and ``counts`` are a part's words by hash, with how often each
    occurs. Parts without any have no row.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    parts = size // PART_TEXT + 1
    lists = [("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each part and size of gram that a batch of texts has something for."""
        for batch in batches:
            texts = [word_hashes([*lower_words(x.as_py() or b""), END]) for x in batch.column(0).cast(pa.binary())]
            if not texts:
                continue
            for length, grams in ((1, np.concatenate(texts)), (2, np.concatenate([_pairs(x) for x in texts]))):
                found, n = np.unique(grams, return_counts=True)
                part = _part(found, parts)
                order = np.argsort(part, kind="stable")
                used, first = np.unique(part[order], return_index=True)
                ends = pa.array([*first, len(found)], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(used), pa.array(np.full(len(used), length, np.int32)),
                    pa.ListArray.from_arrays(ends, pa.array(found[order].view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(n[order].astype(np.int64)))], ["part", "length", "grams", "n"])

    def filled(rows: pa.Table) -> pa.Table:
        found = []
        for length in (1, 2):
            own = rows.filter(pc.equal(rows["length"], length))
            found.append(_summed(*(own[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("grams", "n"))))
        grams, counts = (np.concatenate(x) for x in zip(*found))
        return pa.table([pa.array([rows["part"][0].as_py()]), pa.array([_fill(grams.view(np.uint64), counts).tobytes()]),
                         *(pa.array([x], kind) for x, (_, kind) in zip(found[0], lists))], ["part", "bits", *dict(lists)])

    folder = scratch_path(docs.sparkSession, "ngram-filter")
    docs.select(text).mapInArrow(counted, "part long, length int, grams array<long>, n array<long>") \
        .groupBy("part").applyInArrow(filled, "part long, bits binary, words array<long>, counts array<long>").write.parquet(folder)
    return folder, parts


def open_filter(folder: str, parts: int) -> Filter:
    """The filter in ``folder``, copied to this machine by the first task that needs it, read as it is needed."""
    import pyarrow.dataset
    import pyarrow.fs

    # Spark clears this folder when the session ends.
    copy = os.path.join(SparkFiles.getRootDirectory(), os.path.basename(folder))
    if not os.path.exists(f"{copy}.npy"):
        where = urlparse(folder)
        files, path = (pyarrow.fs.LocalFileSystem(), where.path) if where.scheme in ("", "file") else pyarrow.fs.FileSystem.from_uri(folder)
        own, places = f"{copy}-{uuid.uuid4().hex}", np.zeros((2, parts), np.int64)
        with open(own, "wb") as file:
            for batch in pyarrow.dataset.dataset(path, format="parquet", filesystem=files).to_batches(
                    columns=["part", "bits"], batch_size=16, batch_readahead=1, fragment_readahead=1):
                for part, bits in zip(batch.column(0).to_pylist(), batch.column(1)):
                    places[:, part] = file.tell(), len(bits.as_buffer())
                    file.write(bits.as_buffer())
            if not file.tell():
                file.write(b"\0")
        np.save(f"{own}.npy", places)
        for ending in ("", ".npy"):  # equal files, should two tasks copy at once
            os.replace(own + ending, copy + ending)
    return Filter(np.asarray(np.memmap(copy, np.uint8, "r")), *np.load(f"{copy}.npy"))


def approximate_counts(grams: np.ndarray, held: Filter) -> np.ndarray:
    """Counts to within a factor of two (0: unseen), by probing ever higher powers."""
    part = _part(grams, len(held.sizes))
    counts, left, level = np.zeros(len(grams)), np.flatnonzero(held.sizes[part]), 0
    while len(left):
        bits = _bits(grams[left], level, held.sizes[part[left]])
        places = held.starts[part[left], None] + (bits >> 3)
        left = left[(held.filled[places] >> (bits & 7).astype(np.uint8) & 1).all(1)]
        counts[left] = 2.0 ** level * (1.5 if level else 1)
        level += 1
    return counts


def score_texts(docs: DataFrame, is_training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by counts over the rows for which ``is_training`` holds.

    One row per row of ``docs``: ``key``, ``n_tokens`` (words and the end),
    ``n_known`` (of those, seen in training), ``train_tokens``, ``base_score``
    (log10 probability from exact word counts with half a count added) and
    ``score`` (log10 probability with word pairs). A NULL text counts as empty.
    """
    spark = docs.sparkSession
    folder, parts = train(docs.where(is_training), text)
    words = spark.read.parquet(folder).select(F.inline(F.arrays_zip(F.col("words").alias("gram"), F.col("counts").alias("n"))))
    all_tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    norm = all_tokens + 0.5 * (vocabulary + 1)
    heavy = words.where(F.col("n") * HEAVY_WORDS >= all_tokens).collect()  # HEAVY_WORDS at most
    exact = np.array(sorted((row["gram"], row["n"]) for row in heavy) or [(0, 0)], np.int64)
    sent = spark.sparkContext.broadcast(exact)

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double, rare array<long>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
                            ("score", pa.float64()), ("rare", pa.list_(pa.int64()))])
        exact, filled = sent.value, open_filter(folder, parts)

        def score(texts: list[np.ndarray]) -> pa.Array:
            """Scores of some texts. Each ends with the end token, which so stands before the next one's first word."""
            tokens, sizes = np.concatenate(texts), np.array([len(x) for x in texts])
            place = np.minimum(np.searchsorted(exact[:, 0], tokens.view(np.int64)), len(exact) - 1)
            counts = np.where(exact[place, 0] == tokens.view(np.int64), exact[place, 1], 0)
            known = counts > 0
            about = counts.astype(float)
            about[~known] = approximate_counts(tokens[~known], filled)
            before = np.concatenate([about[-1:], about[:-1]])
            share = np.minimum(approximate_counts(_pairs(tokens), filled) / np.maximum(before, 1), 1)
            weight = np.where(before > 0, PAIR_WEIGHT, 0)
            n_known, base, full = (np.add.reduceat(x, np.cumsum(sizes) - sizes) for x in (
                known.astype(np.int64), np.where(known, np.log10((counts + 0.5) / norm), 0),
                np.log10(weight * share + (1 - weight) * (about + 0.5) / norm)))
            ends = np.concatenate([[0], np.cumsum(sizes - n_known)])
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[~known].view(np.int64)))
            return pa.StructArray.from_arrays([*map(pa.array, (sizes, n_known, base, full)), rare], fields=list(fields))

        def scores(texts: pa.Array) -> Iterator[pa.Array]:
            held, size = [], 0
            for text in texts:
                held.append(word_hashes([*lower_words(text.as_py() or b""), END]))
                size += len(held[-1])
                if size > TOKENS_AT_ONCE:
                    yield score(held)
                    held, size = [], 0
            if held:
                yield score(held)

        for texts in batches:
            yield pa.concat_arrays([pa.array([], fields), *scores(texts.cast(pa.binary()))])

    # Written once, so that row numbers hold for both uses.
    path = scratch_path(spark, "text-scores")
    docs.select(F.col(key).alias("key"), scored(text).alias("scored")) \
        .select(F.monotonically_increasing_id().alias("row"), "key", "scored.*").write.parquet(path)
    scores = spark.read.parquet(path)
    rare = scores.select("row", F.explode("rare").alias("gram")).join(words, "gram", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / norm)).alias("more_base"))
    return scores.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score")
