"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

1. On a bounded sample, principal axes are rotated step by step until the signs
   of a vector's coordinates lose as little of it as possible: balanced binary
   codes in which similar vectors differ in few bits. Several rotations from
   different starts give longer codes.
2. The code is cut into substrings, one hash table each. Similar vectors agree
   on at least one whole substring with high probability.
3. Vectors that meet in a bucket are compared by their exact cosine.

Large buckets are cut into blocks, and every two blocks of a bucket meet in a
task of their own. A task reports for each vector how many links it found and
one link that leads on; pairs are never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookline.llm.components import connected_components
from rookline.llm.storage import stored

MIN_COSINE = 0.95
SAMPLE_ROWS = 20_000   # vectors that the rotation is fitted on, at most
ROTATION_STEPS = 30
MISSED = 0.005         # share of pairs just similar enough that may meet in no table
BLOCK_ROWS = 1024      # vectors of one bucket compared at once


def fit_rotations(sample: np.ndarray, bits: int, seed: int = 42) -> np.ndarray:
    """A projection of unit vectors to at least ``bits`` balanced sign bits."""
    size = sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample)  # of the small product: the sample's size doesn't matter
    found, random = [], np.random.default_rng(seed)
    for _ in range(math.ceil(bits / size)):
        rotation, _ = np.linalg.qr(random.normal(size=(size, size)))
        projected = sample @ axes
        for _ in range(ROTATION_STEPS):
            left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (left @ right).T
        found.append(axes @ rotation)
    return np.hstack(found)[:, :bits]


def table_shape(rows: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """Bits per table, so that a bucket holds a few unrelated vectors, and tables.

    Two vectors at an angle differ in a share angle / pi of the bits; the number
    of tables follows from the chance that they agree on all bits of one.
    """
    bits = max(8, math.ceil(math.log2(max(rows, 2))) - 2)
    agree = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def _compare(bucket: pd.DataFrame, table: int, min_cosine: float) -> pd.DataFrame | None:
    """Links among a bucket's rows, or between its two blocks."""
    vectors, keys = np.stack(bucket["vector"]), np.stack(bucket["keys"])
    near = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(near, False)
    if bucket["blocks"].iat[0]:  # two blocks: links within one are found elsewhere
        near &= bucket["block"].values[:, None] != bucket["block"].values
    rows, others = np.nonzero(near)
    if not len(rows):
        return None
    # A pair that meets in several tables counts in the first.
    first = (keys[rows] == keys[others]).argmax(1) == table
    links = np.bincount(rows[first], bucket["copies"].values[others[first]], len(bucket)).astype(np.int64)
    ids, group = bucket["id"].values, np.arange(len(bucket))
    while True:  # the smallest row that links lead to, for every row
        least = group.copy()
        np.minimum.at(least, rows, group[others])
        least = least[least]
        if (least == group).all():
            break
        group = least
    return pd.DataFrame({"id": ids, "links": links, "leads_to": ids[group]})[near.any(1)]


def link_embeddings(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """Groups of near-duplicate vectors, one row per row of ``vectors``.

    Returns ``key``, ``n_links`` (other vectors at a cosine of ``min_cosine`` or
    more), ``component_id`` (the smallest key that links lead to, itself
    included) and ``kept`` (true for the row of that key). A vector that is NULL,
    empty, all zero, or holds NULL or non-finite components links with nothing, nor do
    vectors of different lengths. Keys are distinct; rows without one link with nothing.
    """
    value = F.col(embedding).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(value, lambda x: x != 0) & F.col(key).isNotNull()
    rows = vectors.select(F.col(key).alias("key"), F.when(sound, value).alias("value"))
    # Equal vectors go on as one row.
    classes = stored(rows.where("value is not null").groupBy("value").agg(
        F.min("key").alias("id"), F.count("*").alias("copies")), "vector-classes")
    lengths = [row["n"] for row in classes.groupBy(F.size("value").alias("n")).count().toLocalIterator()]
    found = None
    for length in lengths:
        part = _links_of(classes.where(F.size("value") == length), min_cosine)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("leads_to").alias("b")))
    smallest = groups.groupBy("component").agg(F.min("node").alias("component_id"))
    groups = groups.join(smallest, "component").select(F.col("node").alias("id"), "component_id")
    known = classes.join(links, "id", "left").join(groups, "id", "left").select(
        "value", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(known, "value", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))


def _links_of(classes: DataFrame, min_cosine: float) -> DataFrame:
    """Rows ``(id, links, leads_to)`` for vectors of one length, from every table and block pair."""
    spark = classes.sparkSession
    bits, tables = table_shape(classes.count(), min_cosine)
    sample = np.array([row["value"] for row in classes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toLocalIterator()])
    sample /= np.abs(sample).max(1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    projection = spark.sparkContext.broadcast(fit_rotations(sample, bits * tables))

    @F.arrow_udf("vector array<double>, keys array<long>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        places = 1 << np.arange(bits)
        for values in batches:
            found = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
            found = found / np.abs(found).max(1, keepdims=True)
            found /= np.linalg.norm(found, axis=1, keepdims=True)
            keys = ((found @ projection.value >= 0).reshape(-1, tables, bits) * places).sum(2)
            yield pa.StructArray.from_arrays(
                [pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(kind))
                 for x, kind in ((found, pa.float64()), (keys, pa.int64()))], ["vector", "keys"])

    codes = stored(classes.select("id", "copies", coded("value").alias("code")).select("id", "copies", "code.*"), "codes")
    entries = codes.select("id", F.posexplode("keys").alias("table", "bucket"))
    buckets = entries.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1") \
        .withColumn("parts", F.expr(f"cast(ceil(n / {BLOCK_ROWS}) as int)"))
    met = entries.join(buckets, ["table", "bucket"]).withColumn("block", F.expr("cast(pmod(xxhash64(id), parts) as int)")) \
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    # Small buckets share a task's group; a group holds about as many rows as two blocks.
    width = max(1, (1 << bits) // max(1, classes.count() // BLOCK_ROWS))
    met = met.join(codes, "id").withColumn("shard", F.expr(f"bucket div {width}"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group["blocks"] = group["low"] != group["high"]
        found = [_compare(rows, where[0], min_cosine) for where, rows in
                 group.groupby(["table", "bucket"], sort=False) if len(rows) > 1]
        found = [x for x in found if x is not None]
        return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "leads_to": []})

    return met.groupBy("table", "shard", "low", "high").applyInPandas(compare, "id long, links long, leads_to long")
