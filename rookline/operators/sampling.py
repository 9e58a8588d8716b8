"""Exact-size uniform samples without replacement, in one pass.

Each row gets a pseudo-random 64-bit key, a hash of the seed and the row's
identity, and the sample is the ``k`` rows with the smallest keys. Every
subset of size ``k`` is equally likely, the size is exact (unlike
``DataFrame.sample``), and because the key depends only on the seed and
the row, the same seed gives the same sample however the table is split
into files or partitions.

``orderBy(key).limit(k)`` is planned as a per-partition top-k followed by
a final top-k; per group, ``row_number() <= k`` becomes a window group
limit applied before and after the shuffle, so a hot group is cut down in
every task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def sample_key(seed: int, *identity: str):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])


# Above this size a sample is not kept in per-task top-k buffers; the key
# range holding the k smallest keys is found from bucket counts instead.
TOP_K_BUFFER = 100_000
KEY_BUCKET_BITS = 20


def uniform_sample(df: DataFrame, k: int, seed: int = DEFAULT_SEED, identity: list[str] | None = None) -> DataFrame:
    """``min(k, n)`` rows chosen uniformly; ``identity`` columns name a row (default: all)."""
    identity = identity or df.columns
    key = sample_key(seed, *identity)
    if k <= TOP_K_BUFFER:
        return df.orderBy(key, *identity).limit(k)
    return _smallest_keys(df, k, key, identity)


def _smallest_keys(df: DataFrame, k: int, key, identity: list[str]) -> DataFrame:
    """The ``k`` rows with the smallest keys, without a k-sized buffer in any task.

    Rows are counted per key-prefix bucket (a small table); the bucket where
    the running count passes ``k`` is the only one whose rows are ordered.
    """
    keyed = df.withColumn("_key", key).withColumn("_bucket", F.shiftright("_key", 64 - KEY_BUCKET_BITS))
    counts = keyed.groupBy("_bucket").agg(F.count("*").alias("n"))
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    edge = counts.withColumn("cum", F.sum("n").over(upto)) \
        .where((F.col("cum") - F.col("n") < k) & (F.col("cum") >= k)) \
        .select("_bucket", (F.lit(k) - (F.col("cum") - F.col("n"))).alias("need")).first()
    if edge is None:
        return df
    below = keyed.where(F.col("_bucket") < edge["_bucket"])
    at = keyed.where(F.col("_bucket") == edge["_bucket"]).orderBy("_key", *identity).limit(int(edge["need"]))
    return below.unionByName(at).drop("_key", "_bucket")


# Spark cuts each group to its first rows before the shuffle only up to this
# many rows per group (spark.sql.optimizer.windowGroupLimitThreshold).
WINDOW_GROUP_LIMIT = 1000


def sample_per_group(df: DataFrame, group: str, k: int, seed: int = DEFAULT_SEED,
                     identity: list[str] | None = None) -> DataFrame:
    """``min(k, n)`` rows chosen uniformly from every value of ``group`` (NULL included)."""
    identity = identity or df.columns
    key = sample_key(seed, *identity)
    if k <= WINDOW_GROUP_LIMIT:
        order = Window.partitionBy(group).orderBy(key, *identity)
        return df.withColumn("_pick", F.row_number().over(order)).where(F.col("_pick") <= k).drop("_pick")
    return _smallest_keys_per_group(df, group, k, key, identity)


def _smallest_keys_per_group(df: DataFrame, group: str, k: int, key, identity: list[str]) -> DataFrame:
    """Per group, the ``k`` rows with the smallest keys, never ranking a whole group in one task.

    Rows are counted per (group, key-prefix bucket); the bucket where each
    group's running count passes ``k`` is found from those counts, and only
    that bucket's rows are ranked.
    """
    keyed = df.withColumn("_key", key).withColumn("_bucket", F.shiftright("_key", 64 - KEY_BUCKET_BITS)) \
        .withColumn("_g", F.col(group))
    counts = keyed.groupBy("_g", "_bucket").agg(F.count("*").alias("n"))
    upto = Window.partitionBy("_g").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    edges = counts.withColumn("cum", F.sum("n").over(upto)) \
        .where((F.col("cum") - F.col("n") < k) & (F.col("cum") >= k)) \
        .select("_g", F.col("_bucket").alias("_edge"), (F.lit(k) - (F.col("cum") - F.col("n"))).alias("_need"))
    # One edge row per group; a group with at most k rows has none and is kept whole.
    joined = keyed.join(edges, keyed["_g"].eqNullSafe(edges["_g"]), "left").drop(edges["_g"])
    whole = joined.where(F.col("_edge").isNull() | (F.col("_bucket") < F.col("_edge")))
    rank = Window.partitionBy("_g").orderBy("_key", *identity)
    edge_rows = joined.where(F.col("_bucket") == F.col("_edge")) \
        .withColumn("_pick", F.row_number().over(rank)).where(F.col("_pick") <= F.col("_need")).drop("_pick")
    return whole.unionByName(edge_rows).drop("_key", "_bucket", "_g", "_edge", "_need")
