"""Samples and the stratified split: exact sizes, layout independence, quotas."""

import math

from pyspark.sql import functions as F

from rookline.learning import features
from rookline.operators import sampling
from rookline.sources.tables import read_table


def test_uniform_sample_size_and_layout(spark, sf_small):
    games = read_table(spark, sf_small, "games")
    a = sampling.uniform_sample(games, 1000, 7, ["id"])
    b = sampling.uniform_sample(games.repartition(13), 1000, 7, ["id"])
    ids_a = {r["id"] for r in a.collect()}
    assert len(ids_a) == 1000
    assert ids_a == {r["id"] for r in b.collect()}
    assert len({r["id"] for r in sampling.uniform_sample(games, 10 ** 9, 7, ["id"]).collect()}) == games.count()


def test_uniform_sample_is_unbiased(spark):
    # Each of 20 rows should be drawn about k/n of the time over many seeds.
    df = spark.range(20)
    picks = None
    for seed in range(200):
        s = sampling.uniform_sample(df, 5, seed, ["id"]).withColumn("seed", F.lit(seed))
        picks = s if picks is None else picks.unionByName(s)
    freq = [r["count"] for r in picks.groupBy("id").count().collect()]
    assert len(freq) == 20 and all(25 <= f <= 75 for f in freq)


def test_sample_per_group(spark, sf_small):
    games = read_table(spark, sf_small, "games")
    got = sampling.sample_per_group(games, "dataset_id", 100, 1, ["id"])
    sizes = {r["dataset_id"]: r["count"] for r in got.groupBy("dataset_id").count().collect()}
    totals = {r["dataset_id"]: r["count"] for r in games.groupBy("dataset_id").count().collect()}
    assert sizes == {k: min(100, v) for k, v in totals.items()}
    again = sampling.sample_per_group(games.repartition(5), "dataset_id", 100, 1, ["id"])
    assert sorted(r["id"] for r in got.collect()) == sorted(r["id"] for r in again.collect())


def test_split_quotas_and_membership(spark, odd_dir):
    rows = features.complete_rows(read_table(spark, odd_dir, "games"))
    split = features.stratified_split(rows)
    n = rows.count()
    v = math.ceil(0.1 * n)
    assert split.count() == n and split.select("id").distinct().count() == n
    per = {(r["result"], r["split"]): r["count"] for r in split.groupBy("result", "split").count().collect()}
    assert sum(c for (_, s), c in per.items() if s == "validation") == v
    for cls in {k[0] for k in per}:
        c = per.get((cls, "train"), 0) + per.get((cls, "validation"), 0)
        assert abs(per.get((cls, "validation"), 0) - c * v / n) < 1
    other = features.stratified_split(rows.repartition(7))
    assert sorted(split.collect()) == sorted(other.collect())


def test_split_small_buckets(spark):
    # Tiny hash buckets force the exact ranking at each class's quota edge.
    df = spark.range(1, 2001).select(F.col("id"), (F.col("id") % 3).cast("smallint").alias("result"))
    old = features.SPLIT_BITS
    try:
        features.SPLIT_BITS = 2
        coarse = features.stratified_split(df)
    finally:
        features.SPLIT_BITS = old
    fine = features.stratified_split(df)
    assert sorted(coarse.collect()) == sorted(fine.collect())
    assert coarse.where(F.col("split") == "validation").count() == 200


def test_large_per_group_samples_match_the_window_rule(spark, sf_small):
    games = read_table(spark, sf_small, "games")
    k = 1200  # above the window group limit: the bucket path is used
    got = sampling.sample_per_group(games, "dataset_id", k, 3, ["id"])
    from pyspark.sql import Window
    order = Window.partitionBy("dataset_id").orderBy(sampling.sample_key(3, "id"), "id")
    want = games.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k).drop("r")
    assert sorted(r["id"] for r in got.collect()) == sorted(r["id"] for r in want.collect())


def test_large_sample_path_equals_top_k(spark, sf_small):
    games = read_table(spark, sf_small, "games")
    small = sampling.uniform_sample(games, 5000, 11, ["id"])
    old = sampling.TOP_K_BUFFER
    try:
        sampling.TOP_K_BUFFER = 10  # force the bucket path
        large = sampling.uniform_sample(games, 5000, 11, ["id"])
    finally:
        sampling.TOP_K_BUFFER = old
    assert sorted(r["id"] for r in small.collect()) == sorted(r["id"] for r in large.collect())
