"""Model inputs: complete rows, standardisation, features and the stratified split.

All of it is native Spark: the scaler is two aggregates per input, the
features are column arithmetic with the three fitted statistics inlined
as literals, and the split ranks rows by a seeded hash without ever
sorting a whole class in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookline.functions import codecs

TARGET = "result"
INPUTS = ["white_elo", "black_elo", "eco", "time_control"]
NUMERIC = ["white_elo", "black_elo", "time_control"]  # in model input order
LOG1P = {"time_control"}
MIN_ROWS = 100
SEED = 42
VALIDATION_SHARE = 0.1
SPLIT_BITS = 12  # hash prefix buckets used to find each class's quota boundary


def complete_rows(games: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Games whose target and four inputs are all present (opening not needed), with any ``keep`` columns."""
    cols = ["id", TARGET] + INPUTS + (keep or [])
    cond = F.lit(True)
    for c in [TARGET] + INPUTS:
        cond = cond & F.col(c).isNotNull()
    return games.where(cond).select(*cols)


def numeric_input(name: str, source: Column | None = None) -> Column:
    c = (F.col(name) if source is None else source).cast("double")
    # A stored time control may be negative (-5+0); it counts as no time, so that every input is finite.
    return F.log1p(F.greatest(c, F.lit(0.0))) if name in LOG1P else c


def fit_scaler(rows: DataFrame) -> DataFrame:
    """Mean and population standard deviation per numeric input (scale 1.0 when 0)."""
    aggs = []
    for name in NUMERIC:
        x = numeric_input(name)
        aggs += [F.avg(x).alias(f"{name}__mean"), F.stddev_pop(x).alias(f"{name}__sd")]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__mean`, `{n}__sd`" for n in NUMERIC)
    long = wide.selectExpr(f"stack({len(NUMERIC)}, {stack}) as (feature, mean, sd)")
    return long.select("feature", "mean",
                       F.when((F.col("sd") == 0) | F.col("sd").isNull(), F.lit(1.0))
                       .otherwise(F.col("sd")).alias("scale"))


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """The three fitted (mean, scale) pairs, read as metadata."""
    return {r["feature"]: (float(r["mean"]), float(r["scale"])) for r in scaler.collect()}


def standardised(stats: dict[str, tuple[float, float]], sources: dict[str, Column] | None = None) -> Column:
    """The numeric inputs in model order, each ``(x - mean) / scale``, as 32-bit floats."""
    parts = []
    for name in NUMERIC:
        mean, scale = stats[name]
        x = numeric_input(name, (sources or {}).get(name))
        parts.append(((x - F.lit(mean)) / F.lit(scale)).cast("float"))
    return F.array(*parts)


def build_features(rows: DataFrame, stats: dict[str, tuple[float, float]],
                   keep: list[str] | None = None) -> DataFrame:
    """``(id, numeric ARRAY<FLOAT>, eco_index BIGINT, label BIGINT)`` per complete row,
    plus any ``keep`` columns carried through unchanged."""
    return rows.select("id", standardised(stats).alias("numeric"),
                       F.col("eco").cast("long").alias("eco_index"),
                       F.col(TARGET).cast("long").alias("label"), *(keep or []))


def _quotas(class_counts: dict[int, int], share: float) -> dict[int, int]:
    """Validation rows per class: ``ceil(share * n)`` shared by largest remainder."""
    n = sum(class_counts.values())
    total = math.ceil(share * n)
    floors, rema = {}, []
    for c, k in sorted(class_counts.items()):
        floors[c] = (k * total) // n
        rema.append(((k * total) % n, -c, c))
    left = total - sum(floors.values())
    for _, _, c in sorted(rema, reverse=True)[:left]:
        floors[c] += 1
    return floors


def stratified_split(rows: DataFrame, label: str = TARGET, key: str = "id", seed: int = SEED,
                     share: float = VALIDATION_SHARE) -> DataFrame:
    """Adds ``split`` ('train' or 'validation') to every row.

    Within each class the rows with the smallest seeded hashes go to
    validation, as many as the class's quota. Counting rows per
    (class, hash-prefix bucket), a small table at any size, locates the
    bucket where each quota ends; only rows of that one bucket per class
    are ranked exactly. The result depends on the seed and the keys only,
    not on files or partitions.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    keyed = rows.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", 64 - SPLIT_BITS))
    buckets: dict[int, list[tuple[int, int]]] = {}
    for r in keyed.groupBy(label, "_bucket").agg(F.count("*").alias("n")).collect():
        buckets.setdefault(r[0], []).append((r["_bucket"], r["n"]))
    class_counts = {c: sum(n for _, n in found) for c, found in buckets.items()}
    if not class_counts:
        return rows.withColumn("split", F.lit(None).cast("string"))
    edge = {}  # of each class: the bucket where its quota ends, and the rows needed from it
    for c, need in _quotas(class_counts, share).items():
        for bucket, n in sorted(buckets[c]):
            if 0 < need <= n:
                edge[c] = (bucket, need)
            need -= n

    def lookup(i: int) -> Column:
        pairs = []
        for c in class_counts:
            b, need = edge.get(c, (-(2 ** 63), 0))
            pairs += [F.lit(c), F.lit(b if i == 0 else need).cast("long")]
        return F.create_map(*pairs)[F.col(label)]

    edge_bucket, need = lookup(0), lookup(1)
    at_edge = F.col("_bucket") == edge_bucket
    inside = keyed.where(~at_edge).withColumn("_val", F.col("_bucket") < edge_bucket)
    rank = Window.partitionBy(label).orderBy("_h", key)
    boundary = keyed.where(at_edge).withColumn("_val", F.row_number().over(rank) <= need)
    both = inside.unionByName(boundary)
    return both.withColumn("split", F.when(F.col("_val"), F.lit("validation")).otherwise(F.lit("train"))) \
        .drop("_h", "_bucket", "_val")


def request_checks(requests: DataFrame) -> tuple[Column, Column, Column]:
    """Encoded ECO, encoded time control and the first problem (ECO first) of a request."""
    eco = codecs.encode_eco("eco")
    tc = codecs.encode_time_control("time_control")
    error = F.when(eco.isNull(), F.lit("bad eco")) \
        .when(tc.isNull(), F.lit("bad time control")) \
        .when(F.col("white_elo").isNull() | F.col("black_elo").isNull(), F.lit("missing rating"))
    return eco, tc, error


def validate_requests(requests: DataFrame) -> DataFrame:
    """Encoded request inputs and the first problem of a bad request."""
    eco, tc, error = request_checks(requests)
    return requests.select("request_id", "white_elo", "black_elo", eco.alias("eco_code"),
                           tc.alias("time_control_seconds"), error.alias("error"))
