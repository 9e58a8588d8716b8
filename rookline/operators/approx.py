"""One-pass approximate summaries with bounded error and small memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
QUANTILE_ACCURACY = 10000     # rank error at most m / 10000
DISTINCT_RSD = 0.01           # relative standard deviation of the distinct-count sketch
TRACKED_OPENINGS = 10000      # by the heavy-hitter sketch: counts are off by at most n / 2500


def heavy_openings(games: DataFrame, top: int = 10, tracked: int = TRACKED_OPENINGS) -> DataFrame:
    """Approximate ``top`` most played openings from one sketch per task; NULL, a group of its own, is counted exactly."""
    found = games.agg(F.expr(f"approx_top_k(opening, {top}, {tracked})").alias("best"), F.count_if(F.col("opening").isNull()).alias("unnamed"))
    named = F.filter(F.transform("best", lambda x: F.struct(x["item"].alias("opening"), x["count"].alias("games_estimate"))),
                     lambda x: x["opening"].isNotNull())
    unnamed = F.array(F.struct(F.lit(None).cast("string").alias("opening"), F.col("unnamed").alias("games_estimate")))
    return found.select(F.inline(F.concat(named, unnamed))).where("games_estimate > 0") \
        .orderBy(F.desc("games_estimate"), F.asc_nulls_last("opening")).limit(top)


def distinct_openings(games: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct non-NULL opening names per dataset (HyperLogLog++)."""
    return games.groupBy("dataset_id").agg(
        F.approx_count_distinct("opening", rsd).cast("long").alias("openings_estimate"))


def rating_quantiles(games: DataFrame, qs: list[float] | None = None,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate rating percentiles for each colour (Greenwald-Khanna summaries)."""
    qs = qs or QUANTILES
    agg = games.agg(F.percentile_approx("white_elo", qs, accuracy).alias("white"),
                    F.percentile_approx("black_elo", qs, accuracy).alias("black"))
    rows = []
    for colour in ("white", "black"):
        rows.append(agg.select(F.lit(colour).alias("colour"),
                               F.posexplode(colour).alias("i", "rating")))
    out = rows[0].unionByName(rows[1])
    q_of = F.create_map(*[x for i, q in enumerate(qs) for x in (F.lit(i), F.lit(float(q)))])
    return out.select("colour", q_of[F.col("i")].alias("q"), F.col("rating").cast("int").alias("rating"))
