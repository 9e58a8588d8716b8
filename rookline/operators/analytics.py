"""Reports over the typed games store.

Every report is a declarative plan: a pruned Parquet scan, a partial
(map-side) aggregate, one shuffle on the grouping key and a final
aggregate, with top-k cuts planned as ``TakeOrderedAndProject`` or a
window group limit. Joins with the dataset registry happen after the
games are aggregated, so the registry side is a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookline.functions import codecs
from rookline.functions.arith import rounded_mean, rounded_ratio, share_of

TOP_K = 10
MIN_GAMES_FOR_RATES = 100  # openings need strictly more games than this

# Rating-difference buckets (white minus black), tested in this order; the
# first match wins and a NULL difference falls through to the last label.
ELO_DIFF_BUCKETS = [
    ("< -200", lambda d: d < -200),
    ("-200 to -50", lambda d: d <= -50),
    ("-50 to 50", lambda d: d <= 50),
    ("50 to 200", lambda d: d <= 200),
]
ELO_DIFF_OTHER = "> 200"

RATING_BAND_WIDTH = 200


def _wins(code: int) -> Column:
    return F.count_if(F.col("result") == code)


def elo_diff_bucket(white: Column | str = "white_elo", black: Column | str = "black_elo") -> Column:
    w = F.col(white) if isinstance(white, str) else white
    b = F.col(black) if isinstance(black, str) else black
    d = w.cast("long") - b.cast("long")
    expr = None
    for label, test in ELO_DIFF_BUCKETS:
        expr = F.when(test(d), F.lit(label)) if expr is None else expr.when(test(d), F.lit(label))
    return expr.otherwise(F.lit(ELO_DIFF_OTHER))


def _outcome_rates(total: str = "total_games") -> list[Column]:
    return [
        rounded_ratio("white_wins", total, 3).alias("white_win_rate"),
        rounded_ratio("draws", total, 3).alias("draw_rate"),
        rounded_ratio("black_wins", total, 3).alias("black_win_rate"),
    ]


def _outcome_counts() -> list[Column]:
    return [
        F.count("*").alias("total_games"),
        _wins(2).alias("white_wins"),
        _wins(0).alias("black_wins"),
        _wins(1).alias("draws"),
    ]


def common_openings(games: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most played openings; NULL opening is a group of its own."""
    counts = games.groupBy("opening").agg(F.count("*").alias("games"))
    return counts.orderBy(F.desc("games"), F.asc_nulls_last("opening")).limit(k)


def opening_counts(games: DataFrame) -> DataFrame:
    """Games per opening, every opening."""
    return games.groupBy("opening").agg(F.count("*").alias("games"))


def opening_winrates(games: DataFrame, k: int = TOP_K, min_games: int = MIN_GAMES_FOR_RATES) -> DataFrame:
    """Outcome counts and white win rate of openings with more than ``min_games`` games;
    the ``k`` with the highest rounded rate."""
    per = games.groupBy("opening").agg(*_outcome_counts()).where(F.col("total_games") > min_games)
    per = per.select("opening", "total_games", "white_wins", "black_wins", "draws",
                     rounded_ratio("white_wins", "total_games", 3).alias("white_win_rate"))
    return per.orderBy(F.desc("white_win_rate"), F.asc_nulls_last("opening")).limit(k)


def ratings(games: DataFrame) -> DataFrame:
    """Mean rating per colour and the extreme ratings of either colour."""
    return games.agg(
        rounded_mean("white_elo", 2).alias("avg_white_elo"),
        rounded_mean("black_elo", 2).alias("avg_black_elo"),
        F.min(F.least("white_elo", "black_elo")).alias("min_elo"),
        F.max(F.greatest("white_elo", "black_elo")).alias("max_elo"),
    )


def elo_diff_winrates(games: DataFrame) -> DataFrame:
    """White win rate per rating-difference bucket, ordered by bucket label."""
    per = games.groupBy(elo_diff_bucket().alias("bucket")).agg(
        F.count("*").alias("total_games"), _wins(2).alias("white_wins"))
    return per.select("bucket", "total_games",
                      rounded_ratio("white_wins", "total_games", 3).alias("white_win_rate")) \
        .orderBy("bucket")


def game_count(games: DataFrame) -> DataFrame:
    return games.agg(F.count("*").alias("count"))


def decode_result_table(games: DataFrame) -> DataFrame:
    per = games.groupBy(F.col("result").alias("code")).agg(F.count("*").alias("games"))
    return per.select("code", "games", codecs.decode_result("code").alias("text"))


def decode_eco_table(games: DataFrame) -> DataFrame:
    per = games.groupBy(F.col("eco").alias("code")).agg(F.count("*").alias("games"))
    return per.select("code", "games", codecs.decode_eco("code").alias("text"))


def decode_time_control_table(games: DataFrame) -> DataFrame:
    per = games.groupBy(F.col("time_control").alias("seconds")).agg(F.count("*").alias("games"))
    return per.select("seconds", "games", codecs.decode_time_control("seconds").alias("speed"))


def decode_games(games: DataFrame) -> DataFrame:
    """Every game in readable form through the feature decoders."""
    from rookline.functions.registry import decode_columns
    return decode_columns(games, ["id"], ["dataset_id"])


def eco_opening_names(games: DataFrame) -> DataFrame:
    """Per opening code: games, distinct opening names and the most common name."""
    pairs = games.where(F.col("eco").isNotNull()).groupBy("eco", "opening").agg(F.count("*").alias("n"))
    # min over (-n, opening) picks the highest count, then the smallest text.
    best = F.min(F.when(F.col("opening").isNotNull(), F.struct((-F.col("n")).alias("neg"), "opening")))
    return pairs.groupBy("eco").agg(
        F.sum("n").alias("games"),
        F.count("opening").alias("names"),
        best["opening"].alias("top_opening"),
    )


def time_control_distribution(games: DataFrame) -> DataFrame:
    total = games.select(F.count("*")).scalar()
    per = games.groupBy("time_control").agg(F.count("*").alias("games"))
    return per.select("time_control", "games", share_of("games", total).alias("share"))


def speed_class_winrates(games: DataFrame) -> DataFrame:
    per = games.groupBy(codecs.decode_time_control("time_control").alias("speed")).agg(*_outcome_counts())
    return per.select("speed", "total_games", *_outcome_rates())


def eco_code_counts(games: DataFrame) -> DataFrame:
    total = games.select(F.count("*")).scalar()
    per = games.groupBy(codecs.decode_eco("eco").alias("code")).agg(F.count("*").alias("games"))
    return per.select("code", "games", share_of("games", total).alias("share"))


def _rated(games: DataFrame, width: int) -> DataFrame:
    """Games with both ratings, and the band that their mean falls into."""
    both = games.where(F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull())
    pair_sum = F.col("white_elo").cast("long") + F.col("black_elo").cast("long")
    return both.withColumn("band_start", (F.floor(pair_sum / F.lit(2 * width)) * width).cast("int"))


def rating_band_outcomes(games: DataFrame, width: int = RATING_BAND_WIDTH) -> DataFrame:
    """Outcome rates by band of the two players' mean rating."""
    per = _rated(games, width).groupBy("band_start").agg(*_outcome_counts())
    return per.select("band_start", "total_games", *_outcome_rates())


def _ratings_aggs() -> list[Column]:
    return [
        F.count("*").alias("games"),
        rounded_mean("white_elo", 2).alias("avg_white_elo"),
        rounded_mean("black_elo", 2).alias("avg_black_elo"),
        F.min(F.least("white_elo", "black_elo")).alias("min_elo"),
        F.max(F.greatest("white_elo", "black_elo")).alias("max_elo"),
    ]


def _with_names(per_dataset: DataFrame, datasets: DataFrame, how: str) -> DataFrame:
    """Attach registry names to per-dataset aggregates (both sides small)."""
    names = datasets.select(F.col("id").alias("dataset_id"), "name")
    return per_dataset.join(names, "dataset_id", how)


def ratings_by_dataset(games: DataFrame, datasets: DataFrame) -> DataFrame:
    per = games.groupBy("dataset_id").agg(*_ratings_aggs())
    return _with_names(per, datasets, "left").select(
        "dataset_id", "name", "games", "avg_white_elo", "avg_black_elo", "min_elo", "max_elo")


def game_count_by_dataset(games: DataFrame, datasets: DataFrame) -> DataFrame:
    per = games.groupBy("dataset_id").agg(F.count("*").alias("games"))
    return _with_names(per, datasets, "left").select("dataset_id", "name", "games")


def opening_rating_profile(games: DataFrame, min_games: int = MIN_GAMES_FOR_RATES) -> DataFrame:
    both = F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull()
    diff = F.when(both, F.col("white_elo").cast("long") - F.col("black_elo").cast("long"))
    per = games.groupBy("opening").agg(
        F.count("*").alias("total_games"),
        rounded_mean("white_elo", 2).alias("avg_white_elo"),
        rounded_mean("black_elo", 2).alias("avg_black_elo"),
        rounded_mean(diff, 2).alias("avg_diff"),
    )
    return per.where(F.col("total_games") > min_games)


def _openings_by_name(games: DataFrame, datasets: DataFrame, measures: list[Column]) -> DataFrame:
    """Additive ``measures`` per dataset name and opening; several ids may share a name."""
    per = games.groupBy("dataset_id", "opening").agg(*measures)
    sums = [F.sum(c).alias(c) for c in per.columns[2:]]
    return _with_names(per, datasets, "inner").groupBy("name", "opening").agg(*sums)


def opening_winrates_by_dataset(games: DataFrame, datasets: DataFrame,
                                min_games: int = MIN_GAMES_FOR_RATES) -> DataFrame:
    named = _openings_by_name(games, datasets, _outcome_counts()).where(F.col("total_games") > min_games)
    return named.select(
        F.col("name").alias("dataset"), "opening", "total_games", "white_wins", "black_wins", "draws",
        rounded_ratio("white_wins", "total_games", 3).alias("white_win_rate"))


def opening_popularity_by_dataset(games: DataFrame, datasets: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` openings of every registered dataset name with their share of its games.

    ``row_number() <= k`` is planned as a window group limit, applied before
    the shuffle as well as after it, so no dataset's full opening list is
    sorted in one task.
    """
    per = _openings_by_name(games, datasets, [F.count("*").alias("games")])
    # Totals come from the per-opening counts, not a second pass over the games.
    totals = per.groupBy(F.col("name").alias("_name")).agg(F.sum("games").alias("dataset_games"))
    order = Window.partitionBy("name").orderBy(F.desc("games"), F.asc_nulls_last("opening"))
    top = per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(totals, F.col("name").eqNullSafe(F.col("_name"))).select(
        "name", F.col("rank").cast("int").alias("rank"), "opening", "games", share_of("games", "dataset_games").alias("share"))


def opening_trend_by_month(games: DataFrame, datasets: DataFrame, k: int = TOP_K) -> DataFrame:
    """Share of each of the ``k`` most played openings in every dataset, also where it was never played.

    ``rank`` is the opening's place over all stored games, with or without a dataset.
    """
    top = common_openings(games).limit(k).collect()
    leaders = games.sparkSession.createDataFrame(
        [(i, r["opening"]) for i, r in enumerate(top, 1)], "rank int, leader string")
    per = _openings_by_name(games, datasets, [F.count("*").alias("played")])
    # k rows for each dataset name that has games, whatever the number of games.
    listed = per.groupBy(F.col("name").alias("dataset")).agg(F.sum("played").alias("dataset_games")).join(F.broadcast(leaders))
    same = F.col("dataset").eqNullSafe(F.col("name")) & F.col("leader").eqNullSafe(F.col("opening"))
    return listed.join(per, same, "left").withColumn("games", F.coalesce("played", F.lit(0))).select(
        F.col("dataset").alias("name"), "rank", F.col("leader").alias("opening"), "games", share_of("games", "dataset_games").alias("share"))


def draw_rate_by_rating_and_speed(games: DataFrame, width: int = RATING_BAND_WIDTH) -> DataFrame:
    """Draw rate by speed class and band of the two players' mean rating."""
    per = _rated(games, width).groupBy(codecs.decode_time_control("time_control").alias("speed"), "band_start").agg(
        F.count("*").alias("total_games"), _wins(1).alias("draws"))
    return per.select("speed", "band_start", "total_games", "draws", rounded_ratio("draws", "total_games", 3).alias("draw_rate"))


def white_advantage_by_month(games: DataFrame, datasets: DataFrame) -> DataFrame:
    per = games.groupBy("dataset_id").agg(*_outcome_counts())
    named = _with_names(per, datasets, "inner")
    return named.select("name", "total_games", *_outcome_rates())


def elo_diff_winrates_by_speed(games: DataFrame) -> DataFrame:
    per = games.groupBy(
        codecs.decode_time_control("time_control").alias("speed"), elo_diff_bucket().alias("bucket"),
    ).agg(F.count("*").alias("total_games"), _wins(2).alias("white_wins"))
    return per.select("speed", "bucket", "total_games",
                      rounded_ratio("white_wins", "total_games", 3).alias("white_win_rate"))
