"""Moves, opening trees and players' records from whole game records.

Move text follows a record's first empty line. Comments in braces and white space
separate its tokens; a result ends it. Everything is native Spark: the text is cut
into an array of tokens and comments, and higher-order functions pair each
half-move with the comments behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.functions import codecs
from rookline.operators import scan
from rookline.session import scratch_path

GAME_ENDS = ["1-0", "0-1", "1/2-1/2", "*"]
PIECES = r"\{[^}]*\}?|[^\s{]+"   # a comment, closed or not, or a token
MOVE_NUMBER = r"^[0-9]+\.+$"

EVAL_LIMIT = 10      # pawns
COMMON_SHARE = 1000  # a sequence is common if one record in so many begins with it


def _pieces(pgn: Column) -> Column:
    """Half-moves and comments of a record, in order, up to the result."""
    text = F.get(F.split(pgn, "\n\n", 2), 1)
    return F.filter(F.regexp_extract_all(text, F.lit(PIECES), F.lit(0)), lambda piece: ~piece.rlike(MOVE_NUMBER))


def _with_moves(records: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``pieces`` and ``places`` (1-based, of the half-moves among the pieces), also for records without any.

    No filter stands on the computed columns: pushed down, it would cut every text again.
    """
    cut = records.select(*keys, _pieces(F.col("pgn")).alias("pieces")) \
        .withColumn("end", F.array_position(F.transform("pieces", lambda piece: piece.isin(GAME_ENDS)), True)) \
        .withColumn("pieces", F.when(F.col("end") > 0, F.slice("pieces", F.lit(1), (F.col("end") - 1).cast("int"))).otherwise(F.col("pieces")))
    numbered = F.transform("pieces", lambda piece, i: F.when(~piece.startswith("{"), i + 1))
    return cut.select(*keys, "pieces", F.filter(numbered, lambda place: place.isNotNull()).alias("places"))


def _tag(comments: Column, name: str) -> Column:
    """Value of the first ``[%name value]`` in some comments; empty if there is none."""
    return F.regexp_extract(comments, rf"\[%{name} ([^\]{{}}]*)\]", 1)


def with_half_move_count(records: DataFrame) -> DataFrame:
    """Add ``half_moves``: how many half-moves the record's ``pgn`` holds (0 if none)."""
    return _with_moves(records, *records.columns).select(*records.columns, F.coalesce(F.size("places"), F.lit(0)).alias("half_moves"))


def _number(score: Column) -> Column:
    """Evaluation in pawns; NULL for a mate or another form."""
    return F.when(score.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), score.try_cast("double"))


def _mate(score: Column) -> Column:
    """Moves to the mate that an evaluation announces, negative if Black mates; else NULL."""
    return F.when(score.rlike("^#[+-]?[0-9]+$"), F.substring(score, 2, 20).try_cast("int"))


def _places_and_next() -> Column:
    """Of each half-move, its place among the pieces (``at``) and that of the next one (``next``)."""
    return F.arrays_zip(F.col("places").alias("at"), F.slice(F.concat("places", F.array(F.size("pieces") + 1)), 2, 1 << 30).alias("next"))


def _comments(move: Column) -> Column:
    """What stands between a half-move and the next one."""
    return F.array_join(F.slice("pieces", move["at"] + 1, move["next"] - move["at"] - 1), " ")


def half_moves(records: DataFrame) -> DataFrame:
    """One row per half-move of ``(dataset, first_line_no, pgn)`` records, with its clock and evaluation.

    ``san`` is the token verbatim. ``clock_seconds``, ``eval`` and ``mate_in`` come
    from the comments before the next half-move: the first of each kind counts, and
    one in another form is NULL. Records without half-moves give no row.
    """
    keys = ["dataset", "first_line_no"]
    found = _with_moves(records, *keys).select(*keys, "pieces", F.posexplode(_places_and_next()))
    moves = found.select(*keys, (F.col("pos") + 1).alias("ply"), F.get("pieces", F.col("col.at") - 1).alias("san"), _comments(F.col("col")).alias("comments")) \
        .withColumns({"clock": _tag(F.col("comments"), "clk"), "score": _tag(F.col("comments"), "eval")})
    clock = F.split("clock", ":")
    seconds = F.get(clock, 0).try_cast("long") * 3600 + F.get(clock, 1).try_cast("long") * 60 + F.get(clock, 2).try_cast("long")
    return moves.select(
        *keys, "ply", "san", F.when(F.col("clock").rlike("^[0-9]+:[0-9]{2}:[0-9]{2}$"), seconds.try_cast("int")).alias("clock_seconds"),
        _number(F.col("score")).alias("eval"), _mate(F.col("score")).alias("mate_in"))


def move_accuracy(records: DataFrame) -> DataFrame:
    """Mean loss per half-move of every player, in pawns, by the engine evaluations in the records.

    A half-move counts if it and the one before it are evaluated; what the
    player's own prospects fall by is its loss. Evaluations are held to
    ``EVAL_LIMIT`` pawns either way, which is also what a mate is worth. Losses are
    added up inside each record, so only one row per record and player is grouped.
    """
    header = scan.header_block("pgn")
    named = records.select("pgn", *[scan.tag_value(header, tag).alias(tag) for tag in ("White", "Black")])
    limit = F.lit(float(EVAL_LIMIT))

    def value(score: Column) -> Column:
        mate = _mate(score)
        return F.when(mate < 0, -limit).when(mate >= 0, limit).otherwise(F.greatest(-limit, F.least(limit, _number(score))))

    def held(score: Column) -> Column:  # greatest and least skip NULLs
        return F.when(_mate(score).isNotNull() | _number(score).isNotNull(), value(score))

    def loss(now: Column, i: Column) -> Column:
        rise = now - F.get("values", i - 1)
        return F.when(rise.isNotNull(), F.greatest(F.lit(0.0), F.when(i % 2 == 0, -rise).otherwise(rise)))

    losses = _with_moves(named, "White", "Black") \
        .select("White", "Black", F.transform(_places_and_next(), lambda move: _tag(_comments(move), "eval")).alias("scores")) \
        .select("White", "Black", F.transform("scores", held).alias("values")) \
        .select("White", "Black", F.transform("values", loss).alias("losses"))
    alone = F.coalesce(F.col("White") == F.col("Black"), F.lit(False))  # one name on both sides has one row

    def side(name: str, parity: int) -> Column:
        own = F.filter("losses", lambda lost, i: lost.isNotNull() & ((i % 2 == parity) | alone))
        return F.struct(F.col(name).alias("player"), own.alias("own"))

    sides = losses.select(F.explode(F.when(alone, F.array(side("White", 0))).otherwise(F.array(side("White", 0), side("Black", 1)))).alias("side"))
    totals = sides.select("side.player", F.size("side.own").cast("long").alias("half_moves"),
                          F.aggregate("side.own", F.lit(0.0), lambda a, b: a + b).alias("lost"))
    return totals.where("player is not null and half_moves > 0").groupBy("player").agg(
        F.count("*").alias("games"), F.sum("half_moves").alias("half_moves"), (F.sum("lost") / F.sum("half_moves")).alias("mean_loss"))


def common_openings_tree(spark: SparkSession, records: DataFrame, share: int = COMMON_SHARE) -> DataFrame:
    """Every sequence of first half-moves that at least one record in ``share`` begins with, and how its games ended.

    Longer sequences are counted only for records whose shorter beginning is
    common, a few half-moves further at a time, so rare ones are never all listed.
    At most ``share`` sequences of one length can be common, which bounds what is
    sent to every task.
    """
    keys = ["dataset", "first_line_no"]
    games = _with_moves(records.withColumn("result", codecs.encode_result(scan.tag_value(scan.header_block("pgn"), "Result"))), *keys, "result") \
        .select("result", F.transform("places", lambda place: F.get("pieces", place - 1)).alias("moves"))
    path = scratch_path(spark, "game-moves")
    games.write.parquet(path)
    games = spark.read.schema("result short, moves array<string>").parquet(path).where(F.size("moves") > 0)
    total, longest = games.agg(F.count("*"), F.coalesce(F.max(F.size("moves")), F.lit(0))).first()

    def beginning(plies: Column) -> Column:
        return F.array_join(F.slice("moves", F.lit(1), plies), " ")

    def won(code: int, name: str) -> Column:
        return F.count_if(F.col("result") == code).alias(name)

    depth, levels, left = 0, [], games
    while depth < longest:
        further = min(depth + max(1, depth // 2), longest)
        steps = F.sequence(F.lit(depth + 1), F.least(F.size("moves"), F.lit(further)))
        counted = left.where(F.size("moves") > depth).select("result", "moves", F.explode(steps).alias("plies")) \
            .select("result", "plies", beginning(F.col("plies")).alias("moves")) \
            .groupBy("moves", "plies").agg(F.count("*").alias("games"), won(2, "white_wins"), won(1, "draws"), won(0, "black_wins")) \
            .where(F.col("games") * share >= total)
        level = scratch_path(spark, "common-beginnings")
        counted.write.parquet(level)
        levels.append(level)
        deepest = spark.read.schema(counted.schema).parquet(level).where(F.col("plies") == further).select(F.col("moves").alias("common"))
        if deepest.isEmpty():
            break
        left = games.join(F.broadcast(deepest), beginning(F.lit(further)) == F.col("common"), "left_semi")
        depth = further
    schema = "moves string, plies int, games long, white_wins long, draws long, black_wins long"
    return spark.read.schema(schema).parquet(*levels) if levels else spark.createDataFrame([], schema)


def player_records(lines: DataFrame) -> DataFrame:
    """Games, results, distinct opponents and highest rating of every name in a White or Black tag.

    Results are summed per pair of names first. So a name that half of all games
    carry, such as ``?``, is spread over its opponents and meets in no single task.
    """
    header = scan.header_block("pgn")
    games = scan.header_records(lines, extra_tags=["White", "Black"]).select(
        *[scan.tag_value(header, tag).alias(tag) for tag in ("White", "Black")],
        codecs.encode_result(scan.tag_value(header, "Result")).alias("result"),
        *[codecs.encode_elo(scan.tag_value(header, tag)).alias(tag) for tag in ("WhiteElo", "BlackElo")])

    def side(own: str, other: str, wins: int) -> Column:
        return F.struct(F.col(own).alias("player"), F.col(other).alias("opponent"), F.lit(own == "White").alias("white"),
                        F.lit(wins).alias("win"), F.col(f"{own}Elo").alias("rating"))

    pairs = games.select("result", F.explode(F.array(side("White", "Black", 2), side("Black", "White", 0))).alias("side")) \
        .select("result", "side.*").where("player is not null").groupBy("player", "opponent").agg(
            F.count("*").alias("games"), F.count_if("white").alias("white_games"), F.count_if(F.col("result") == F.col("win")).alias("wins"),
            F.count_if(F.col("result") == 1).alias("draws"), F.count_if(F.col("result") == 2 - F.col("win")).alias("losses"),
            F.max("rating").alias("peak_rating"))
    sums = [F.sum(name).alias(name) for name in ("games", "white_games", "wins", "draws", "losses")]
    return pairs.groupBy("player").agg(*sums, F.count("opponent").alias("opponents"), F.max("peak_rating").alias("peak_rating"))
