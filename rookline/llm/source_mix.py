"""Mix sources to target weights with a low-discrepancy schedule, in DataFrame functions only.

The mix is a row of equally long slots. Slot t gets the t-th point of a
golden-ratio sequence, and the point's place among the cumulated target shares
names the source. Such points fill every interval evenly, so any stretch of
the mix holds the sources in their proportions. Slots have one length whatever
the size of the corpus; where a source's slots miss its target in the end, the
last ones are cut or further ones are added, so that even a source smaller than
a slot gets its share to the word.

Each source's documents are shuffled into one stream of words, cut into blocks
as long as a slot. The k-th slot of a source takes its k-th block; a stream
that ends starts over, up to the cap on repeats.

A source may hold most of the corpus, so no step gathers one: places in a
stream and ranks of slots are running sums within small buckets, on top of the
totals of earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.llm.storage import stored

WEIGHTS = (5, 2, 1)   # dealt to the sources in order, again and again
MAX_REPEATS = 3       # passes over a source at most
BLOCK_WORDS = 64      # length of a slot
SEED = 42             # of the shuffle
BUCKETS = 2048        # parts of a source's stream, and of the schedule
CELLS = 4096          # equal parts of the unit interval through which points find their source
# A whole-number golden-ratio sequence: multiples of an odd number near 2**31 / 1.618, modulo 2**31.
PERIOD, STEP = 1 << 31, 1327217885


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space (NULL: 0)."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\v\f\r", "     "), " "), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def row_digest(key: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED) -> Column:
    """Names a row across runs, and shuffles the rows of a source."""
    return F.xxhash64(F.lit(seed), F.col(key), F.col(source), F.col(text))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, cap: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_size`` and ``target``, both in words.

    Targets share the total by weight. None exceeds ``cap`` times its source;
    what a capped source leaves is shared by the others, again by weight: all
    uncapped targets have one ratio to their weights, found from the sources
    in order of the ratio at which they reach their caps.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source from here on
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))) \
        .withColumn("most", F.col("source_size") * float(cap)).withColumn("full_at", F.col("most") / F.col("weight"))
    everything = Window.partitionBy()
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return sources.withColumn("ratio", left / weight_left) \
        .withColumn("ratio", F.min(F.when(F.col("ratio") <= F.col("full_at"), F.struct("full_at", "ratio"))).over(everything)["ratio"]) \
        .select("source", "source_size",
                F.least("most", F.coalesce(F.col("ratio") * F.col("weight"), F.lit(0.0))).alias("target"))


def schedule(spark: SparkSession, targets: DataFrame, slots: int, block: int) -> DataFrame:
    """Slots in order: ``(slot, source, rank, length)``, rank counting a source's slots from 0.

    A source's slots are ``block`` words long but for its last, and add up to its target, rounded up.
    """
    everything = Window.partitionBy()
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = targets.where("target > 0").select(
        "source", (F.sum("target").over(upto) / F.sum("target").over(everything) * PERIOD).cast("long").alias("stop")) \
        .withColumn("start", F.lag("stop", 1, 0).over(Window.orderBy("stop", F.col("source").asc_nulls_last())))
    width = PERIOD // CELLS
    cells = shares.where("start < stop").withColumn(
        "cell", F.explode(F.expr(f"sequence(start div {width}, (stop - 1) div {width})")))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.expr(f"(id % {PERIOD}) * {STEP} % {PERIOD}").alias("point")) \
        .withColumn("cell", F.expr(f"least(point div {width}, {CELLS - 1})"))
    drawn = points.join(cells, "cell").where("start <= point and point < stop").select("slot", "source") \
        .withColumn("bucket", F.expr(f"slot div {max(1, slots // BUCKETS)}"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = drawn.groupBy("source", "bucket").agg(F.count("*").alias("n"))
    ranks = counts.select("source", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("source", "bucket").orderBy("slot")
    ranked = drawn.withColumn("nth", F.row_number().over(inside)).alias("d").join(
        ranks.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.bucket") == F.col("r.bucket"))) \
        .select("slot", "d.source", (F.col("first") + F.col("nth") - 1).alias("rank"))

    # Slots that a source lacks for its target come after the others: a few for each source at most.
    due = targets.where("target > 0").select("source", F.ceil("target").alias("due"))
    had = counts.groupBy("source").agg(F.sum("n").alias("n"))
    added = due.alias("t").join(had.alias("h"), F.col("t.source").eqNullSafe(F.col("h.source")), "left") \
        .select("t.source", F.coalesce("n", F.lit(0)).alias("n"), F.expr(f"(due - 1) div {block}").alias("last")) \
        .where("n <= last").select("source", F.explode(F.sequence("n", "last")).alias("rank"))
    place = F.row_number().over(Window.orderBy("rank", F.col("source").asc_nulls_last()))
    slotted = ranked.unionByName(added.select((place + F.lit(slots - 1)).cast("long").alias("slot"), "source", "rank"))
    return slotted.alias("s").join(due.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))) \
        .select("slot", "s.source", "rank", F.least(F.lit(block), F.col("due") - F.col("rank") * block).alias("length")) \
        .where("length > 0")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple = WEIGHTS, cap: int = MAX_REPEATS, block: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """How much of each document the mix takes: one row per document.

    Returns ``key``, ``digest`` (of key, source and text, to find the row by),
    ``size``, ``source_size``, ``target``, ``taken`` (words, repeats counted)
    and ``copies`` (times its first word is taken). A NULL text has no words
    and is never taken; NULL is a source like any other. The same rows give the
    same mix, however they are stored; identical rows are interchangeable.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), row_digest(key, text, source, seed).alias("digest"),
                        count_words(F.col(text)).alias("size")) \
        .withColumn("bucket", F.pmod("digest", F.lit(BUCKETS))), "text-sizes")
    targets = stored(source_targets(sizes, weights, cap), "source-targets")
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]

    # Every document's place in the shuffled stream of its source.
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("n")) \
        .select("source", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")).alias("b") \
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))) \
        .select("b.*", "source_size", "target")
    inside = Window.partitionBy("source", "bucket").orderBy("digest", "key", "size")
    placed = sizes.withColumns({"row": F.row_number().over(inside), "upto": F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))}).alias("s").join(
        starts.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source")) & (F.col("s.bucket") == F.col("b.bucket"))) \
        .select("key", "digest", "size", "s.source", "source_size", "target", "s.bucket", "row",
                (F.col("first") + F.col("upto") - F.col("size")).alias("start"))

    # Cut each pass over a document at the edges of blocks, and look the blocks' slots up.
    passes = F.explode(F.when(F.col("size") > 0, F.sequence(F.lit(0), F.lit(cap - 1))).otherwise(F.array(F.lit(0))))
    pieces = placed.withColumn("pass", passes).withColumn("from", F.col("pass") * F.col("source_size") + F.col("start")) \
        .withColumn("rank", F.explode(F.expr(f"sequence(`from` div {block}, (`from` + greatest(size, 1) - 1) div {block})")))
    first, stop = F.greatest(F.col("from"), F.col("rank") * block), F.least(F.col("from") + F.col("size"), (F.col("rank") + 1) * block)
    pieces = pieces.withColumns({"first": first, "stop": stop})
    slotted = schedule(spark, targets, -(-total // block), block)
    words = F.greatest(F.lit(0), F.least("stop", F.col("p.rank") * block + F.col("length")) - F.col("first"))
    return pieces.alias("p").join(slotted.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))
                                  & (F.col("p.rank") == F.col("s.rank")), "left") \
        .withColumn("words", F.when(F.col("slot").isNotNull(), words).otherwise(0)) \
        .groupBy("key", "digest", "size", "source_size", "target", "p.source", "bucket", "row").agg(
            F.sum("words").alias("taken"),
            F.count_if((F.col("words") > 0) & (F.col("first") == F.col("from"))).alias("copies")) \
        .select(F.col("key").alias(key), "digest", "size", "source_size", "target", "taken", "copies")
