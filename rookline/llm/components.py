"""Connected components of a graph given as a table of edges.

Each round every node names its smallest neighbour (or itself) as its parent,
and the graph shrinks to the parents. "Smallest" goes by a hash that changes
every second round: two rounds with one order close a star of any size, and the
change of order keeps chains short, so a handful of rounds is enough. All steps are partial aggregations and joins, so a node with very
many edges is no burden to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookline.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``).

    Two nodes have the same ``component``, one of their nodes, exactly when
    edges connect them. Repeated edges, loops and either direction are fine;
    edges with a NULL end are left out.
    """
    links = stored(edges.select("a", "b").where("a is not null and b is not null").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    rounds = []
    while not links.isEmpty():
        turn = F.lit(len(rounds) // 2)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b", turn)).alias("b"))
        parents = stored(least.select(F.col("a").alias("child"), F.when(
            F.xxhash64("b", turn) < F.xxhash64("a", turn), F.col("b")).otherwise(F.col("a")).alias("parent")), "parents")
        rounds.append(parents)
        moved = links.join(parents, F.col("a") == F.col("child")).select(F.col("parent").alias("a"), "b") \
            .join(parents, F.col("b") == F.col("child")).select("a", F.col("parent").alias("b"))
        links = stored(moved.where("a <> b").distinct(), "links")
    labels = nodes.withColumn("component", F.col("node"))
    for parents in rounds:
        labels = labels.join(parents, F.col("component") == F.col("child"), "left") \
            .select("node", F.coalesce("parent", "component").alias("component"))
    return stored(labels, "components")
