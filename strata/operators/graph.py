"""Graph operators: ancestor closure of a hierarchy and connected components.

Both are loops of joins and aggregations whose number of rounds grows with the
logarithm of the graph's depth, with no limit on rounds, levels or rows.  Each
round's result is checkpointed to the session's checkpoint folder, so lineage
stays short and a lost executor costs one round.  Set
``spark.cleaner.referenceTracking.cleanCheckpoints`` to have Spark delete the
files of rounds that nothing refers to any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root, stored


def hierarchy_closure(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Every ancestor of every child in ``edges(child, parent)``, with the fewest steps.

    Distances double each round: a pair more than ``step`` and at most
    ``2 * step`` apart is a pair exactly ``step`` apart followed by a known one.
    Only distinct (child, ancestor) pairs are kept, never paths, so several
    parents per child don't multiply rows, and a hierarchy ``n`` levels deep
    takes about ``log2(n)`` rounds.  A node on a cycle is its own ancestor.
    """
    checkpoint_root(spark)
    reach = (
        edges.select(F.col("child").alias("team_id"), F.col("parent").alias("ancestor_id"))
        .where(F.col("child").isNotNull() & F.col("parent").isNotNull())
        .distinct()
        .withColumn("distance", F.lit(1))
        .checkpoint()
    )
    step = 1
    while not reach.where(F.col("distance") == step).isEmpty():
        first = reach.where(F.col("distance") == step).select(
            "team_id", F.col("ancestor_id").alias("via"), F.col("distance").alias("d1")
        )
        rest = reach.select(F.col("team_id").alias("via"), "ancestor_id", F.col("distance").alias("d2"))
        longer = first.join(rest, "via").select("team_id", "ancestor_id", (F.col("d1") + F.col("d2")).alias("distance"))
        reach = (
            reach.unionByName(longer)
            .groupBy("team_id", "ancestor_id")
            .agg(F.min("distance").alias("distance"))
            .checkpoint()
        )
        step *= 2
    return reach


#: Edges that one task of a round handles.
_EDGES_PER_TASK = 1_000_000


def _stars(edges: DataFrame, tasks: int) -> DataFrame:
    """One round: link every node's neighbours to the least node among them, twice.

    First the neighbours above each node move to its least neighbour, then
    those below it do.  Components stay as they are while their depth shrinks.
    ``tasks`` follows the number of edges, so late rounds over few edges stay cheap.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(tasks)
    above = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    below = above.where(F.col("u") != F.col("v")).distinct().coalesce(tasks)
    low = below.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
    moved = below.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct().coalesce(tasks)


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its connected component.

    ``nodes(node_id)`` may hold nodes without edges; ``edges(src, dst)`` are
    undirected, and NULL ends and self-links are ignored.  Every round turns
    the edges into flatter trees until each component is a star around its
    least node, which is when a round changes nothing; rounds grow with the
    logarithm of the component's size, not with its diameter.  Minima are
    combined in each task before the shuffle, so a node with many neighbours
    needs no single task to hold them.
    """
    checkpoint_root(spark)
    e = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    e = e.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint()

    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    before = mark(e)
    while True:
        tasks = 1 + before[0] // _EDGES_PER_TASK
        e = _stars(e.coalesce(tasks), tasks).checkpoint()
        after = mark(e)
        if after == before:
            break
        before = after
    named = nodes.select("node_id").unionByName(e.select(F.col("u").alias("node_id")))
    named = named.unionByName(e.select(F.col("v").alias("node_id"))).distinct()
    return named.join(e, named["node_id"] == e["u"], "left").select(
        "node_id", F.coalesce("v", "node_id").alias("component_id")
    )


def reach(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node that walks along ``edges(src, dst)`` lead to from chosen ``starts(node)``, with the fewest steps.

    Gives ``start, node, distance``; a start reaches itself in 0 steps.  Walks double each round:
    what is reached in at most ``n`` steps is followed by the walks of exactly ``n`` steps, so a
    chain of ``n`` nodes takes about ``log2(n)`` rounds.  Only distinct ends of walks are kept, so
    circles end by themselves and nodes that several ways lead to don't multiply rows.
    """
    jumps = stored(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct())
    reached = stored(starts.select(F.col("node").alias("start"), "node", F.lit(0).alias("distance")).distinct())
    size, step = reached.count(), 1
    while True:
        further = reached.join(jumps, reached["node"] == jumps["src"]).select("start", F.col("dst").alias("node"), F.col("distance") + step)
        reached = stored(reached.union(further).groupBy("start", "node").agg(F.min("distance").alias("distance")))
        before, size = size, reached.count()
        if size == before:
            return reached
        first, second = jumps.withColumnRenamed("dst", "via"), jumps.withColumnRenamed("src", "via")
        jumps, step = stored(first.join(second, "via").select("src", "dst").distinct()), 2 * step
