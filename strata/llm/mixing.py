"""Mix sources to target weights: whole copies first, then a Pareto order sample.

A source whose target is 2.3 times its size gives every document two whole copies.
The remaining 0.3 is drawn without replacement: each document gets a random number
``u`` and is ranked by ``odds(u) / odds(chance)``, where ``chance`` is its probability
of one more copy, and documents are taken in that order until the source's words
reach the target.  Such Pareto order samples have a fixed size, here in words, and
include documents with close to the wanted, unequal chances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import SPACE, read_documents
from strata.session import materialize


def count_words(text: Column) -> Column:
    """Number of runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def by_length(size: Column) -> Column:
    """Preference for longer documents, growing with the number of digits of their size."""
    return (F.floor(F.log2(size + 1)) + 1).cast("double")


def _levels(docs: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Per source, the ``level`` at which ``least(most, level * liking)`` copies of each document meet the target.

    Those liked best reach ``most`` first, and the others share what is left.
    """
    liked = docs.groupBy("source", "liking").agg(F.sum("size").alias("words"))
    liked = liked.join(targets.select("s1", "target"), F.col("source").eqNullSafe(F.col("s1")))
    order = Window.partitionBy("source").orderBy(F.desc("liking"))
    full = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    rest = F.sum(F.col("words") * F.col("liking")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = liked.select("source", "liking", F.try_divide(F.col("target") - full, rest).alias("level"))
    fits = F.when(F.col("level") * F.col("liking") <= most, F.col("level"))
    # Without a fit, by rounding alone, all are taken as often as they can be.
    every = F.when(F.max("level").isNotNull(), F.lit(float(most)) / F.min("liking"))
    return level.groupBy(F.col("source").alias("s2")).agg(F.coalesce(F.max(fits), every).alias("level"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``sizes(source, source_size)`` with each source's ``target`` words.

    Sources in code point order, NULL last, take the ``weights`` in turn and share the sum of all
    sizes by them.  No target exceeds ``most`` times its source's size; the excess goes to the others
    by weight.  So targets are ``least(most * size, level * weight)`` for one ``level``: sources fill
    up in the order of ``most * size / weight``, and the level is what those that are full leave for the others.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    cap = (F.lit(most) * F.col("source_size")).cast("double")
    w = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn("cap", cap)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = w.withColumn("level", left / F.sum("weight").over(rest))
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    return level.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    preference: str | None = None,
    seed: int = 17,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Per row of ``docs(doc_id, source, size)``: its source's size and target, and ``copies`` to take.

    ``preference`` names a positive column that raises a document's chances within its source; without
    it all documents of a source have the same.  One task sorts its different values in a source, so they
    should be few.  A document is taken at most ``most`` times.  The draw
    depends on ``doc_id`` and ``seed`` alone, so reruns agree; equal ids are taken in order of size.
    ``carry`` names columns of ``docs`` to return besides.
    Documents without words get copies like others, which add nothing.

    A source's documents are split by rank into about as many groups as each group has rows, so a
    source with a third of all documents is sorted by many tasks.
    """
    liking = F.col(preference).cast("double") if preference else F.lit(1.0)
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) + 0.5
    d = materialize(docs.select("doc_id", "source", "size", *carry, liking.alias("liking"), (drawn / (1 << 52)).alias("u")))
    sizes = d.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sizes.select("source", "source_size"), weights, most).withColumnRenamed("source", "s1")
    per_source = materialize(
        sizes.join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("s1")))
        .join(_levels(d, targets, most), F.col("source").eqNullSafe(F.col("s2")))
        .select(F.col("source").alias("s"), "source_size", "target", "rows", "level")
    )
    # Few sources: adaptive execution turns this into a broadcast after measuring their size.
    x = d.join(per_source, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    wanted = F.least(F.lit(float(most)), F.coalesce(F.col("level") * F.col("liking"), F.lit(0.0)))
    chance = F.col("wanted") - F.col("whole")
    x = x.withColumn("wanted", wanted).withColumn("whole", F.floor("wanted")).withColumn("chance", chance)
    odds = F.col("u") / (1 - F.col("u")) / (F.col("chance") / (1 - F.col("chance")))
    mean = F.lit(1.0) if preference else F.col("chance") / (1 - F.col("chance"))
    x = x.withColumn("rank", F.when(F.col("chance") > 0, odds)).withColumn(
        "part", F.floor(F.col("rank") * mean / (1 + F.col("rank") * mean) * F.ceil(F.sqrt("rows")))
    )
    parts = x.groupBy("source", "part").agg(
        F.sum(F.when(F.col("chance") > 0, F.col("size")).otherwise(0)).alias("words"),
        F.sum(F.col("size") * F.col("whole")).alias("certain"),
    )
    in_order = Window.partitionBy("source").orderBy(F.col("part").asc_nulls_first())
    parts = parts.select(
        F.col("source").alias("s"),
        F.col("part").alias("p"),
        (F.sum("words").over(in_order) - F.col("words")).alias("before"),
        F.sum("certain").over(Window.partitionBy("source")).alias("certain"),
    )
    x = x.join(parts, F.col("source").eqNullSafe(F.col("s")) & F.col("part").eqNullSafe(F.col("p")))
    order = Window.partitionBy("source", "part").orderBy("rank", "doc_id", "size")
    middle = F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    extra = F.when((F.col("chance") > 0) & (middle <= F.col("target") - F.col("certain")), 1).otherwise(0)
    copies = (F.col("whole") + extra).cast("int")
    return x.select("doc_id", "size", "source", "source_size", "target", copies.alias("copies"), *carry)


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_documents(spark, tables_dir).select("doc_id", "source", count_words(F.col("text")).alias("size"))
    docs = docs.withColumn("preference", by_length(F.col("size")))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix_sources(docs, preference="preference").select("doc_id", "size", "source_size", "target", taken, "source", "copies")
