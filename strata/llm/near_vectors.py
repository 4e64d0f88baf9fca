"""Embeddings that point in almost the same direction, found exactly with a cover tree.

Vectors of a label form a tree of nested balls whose radii, as angles, halve from level to
level.  Two balls are compared only if their members could be near enough by the triangle
inequality, starting from the roots and going down both sides together.  Balls that lie
entirely within the threshold are linked without looking at their members.  Pairs of leaves
that remain are compared member by member, in blocks of bounded size.

Links are never listed pair by pair: a comparison gives each vector its number of links
and one link towards the least vector that it is connected with there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import stored
from strata.llm.vectors import angles, is_finite, matrix, read_embeddings
from strata.operators.graph import connected_components

#: Vectors in a leaf, about; children of a ball; vectors of a ball that its children are chosen from, about.
LEAF_ROWS, CHILDREN, SAMPLE = 1024, 16, 1024

#: Angles that differ by less are compared by members, since sums of rounded angles aren't exact.
SLACK = 1e-6

_BALL = "label long, length int, ball string, centre array<double>"


def _choose(radius: float):
    """Centres for the balls below one ball: each the vector farthest from those before, until all are within ``radius``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("far", "descending"), ("vec_id", "ascending")])
        x = matrix(table)
        chosen, nearest = [0], angles(x @ x[0])
        while len(chosen) < CHILDREN and (len(chosen) < 2 or nearest.max() > radius):
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, angles(x @ x[chosen[-1]]))
        parent = table.column("ball")[0].as_py()
        return pa.table(
            {
                "label": table.column("label").take(chosen),
                "length": table.column("length").take(chosen),
                "ball": [f"{parent}.{i}" for i in range(len(chosen))],
                "centre": pa.array(x[chosen].tolist(), pa.list_(pa.float64())),
                "parent": [parent] * len(chosen),
            }
        )

    return run


def _assign(points: pa.Table, balls: pa.Table) -> pa.Table:
    """Move points to the nearest ball below theirs."""
    if not points.num_rows:
        return points.drop_columns(["part"])
    cosines = matrix(points) @ matrix(balls, "centre").T
    nearest = cosines.argmax(axis=1)
    points = points.set_column(points.column_names.index("ball"), "ball", balls.column("ball").take(nearest))
    away = pa.array(angles(cosines[np.arange(len(nearest)), nearest]))
    return points.set_column(points.column_names.index("away"), "away", away).drop_columns(["part"])


def _measure(points: DataFrame) -> DataFrame:
    return points.groupBy("label", "length", "ball").agg(
        F.count("*").alias("n"),
        F.sum("weight").alias("weight"),
        F.max("away").alias("radius"),
        F.max_by("vec_id", F.struct("away", "vec_id")).alias("farthest"),
        F.min("vec_id").alias("least"),
    )


def cover_tree(points: DataFrame, whole: float) -> tuple[DataFrame, list[DataFrame]]:
    """Nested balls over unit vectors: the points with their leaf, and the balls of each level.

    A ball is split while it holds more than ``LEAF_ROWS`` points and its radius is above
    ``whole``.  Splitting spreads a large ball over many tasks.
    """
    key = ["label", "length", "ball"]
    points = stored(points.withColumns({"ball": F.lit("0"), "away": F.lit(math.pi)}))
    sizes = stored(_measure(points))
    levels = [sizes.withColumns({"parent": F.lit(""), "centre": F.lit(None).cast("array<double>")})]
    radius = math.pi / 2
    while True:
        large = stored(sizes.where((F.col("n") > LEAF_ROWS) & (F.col("radius") > whole)).select(*key, "n", "farthest"))
        if large.isEmpty():
            return points, levels
        inside = points.join(large, key)
        # The farthest point is always a choice, so a ball with an outlier doesn't stay as it is.
        far = F.col("vec_id") == F.col("farthest")
        picked = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / SAMPLE)) == 0
        sample = inside.where(far | picked).select(*key, "vec_id", "embedding", far.alias("far"))
        balls = stored(sample.groupBy(*key).applyInArrow(_choose(radius), f"{_BALL}, parent string"))
        parts = F.ceil(F.col("n") / (8 * LEAF_ROWS)).cast("int")
        moving = inside.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int")).select(*points.columns, "part")
        targets = balls.join(large.select("label", "length", F.col("ball").alias("parent"), parts.alias("parts")), ["label", "length", "parent"])
        targets = targets.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        moved = (
            moving.groupBy("label", "length", "ball", "part")
            .cogroup(targets.groupBy("label", "length", "parent", "part"))
            .applyInArrow(_assign, points.schema)
        )
        moved = stored(moved)
        sizes = stored(_measure(moved))
        levels.append(stored(sizes.join(balls, key)))
        points = stored(points.join(large, key, "left_anti").unionByName(moved))
        radius /= 2


def _angle(a: str, b: str) -> Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot)))


def near_balls(levels: list[DataFrame], threshold: float) -> DataFrame:
    """Pairs of leaves ``a <= b`` that may hold near vectors; ``whole`` if all of their vectors are near.

    Both sides go down a level at a time; a ball that isn't split stays as it is.
    """
    fields = ["ball", "n", "weight", "radius", "least", "centre"]
    side = lambda balls, s: balls.select("label", "length", *[F.col(c).alias(f"{c}_{s}") for c in fields])
    pairs = side(levels[0], "a").join(side(levels[0], "b"), ["label", "length"])
    apart = F.coalesce(_angle("centre_a", "centre_b"), F.lit(0.0))
    for balls in levels[1:]:
        for s in "ab":
            below = side(balls, s).withColumn("parent", F.regexp_replace(f"ball_{s}", r"\.[0-9]+$", ""))
            rest = [c for c in pairs.columns if not c.endswith(f"_{s}") or c == f"ball_{s}"]
            went = pairs.select(*rest).withColumnRenamed(f"ball_{s}", "parent").join(below, ["label", "length", "parent"])
            split = below.select("label", "length", F.col("parent").alias(f"ball_{s}")).distinct()
            stay = pairs.join(split, ["label", "length", f"ball_{s}"], "left_anti")
            pairs = stay.unionByName(went.drop("parent"))
        near = apart <= F.col("radius_a") + F.col("radius_b") + threshold + SLACK
        pairs = stored(pairs.where((F.col("ball_a") <= F.col("ball_b")) & near))
    return pairs.withColumn("whole", apart + F.col("radius_a") + F.col("radius_b") <= threshold - SLACK)


def _compare(cosine: float):
    """Links between the members of two leaves, or within one."""

    def run(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy(zero_copy_only=False)
        ids, weight = (table.column(c).to_numpy() for c in ("vec_id", "weight"))
        x = matrix(table)
        a = np.flatnonzero(side == 0)
        b = np.flatnonzero(side == 1)
        within = not len(b)
        b = a if within else b
        near = x[a] @ x[b].T >= cosine
        if within:
            np.fill_diagonal(near, False)
        links = np.zeros(len(ids), np.int64)
        links[a] += near @ weight[b]
        if not within:
            links[b] += weight[a] @ near
        rows, columns = np.nonzero(near)
        i, j = a[rows], b[columns]
        least = ids.copy()
        while True:  # the least id spreads along the links
            before = least.copy()
            np.minimum.at(least, i, before[j])
            np.minimum.at(least, j, before[i])
            if (least == before).all():
                break
        found = np.flatnonzero(links)
        return pa.table({"vec_id": ids[found], "links": links[found], "other": least[found]})

    return run


def _largest(vector: Column) -> Column:
    return F.array_max(F.transform(vector, F.abs))


def _norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))


def _divided(vector: Column, by) -> Column:
    """The vector divided by a number computed from it, once for all components."""
    one = F.transform(F.array(vector), lambda v: F.struct(v.alias("v"), by(v).alias("by")))
    return F.get(F.transform(one, lambda s: F.transform(s["v"], lambda x: x / s["by"])), 0)


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``; one row per row of ``vectors``.

    ``vectors`` has ``vec_id, label, embedding``; further columns are left out.  Columns: ``vec_id``;
    ``n_links``, how many others it is linked with directly; ``component_id``, the smallest ``vec_id``
    that links lead to, itself included; ``kept``, whether that is its own.  Cosines are computed in double
    precision.  Rows whose label or vector is NULL, and vectors that are zero, empty or hold a NULL or a
    number that isn't finite, link with nothing, nor do vectors of different length.  Rows that share
    a ``vec_id`` count as rows of their own for equal vectors, and an empty table gives an empty result.
    """
    vectors = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    doubles = F.col("embedding").cast("array<double>")
    fits = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
    usable = vectors.where(fits & F.exists("embedding", lambda x: x != 0)).select("vec_id", "label", doubles.alias("embedding"))
    usable = usable.withColumn("digest", F.sha2(F.to_json("embedding"), 256))
    # Equal vectors are linked with the same others, so one of them stands for all.
    groups = stored(
        usable.groupBy("label", "digest").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"), F.min("embedding").alias("embedding")
        )
    )
    points = groups.select(
        "vec_id",
        "label",
        F.size("embedding").alias("length"),
        "weight",
        # Divided by the largest component first, so that no square is too large or small.
        _divided(_divided(F.col("embedding"), _largest), _norm).alias("embedding"),
    )

    threshold = math.acos(cosine)
    points, levels = cover_tree(points, threshold / 2 - SLACK)
    pairs = stored(near_balls(levels, threshold))
    key = ["label", "length", "ball"]

    # Balls within the threshold: each member is linked with all members of both.
    whole = pairs.where("whole")
    sides = [
        some.select("label", "length", F.col(f"ball_{s}").alias("ball"), F.col(f"weight_{o}").alias("links"), F.least("least_a", "least_b").alias("other"))
        for some, s, o in ((whole, "a", "b"), (whole.where("ball_a < ball_b"), "b", "a"))
    ]
    inside = points.join(sides[0].unionByName(sides[1]), key).select("vec_id", "links", "other")
    own = points.join(whole.where("ball_a = ball_b").select("label", "length", F.col("ball_a").alias("ball")), key)
    itself = own.select("vec_id", (-F.col("weight")).alias("links"), F.col("vec_id").alias("other"))

    # The other pairs, member by member.
    rest = pairs.where("NOT whole").select("label", "length", "ball_a", "ball_b", F.monotonically_increasing_id().alias("pair"))
    rest = stored(rest)
    left = rest.select("label", "length", F.col("ball_a").alias("ball"), "pair", F.lit(0).alias("side"))
    right = rest.where("ball_a < ball_b").select("label", "length", F.col("ball_b").alias("ball"), "pair", F.lit(1).alias("side"))
    members = left.unionByName(right).join(points, key).select("pair", "side", "vec_id", "weight", "embedding")
    compared = members.groupBy("pair").applyInArrow(_compare(cosine), "vec_id long, links long, other long")

    links = stored(compared.unionByName(inside).unionByName(itself))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    edges = links.where(F.col("vec_id") != F.col("other")).select(F.col("vec_id").alias("src"), F.col("other").alias("dst"))
    parts = connected_components(spark, groups.select(F.col("vec_id").alias("node_id")), edges)
    named = groups.select("label", "digest", "weight", "vec_id").join(counts, "vec_id", "left")
    named = named.join(parts, named["vec_id"] == parts["node_id"]).select(
        "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
    )
    found = usable.select("vec_id", "label", "digest").join(stored(named), ["label", "digest"]).select("vec_id", "n_links", "component_id")
    others = vectors.where(~fits | ~F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    others = others.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_vectors(spark, read_embeddings(spark, tables_dir))
