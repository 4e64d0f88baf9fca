"""Prefix trie of conversations: how many share each opening, and what storing openings once saves.

Nodes are the distinct sequences of first turns.  They are found by van Emde Boas
recursion: every conversation is cut at half the greatest depth, the prefix up to the
cut gets a name, and the upper trie and the forests below the cuts are cut again in the
same way, all in one round, until each prefix has a name.  A round is one join, and the
rounds grow with the logarithm of the longest conversation.  Totals then go the other
way: what a lower half holds is summed once and grafted onto the path above its cut.

No step needs all turns of a conversation, or all conversations of a node, in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stored

#: Conversation ids that are joined into one text before hashing, and path places made at once.
CHUNK = 4096


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def number_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` from 0, ``digest`` of role and text, ``n_chars`` of the text.

    ``conversations`` has ``conv_id, turn, role, text``.  Turns are in the order of
    ``turn``, NULL first; equal ones by role, then text.  A NULL role or text is empty,
    repeated rows are turns of their own, and rows without a ``conv_id`` are left out.
    All rows are sorted together and counted per task, so one very long conversation
    is spread over many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        # Ties are told apart by how the text begins, then by the digest of all of it.
        F.substring(text, 1, 100).alias("begin"),
        _digest(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.length(text).cast("long").alias("n_chars"),
    )
    order = ["conv_id", "turn", "role", "begin", "digest"]
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select("conv_id", "digest", "n_chars", F.monotonically_increasing_id().alias("place"))
    placed = stored(placed.withColumn("task", F.shiftright("place", 33)))
    parts = placed.groupBy("conv_id", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    position = F.col("place") - F.col("first") + F.col("before")
    return placed.join(parts, ["conv_id", "task"]).select("conv_id", position.alias("position"), "digest", "n_chars")


def _name_prefixes(turns: DataFrame, height: int) -> DataFrame:
    """Every prefix of every conversation: ``conv_id, depth, name, n_chars, n_turns``."""
    placed = turns.where(F.col("position").isNotNull())
    blocks = [stored(placed.select("conv_id", F.col("position").alias("block"), "digest", "n_chars"))]
    odd = F.col("block") % 2 == 1
    for _ in range(height - 1):
        halves = blocks[-1].groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(
            F.max(F.when(~odd, F.col("digest"))).alias("upper"),
            F.max(F.when(odd, F.col("digest"))).alias("lower"),
            F.max(F.when(odd, F.col("n_chars"))).alias("n_chars"),
        )
        whole = halves.where(F.col("lower").isNotNull())
        blocks.append(
            stored(whole.select("conv_id", "block", _digest(F.concat("upper", "lower")).alias("digest"), "n_chars"))
        )
    named = turns.groupBy("conv_id").agg(F.count("position").alias("n_turns"))
    named = named.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("name"), F.lit(0).cast("long").alias("n_chars"), "n_turns"
    )
    for level in reversed(range(height)):
        named = stored(named)
        below = blocks[level].withColumn("depth", F.shiftleft("block", level)).drop("block")
        cuts = named.drop("n_chars").join(below, ["conv_id", "depth"]).select(
            "conv_id",
            (F.col("depth") + (1 << level)).alias("depth"),
            _digest(F.concat("name", "digest")).alias("name"),
            "n_chars",
            "n_turns",
        )
        named = named.unionByName(cuts)
    return stored(named)


def _graft(own: DataFrame, height: int, *values: str) -> DataFrame:
    """Sums of ``values`` over each conversation's places at or below every depth.

    A value at depth x reaches the depths above it through the cuts that have x in their
    lower half.  Each lower half is summed once, then added to the places of its upper half.
    """
    sums = [F.sum(v).alias(v) for v in values]
    levels = F.filter(F.sequence(F.lit(0), F.lit(height - 1)), lambda k: F.call_function("shiftright", F.col("depth"), k) % 2 == 1)
    lower = own.select("conv_id", "depth", *values, F.explode(levels).alias("level"))
    block = F.call_function("shiftright", F.col("depth"), F.col("level"))
    lower = lower.groupBy("conv_id", "level", block.alias("block")).agg(*sums)
    start, end = (F.call_function("shiftleft", F.col("block") - i, F.col("level")) for i in (1, 0))
    # In two steps, so that no list of places is long.
    upper = lower.select("conv_id", *values, end.alias("end"), F.explode(F.sequence(start, end - 1, F.lit(CHUNK))).alias("start"))
    places = F.sequence("start", F.least(F.col("start") + CHUNK, F.col("end")) - 1)
    upper = upper.select("conv_id", F.explode(places).alias("depth"), *values)
    return own.select("conv_id", "depth", *values).unionByName(upper).groupBy("conv_id", "depth").agg(*sums)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined parts, which come in order; only the hash in progress is held."""
    node, running = None, None

    def done() -> pa.RecordBatch:
        depth, conv = node
        return pa.RecordBatch.from_pydict(
            {"depth": pa.array([depth], pa.int64()), "node": pa.array([conv], pa.int64()), "ends_sha256": [running.hexdigest()]}
        )

    for batch in batches:
        finished = []
        for depth, conv, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "node", "ids")), strict=True):
            if (depth, conv) == node:
                running.update(b",")
            else:
                if node:
                    finished.append(done())
                node, running = (depth, conv), hashlib.sha256()
            running.update(ids.encode())
        if finished:
            yield pa.Table.from_batches(finished).combine_chunks().to_batches()[0]
    if node:
        yield done()


def _hash_ends(paths: DataFrame) -> DataFrame:
    """``ends_sha256`` of the conversations that end at each node, in the order of their ids."""
    ends = paths.where(F.col("depth") == F.col("n_turns"))
    part = F.floor(F.col("conv_id") / CHUNK).alias("part")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = ends.groupBy("depth", "node", part).agg(ids.alias("ids"))
    parts = parts.repartition("depth", "node").sortWithinPartitions("depth", "node", "part")
    return parts.select("depth", "node", "ids").mapInArrow(_hash_lists, "depth long, node long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie's nodes, one row for each distinct sequence of first turns.

    ``turns`` is what ``number_turns`` gives: ``conv_id, position, digest, n_chars``, with
    a NULL ``position`` for a conversation without turns.  A node is named by ``conv_id``,
    its smallest member, and ``depth``; the root has depth 0 and no parent.  Further columns:
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``, childless nodes
    in its subtree, itself included; ``saved_tokens``, the characters in its subtree that needn't
    be stored again; ``ends_sha256``, a hash of the ids of members that end there.  An empty
    table gives no nodes.
    """
    turns = stored(turns.select("conv_id", "position", "digest", "n_chars"))
    height = ((turns.agg(F.max("position")).first()[0] or 0) + 1).bit_length()
    named = _name_prefixes(turns, height)
    nodes = named.groupBy("depth", "name").agg(
        F.min("conv_id").alias("node"),
        F.count("*").alias("n_convs"),
        F.count(F.when(F.col("depth") == F.col("n_turns"), 1)).alias("n_ends"),
    )
    paths = stored(named.join(stored(nodes), ["depth", "name"]).drop("name"))
    tops = paths.where(F.col("conv_id") == F.col("node")).drop("node")
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    tops = stored(tops.join(above, ["conv_id", "depth"], "left"))
    own = tops.select(
        "conv_id",
        "depth",
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"),
    )
    sums = _graft(own.where("n_leaves > 0 OR saved_tokens > 0"), height, "n_leaves", "saved_tokens")
    totals = paths.select("conv_id", "depth", "node").join(sums, ["conv_id", "depth"])
    totals = totals.groupBy("depth", F.col("node").alias("conv_id")).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    children = tops.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))
    ends = _hash_ends(paths).withColumnRenamed("node", "conv_id")
    key = ["conv_id", "depth"]
    found = tops.join(totals, key, "left").join(children.agg(F.count("*").alias("n_children")), key, "left").join(ends, key, "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
