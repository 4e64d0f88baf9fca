"""Hard negatives by exact search: candidates of another label that score almost as high as a positive.

Anchors are clustered by direction.  Anchors of a cluster share one list of candidates,
sorted once by an upper bound on the score that any of them can reach; each anchor walks
the list until the bound shows that nothing further can enter its result, so results are
those of a full comparison.  Anchors and candidates meet in blocks of bounded size, each
block of anchors with each block of candidates, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stored
from strata.llm.vectors import angles, is_finite, matrix

#: Queries and candidates in a block, about; candidates that a cluster looks at in one step.
QUERY_ROWS, CANDIDATE_ROWS, STEP = 2048, 16384, 512

#: Cluster centres, and the anchors they are fitted on at most.  They affect speed only.
CLUSTERS, CLUSTER_SAMPLE = 32, 4096

_FOUND = "anchor_id long, positive_id long, found_id long, score double"


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def fit_clusters(anchors: DataFrame, n_anchors: int) -> list[np.ndarray]:
    """Unit centres for the anchors' directions, from a sample of bounded size, for each length of vectors."""
    share = max(1, -(-2 * n_anchors // CLUSTER_SAMPLE))
    sample = anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(share)) == 0).select("anchor_id", "embedding")
    rows = sorted(sample.limit(CLUSTER_SAMPLE).collect())
    centres = []
    for size in sorted({len(r.embedding) for r in rows}):
        x = _unit(np.array([r.embedding for r in rows if len(r.embedding) == size], np.float64))
        c = x[:: max(1, len(x) // CLUSTERS)][:CLUSTERS]
        for _ in range(5):
            nearest = (x @ c.T).argmax(axis=1)
            c = _unit(np.array([x[nearest == k].sum(axis=0) if (nearest == k).any() else c[k] for k in range(len(c))]))
        centres.append(c)
    return centres


def _place(anchors: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    """Add ``cluster``, the nearest centre of each anchor."""

    def run(batches):
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column("embedding")).to_numpy()
            cluster = np.zeros(batch.num_rows, np.int32)
            for c in centres:
                rows = np.flatnonzero(lengths == c.shape[1])
                if len(rows):
                    x = matrix(pa.Table.from_batches([batch]).take(rows))
                    cluster[rows] = (x @ c.T).argmax(axis=1)
            yield batch.append_column("cluster", pa.array(cluster))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema.fields)
    return anchors.mapInArrow(run, kinds + ", cluster int")


def _order_by_cluster(placed: DataFrame, n: int) -> DataFrame:
    """Add ``place`` from 0 to 1, with the anchors of a cluster next to each other.

    Blocks cut from it are equally large and hold few clusters, so that a list is sorted for many at once.
    """
    sizes = dict(placed.groupBy("cluster").count().collect())
    before = [float(sum(sizes.get(i, 0) for i in range(c))) for c in range(CLUSTERS + 1)]
    start, end = (F.element_at(F.lit(before), F.col("cluster") + i) for i in (1, 2))
    within = F.pmod(F.xxhash64("anchor_id"), F.lit(1 << 20)) / (1 << 20)
    return placed.withColumn("place", (start + (end - start) * within) / max(n, 1))


def _keep_best(query, found, score, ids, k):
    """Of flat (query, candidate, score) rows, the first ``k`` of each query: by score, then smaller id."""
    order = np.lexsort((ids[found], -score, query))
    query, found, score = query[order], found[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], found[rank < k], score[rank < k]


def _search(queries: pa.Table, candidates: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The first ``k`` candidates of each query in this block.

    A candidate counts when its label is the query's (or isn't, as ``same_label`` says) and
    its score lies between the query's ``low`` and ``high``; a row never finds itself.
    """
    q, c = matrix(queries), matrix(candidates)
    ids, labels = (candidates.column(n).to_numpy() for n in ("vec_id", "label"))
    anchor, q_label, low, high, cluster = (queries.column(n).to_numpy() for n in ("anchor_id", "label", "low", "high", "cluster"))
    c_size, q_size = np.linalg.norm(c, axis=1), np.linalg.norm(q, axis=1)
    c_unit, results = _unit(c), []
    for one in np.unique(cluster):
        members = np.flatnonzero(cluster == one)
        centre = _unit(_unit(q[members]).sum(axis=0, keepdims=True))[0]
        spread = angles(_unit(q[members]) @ centre).max()
        # No member can score more with a candidate than its own length times this.
        bound = c_size * np.cos(np.maximum(0.0, angles(c_unit @ centre) - spread - 1e-6)) + 1e-9 * c_size
        walk = np.argsort(-bound, kind="stable")
        least = low[members].copy()
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        active = np.arange(len(members))
        for at in range(0, len(walk), STEP):
            # Scores may be negative; a bound is then no use as a product with the length.
            active = active[q_size[members[active]] * bound[walk[at]] + 1e-6 >= least[active]]
            if not len(active):
                break
            step = walk[at : at + STEP]
            rows = members[active]
            score = q[rows] @ c[step].T
            fits = (labels[step] == q_label[rows, None]) == same_label
            fits &= (score >= least[active, None]) & (score <= high[rows, None]) & (ids[step] != anchor[rows, None])
            i, j = np.nonzero(fits)
            if len(i):
                new = (active[i], step[j], score[i, j])
                best = _keep_best(*(np.concatenate(p) for p in zip(best, new, strict=True)), ids, k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(members)) == k)
                # The k-th best of a full list is the last of its rows.
                least[full] = np.maximum(least[full], best[2][np.searchsorted(best[0], full, side="right") - 1])
        rows = members[best[0]]
        results.append((anchor[rows], queries.column("positive_id").to_numpy()[rows], ids[best[1]], best[2]))
    columns = [np.concatenate(p) for p in zip(*results, strict=True)]
    return pa.table(dict(zip(("anchor_id", "positive_id", "found_id", "score"), columns, strict=True)))


def _first(queries: DataFrame, vectors: DataFrame, sizes: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """The first ``k`` vectors of each query over all blocks, with their ``rank``."""
    n_queries, n_vectors = (max(1, -(-n // rows)) for n, rows in zip(sizes, (QUERY_ROWS, CANDIDATE_ROWS), strict=True))
    block = F.struct(F.size("embedding").alias("length"), F.col("q"), F.col("v")).alias("block")
    asked = queries.withColumn("q", F.floor(F.col("place") * n_queries).cast("int")).withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(n_vectors - 1))))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors)).cast("int")
    given = vectors.withColumn("v", part).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
    empty = pa.table({"anchor_id": pa.array([], pa.int64()), "positive_id": pa.array([], pa.int64()), "found_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search(left, right, same_label, k) if left.num_rows and right.num_rows else empty

    asked, given = asked.select(block, *queries.columns), given.select(block, *vectors.columns)
    found = asked.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(meet, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_share: float = 0.8
) -> DataFrame:
    """For each anchor and positive, the best rows of another label that score nearly as high as the positive.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` names some of them by ``vec_id``.  A score
    is the inner product with the anchor; equal scores are in the order of ``vec_id``.  An anchor's
    positives are its first ``positives`` other rows of the same label.  A negative scores at most as
    high as the positive and at least ``least_share`` of it; the first ``negatives`` are returned with
    their ``rank``.  Rows whose label or vector is NULL, or whose vector holds a NULL or a number that
    isn't finite, take no part, and vectors of different length aren't compared.  An anchor without
    positives, or a positive without negatives, gives no row.  Repeated rows count as rows of their own.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
    doubles = F.col("embedding").cast("array<double>").alias("embedding")
    vectors = stored(vectors.where(usable).select("vec_id", F.col("label").cast("long").alias("label"), doubles))
    named = anchors.select("vec_id").distinct()
    asked = vectors.join(named, "vec_id", "left_semi").withColumnRenamed("vec_id", "anchor_id").dropDuplicates(["anchor_id"])
    asked = stored(asked)
    n_anchors, n_vectors = asked.count(), vectors.count()
    asked = _order_by_cluster(stored(_place(asked, fit_clusters(asked, n_anchors))), n_anchors)

    anything = asked.withColumns(
        {"positive_id": F.col("anchor_id"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    )
    found = _first(anything, vectors, (n_anchors, n_vectors), True, positives)
    found = stored(found.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("high")))
    # A score below zero is less than its own share, so nothing lies between the two.
    bounded = asked.join(found.where("high >= 0"), "anchor_id").withColumn("low", F.col("high") * least_share - 1e-9 * F.col("high"))
    near = _first(bounded.select(anything.columns), vectors, (n_anchors * positives, n_vectors), False, negatives)
    return near.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
