"""Near vectors and hard negatives: against brute force on vectors made for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strata.llm import hard_negatives, near_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, kept string"
ODD = [
    (9000, None, [1.0, 0.0]),
    (9001, 1, None),
    (9002, 1, []),
    (9003, 1, [0.0] * 8),
    (9004, 1, [1.0, None, 0.0]),
    (9005, 1, [math.nan] * 8),
    (9006, 1, [math.inf] * 8),
    (9007, 1, [1.0, 2.0]),
]


def made_vectors(n: int = 600, seed: int = 5) -> list[tuple]:
    """Random vectors, tight and loose bundles of near copies, exact and stretched copies, and odd rows."""
    rng = np.random.default_rng(seed)
    tight, loose = rng.normal(size=(2, 8))
    rows = []
    for i in range(n):
        x = rng.normal(size=8)
        if i % 4 == 0:
            x = tight + 0.002 * x
        elif i % 4 == 1:
            x = loose + 0.15 * x
        elif i % 10 == 2:
            x = np.array(rows[-2][2]) * (1 if i % 20 == 2 else 3)
        rows.append((i, int(i % 9 == 0), [float(v) for v in np.float32(x)]))
    return [(*r, "x") for r in rows + ODD]


def whole(rows: list[tuple]) -> list[tuple]:
    """Rows that can be compared with those of length 8."""
    return [r for r in rows if r[1] is not None and r[2] and len(r[2]) == 8 and all(v is not None and math.isfinite(v) for v in r[2])]


@pytest.mark.parametrize("leaf_rows", [1024, 40])
def test_near_vectors_match_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(near_vectors, "SAMPLE", leaf_rows)
    rows = made_vectors()
    some = [r for r in whole(rows) if any(r[2])]
    x = np.array([r[2] for r in some])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[1] for r in some])
    near = (x @ x.T >= 0.98) & (label == label[:, None])
    np.fill_diagonal(near, False)
    least = np.arange(len(some))
    for _ in some:
        least = np.minimum(least, np.where(near, least, len(some)).min(axis=1))
    want = {r[0]: (0, r[0], True) for r in rows}
    want |= {r[0]: (int(near[i].sum()), some[least[i]][0], bool(least[i] == i)) for i, r in enumerate(some)}
    got = near_vectors.near_vectors(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want


def test_near_vectors_of_an_empty_table_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_vectors(spark, none).collect() == []
    twice = spark.createDataFrame([(1, 1, [1.0, 0.5], "x")] * 2 + [(None, 1, [1.0, 0.5], "x")], SCHEMA)
    got = near_vectors.near_vectors(spark, twice).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True)]


@pytest.mark.parametrize("block_rows", [16384, 100])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", block_rows)
    # Whole numbers, so that scores are exact and many are equal.
    rows = [(i, lab, v and [None if x is None else x if not math.isfinite(x) else float(round(4 * x)) for x in v], k) for i, lab, v, k in made_vectors()]
    some = whole(rows)
    x = np.array([r[2] for r in some])
    ids, label = (np.array([r[i] for r in some]) for i in (0, 1))
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            fits = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want += [(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(fits[:5], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0").select("vec_id"))
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_hard_negatives_without_rows_or_anchors(spark):
    vectors = spark.createDataFrame(made_vectors(20), SCHEMA)
    for some, anchors in ((vectors.limit(0), vectors), (vectors, vectors.limit(0)), (vectors, vectors.where("vec_id = 9001"))):
        assert hard_negatives.hard_negatives(some, anchors).collect() == []
