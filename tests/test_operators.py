"""Custom operators against brute-force versions on small rows built here."""

from __future__ import annotations

import itertools
import json
import os
import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from strata.operators.classify import naive_bayes_predict
from strata.operators.graph import connected_components, hierarchy_closure
from strata.operators.similarity import jaccard_pairs
from strata.sinks.current import read_current, upsert


def _closure_model(edges):
    out = {}
    children = {c for c, _ in edges}
    adj = {}
    for c, p in edges:
        adj.setdefault(c, set()).add(p)
    for start in children:
        seen, q = {}, deque([(p, 1) for p in adj.get(start, ())])
        while q:
            node, dist = q.popleft()
            if node in seen:
                continue
            seen[node] = dist
            if node != start:
                q.extend((p, dist + 1) for p in adj.get(node, ()))
        for node, dist in seen.items():
            out[(start, node)] = dist
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hierarchy_closure_matches_bfs(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i}" for i in range(12)]
    edges = {(rnd.choice(nodes), rnd.choice(nodes + ["root"])) for _ in range(16)}
    edges |= {("c1", "c2"), ("c2", "c1")}  # a cycle
    df = spark.createDataFrame(sorted(edges), "child string, parent string")
    got = {(r.team_id, r.ancestor_id): r.distance for r in hierarchy_closure(spark, df).collect()}
    assert got == _closure_model(edges)


def _components_model(nodes, edges):
    parent = {n: n for n in nodes}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"v{i:02d}" for i in range(40)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(30)]
    n_df = spark.createDataFrame([(n,) for n in nodes], "node_id string")
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node_id: r.component_id for r in connected_components(spark, n_df, e_df).collect()}
    assert got == _components_model(nodes, edges)


def test_jaccard_pairs_match_brute_force(spark):
    rnd = random.Random(11)
    vocab = [f"c{i}" for i in range(25)]
    base = [set(rnd.sample(vocab, rnd.randint(5, 12))) for _ in range(8)]
    sets = {}
    for i in range(30):
        s = set(rnd.choice(base))
        if rnd.random() < 0.5:
            s.discard(rnd.choice(sorted(s)))
        if rnd.random() < 0.5:
            s.add(rnd.choice(vocab))
        sets[f"t{i:02d}"] = s
    rows = [(k, t) for k, s in sets.items() for t in s]
    got = {(r.id_a, r.id_b): r.jaccard for r in jaccard_pairs(spark.createDataFrame(rows, "id string, token string"), 0.8).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_jaccard_candidates_are_dropped_where_they_are_made(spark):
    rows = [(f"s{i}", f"t{k}") for i in range(30) for k in range(i, i + 6)]
    pairs = jaccard_pairs(spark.createDataFrame(rows, "id string, token string"), 0.7)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert pairs.count() == 29  # neighbours share five of seven tokens


def test_upsert_keeps_newest_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "current")
    first = spark.createDataFrame([("k1", 2, "new"), ("k2", 1, "only")], "k string, v int, s string")
    late = spark.createDataFrame([("k1", 1, "old"), ("k3", 5, "x")], "k string, v int, s string")
    upsert(spark, root, first, ["k"], ["v"])
    upsert(spark, root, late, ["k"], ["v"])
    upsert(spark, root, late, ["k"], ["v"])
    got = sorted(map(tuple, read_current(spark, root).collect()))
    assert got == [("k1", 2, "new"), ("k2", 1, "only"), ("k3", 5, "x")]


class FakeCatalog:
    """A made-up catalog service for the test: two pages of users, table documents by path."""

    seen_headers: list = []

    def get(self, url, headers):
        FakeCatalog.seen_headers.append(headers.get("Authorization"))
        if "/users" in url:
            if "after=" not in url:
                return 200, json.dumps({"data": [{"id": "u1"}], "paging": {"total": 2, "after": "c1"}}), None
            return 200, json.dumps({"data": [{"id": "u2"}], "paging": {"total": 2}}), None
        if url.endswith("/tables/name/svc.db.s.t1/"):
            return 200, json.dumps({"name": "t1", "columns": []}), None
        return 404, '{"code":404}', "HTTP 404"


def test_naive_bayes_held_out_accuracy(spark):
    rnd = random.Random(3)
    topics = {"Finance": ["ledger", "invoice", "payment"], "Ops": ["sensor", "meter", "device"], "Sales": ["order", "lead"]}
    docs, labels = [], []
    for i in range(90):
        label = rnd.choice(sorted(topics))
        words = {rnd.choice(topics[label]), rnd.choice(["daily", "raw", "v2", "facts"])}
        docs += [(f"d{i}", w) for w in words]
        labels.append((f"d{i}", label))
    tokens = spark.createDataFrame(docs, "doc string, token string")
    lab = spark.createDataFrame(labels, "doc string, label string")
    pred = naive_bayes_predict(tokens, lab).join(lab, "doc")
    acc = pred.select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9


def test_bucketed_previous_and_min_after_match_brute_force(spark):
    import datetime as dt

    from strata.operators.ordered import min_after, previous_in_order

    rnd = random.Random(9)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(300):
        key = rnd.choice(["hot"] * 6 + ["a", "b"])
        ts = base + dt.timedelta(minutes=rnd.randint(0, 600))  # several hours, many rows per hour
        val = rnd.choice([None, rnd.randint(0, 1000)])
        rows.append((key, ts, i, val))
    df = spark.createDataFrame(rows, "k string, ts timestamp, id int, v int")
    prev = {r.id: r.p for r in previous_in_order(df, "k", "ts", "id", "id", "p").collect()}
    mins = {r.id: r.m for r in min_after(df, "k", "ts", "v", "m").collect()}
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for j, r in enumerate(mine):
            assert prev[r[2]] == (mine[j - 1][2] if j else None)
            later = [x[3] for x in mine if x[1] > r[1] and x[3] is not None]
            assert mins[r[2]] == (min(later) if later else None)


def test_long_chains_have_no_limit(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)], "src long, dst long")
    labels = connected_components(spark, chain.select(chain.src.alias("node_id")), chain).collect()
    assert len(labels) == 301 and {r.component_id for r in labels} == {0}
    steps = spark.createDataFrame([(i, i + 1) for i in range(150)], "child long, parent long")
    assert max(r.distance for r in hierarchy_closure(spark, steps).collect()) == 150


def test_closure_with_two_parents_on_every_level(spark):
    edges = [(2 * i + a, 2 * i + 2 + b) for i in range(20) for a in (0, 1) for b in (0, 1)]
    found = hierarchy_closure(spark, spark.createDataFrame(edges, "child long, parent long")).collect()
    assert len(found) == sum(4 * i for i in range(1, 21))


def test_fallback_label_leaves_out_the_document_itself(spark):
    labels = spark.createDataFrame([("d1", "x"), ("d2", "x"), ("d3", "w"), ("d4", "w")], "doc string, label string")
    tokens = spark.createDataFrame([(f"d{i}", f"only{i}") for i in range(1, 6)], "doc string, token string")
    found = dict(map(tuple, naive_bayes_predict(tokens, labels).collect()))
    assert found == {"d1": "w", "d2": "w", "d3": "x", "d4": "x", "d5": "x"}


def test_frequent_words_are_scored_in_many_tasks(spark, monkeypatch):
    """A word that every document has is paired with every class; the prediction doesn't depend on how that is split."""
    tokens = [(f"d{i}", t) for i in range(60) for t in ("table", f"w{i % 3}")]
    docs = spark.createDataFrame(tokens, "doc string, token string")
    labels = spark.createDataFrame([(f"d{i}", f"c{i % 3}") for i in range(30)], "doc string, label string")
    monkeypatch.setattr("strata.operators.classify.PAIRS_PER_TASK", 10)
    found = {r.doc: r.predicted for r in naive_bayes_predict(docs, labels).collect()}
    assert found == {f"d{i}": f"c{i % 3}" for i in range(60)}
