"""Exact and near duplicates, fingerprints: against brute force on texts made for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from strata.llm import exact_dedup, fingerprints, near_duplicates


def made_documents(n: int = 160, seed: int = 3) -> list[tuple]:
    """Random texts, a large group of near copies, exact copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage, long = rng.choices(words, k=40), rng.choices(words, k=60)
    texts = [None, "", " \n", "one", "One", "two words here", "a b c d e"]
    for i in range(n):
        kind = i % 4
        t = list(long) if kind == 0 else rng.choices(words, k=rng.randrange(3, 80))
        if kind == 0:
            for _ in range(rng.randrange(4)):
                t[rng.randrange(len(t))] = rng.choice(words)
        elif kind == 1:
            t = t[:10] + passage + t[10:20]
        text = " ".join(t)
        texts.append(text.upper() if i % 9 == 0 else text)
        if i % 10 == 0:
            texts.append(text.replace(" ", "\n", 3) + " ")
    rng.shuffle(texts)
    return [(3 * i, t, "x") for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, kept string"


def test_exact_copies_match_brute_force(spark):
    rows = made_documents()
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    marked = exact_dedup.mark_copies(spark.createDataFrame(rows, SCHEMA))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in marked.collect()}
    assert len(got) == len(rows)
    for bare, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            assert got[doc_id] == (keep, len(members), doc_id == keep, hashlib.sha256(bare.encode()).hexdigest())


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    kept = exact_dedup.mark_copies(docs).where("kept").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b"), (None, None)]
    assert exact_dedup.mark_copies(docs.limit(0)).collect() == []


def _components(rows) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if label[a] < label[b] and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[b], changed = label[a], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP", 4)
    for seed in (3, 4):
        rows = made_documents(seed=seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
        found = near_duplicates.near_duplicates(docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(rows)
        assert all(r.key == "x" for r in found) and len(found) == len(rows)
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []


def test_shingles_are_dealt_in_little_more_than_six_bytes():
    texts = [" ".join(f"w{i}-{k}" for k in range(2000)) for i in range(20)]
    dealt = near_duplicates._deal(4, np.zeros(0, np.uint64))(iter([pa.RecordBatch.from_pydict({"text": texts})]))
    size = sum(len(v) for batch in dealt for row in batch.to_pylist() for v in row.values() if isinstance(v, bytes))
    assert size < 6.5 * sum(map(len, near_duplicates.shingle_sets(texts)))


def test_texts_stay_in_place_when_near_copies_are_dropped(spark):
    import corpus_pipeline

    text = " ".join(f"w{k}" for k in range(40))
    rows = [(1, text, "en", "web", 1), (2, text + " more", "en", "web", 1), (3, "another text", "en", "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]



def test_fingerprint_ignores_order_and_takes_changes():
    parts = [f"paragraph {i}.\n" for i in range(40)]
    whole = fingerprints.fingerprint("".join(parts))
    assert np.array_equal(whole, fingerprints.fingerprint("".join(reversed(parts))))
    assert np.array_equal(whole - fingerprints.vector_sum(parts[:1]), fingerprints.fingerprint("".join(parts[1:])))
    near, far = (fingerprints.fingerprint("".join(parts[:k]) + "other. " * 3) for k in (36, 8))
    assert fingerprints.likeness(whole, whole) == 1 > fingerprints.likeness(whole, near) > fingerprints.likeness(whole, far)
    assert fingerprints.likeness(whole, near) > 0.6


def test_edits_match_whole_fingerprints(spark):
    rows = [(i, t if t is None else t.replace(" w1", ". w1")) for i, t, _ in made_documents(60)]
    got = {r.doc_id: r for r in fingerprints.compare_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == fingerprints.fingerprint(text).tobytes().hex()
        assert r.edited_fingerprint == fingerprints.fingerprint(edited).tobytes().hex()
        assert (r.near_next == 1) == (r.fingerprint == fingerprints.fingerprint(following).tobytes().hex())
