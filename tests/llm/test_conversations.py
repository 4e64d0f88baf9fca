"""The prefix trie of conversations: against brute force on turns made for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from strata.llm.prefix_trie import number_turns, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def made_turns(seed: int = 4) -> list[tuple]:
    """Made-up conversations that share openings, one of them long, with equal, missing and repeated turns."""
    rng = random.Random(seed)
    rows = []
    for c in range(-3, 120):
        n = 70 if c in (5, 60) else rng.randrange(1, 7)
        rows += [(c, t, rng.choice(["user", "assistant"]) if t > 2 else "user", rng.choice("ab") * (t + 1)) for t in range(n)]
    rows += [(200, None, None, None), (200, None, "user", "é"), (200, 1, "user", None), (201, 0, "", ""), (201, 0, "", "")]
    rows += [(202, 0, "user", "x" * 300 + y) for y in "ba"] + [(None, 0, "user", "a")]
    rng.shuffle(rows)
    return [(*r, "x") for r in rows]


def brute_force(rows: list[tuple]) -> set[tuple]:
    turns = defaultdict(list)
    for c, t, role, text, _ in rows:
        if c is not None:
            turns[c].append((t is not None, t or 0, role or "", text or ""))
    members = defaultdict(list)
    for c, found in turns.items():
        path = tuple((role, text) for _, _, role, text in sorted(found))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((c, depth == len(path)))
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            saved[p[:depth]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    top = {p: min(m)[0] for p, m in members.items()}
    return {
        (top[p], len(p), top[p[:-1]] if p else None, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c, end in sorted(m) if end).encode()).hexdigest())
        for p, m in members.items()
    }


def test_trie_matches_brute_force(spark):
    rows = made_turns()
    got = [tuple(r) for r in prefix_trie(number_turns(spark.createDataFrame(rows, SCHEMA))).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows)


def test_turns_are_numbered_across_tasks(spark):
    rows = [(1, t, "user", str(t), "x") for t in range(500)]
    numbered = number_turns(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted(r.position for r in numbered) == list(range(500))


def test_conversations_without_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([(3, None, None, None), (4, None, None, None)], "conv_id long, position long, digest binary, n_chars long")
    ends = hashlib.sha256(b"3,4").hexdigest()
    assert [tuple(r) for r in prefix_trie(turns).collect()] == [(3, 0, None, 2, 0, 1, 0, ends)]
    assert prefix_trie(turns.limit(0)).collect() == []
