"""References between columns, on views made up for the tests: long series, circles and missing columns."""

from __future__ import annotations

import datetime as dt
import json
import random

from strata.operators.graph import reach
from strata.plans import lineage
from strata.sources.tables import SCHEMAS

AT = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def made_columns(spark, views: list[tuple]):
    """One table ``t`` with a personal column ``mail`` and a plain one, and view columns (view, name, reference)."""
    tags = [{"tagFQN": "Tier.1"}, {"tagFQN": "PII.Sensitive"}]
    body = json.dumps({"name": "t", "columns": [{"name": " mail ", "tags": tags}, {"name": "plain", "tags": None}, {"tags": tags}]})
    crawls = spark.createDataFrame([(1, "s", "/tables/name/t/", 200, AT, AT, body, None)], SCHEMAS["table_crawls"])
    rows = [(i, AT, view, 1, name, "INT", ref) for i, (view, name, ref) in enumerate(views)]
    return lineage.catalog_columns(crawls, spark.createDataFrame(rows, SCHEMAS["view_columns"]))


def test_reach_matches_brute_force(spark):
    rng = random.Random(8)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(50)} | {(i, i + 1) for i in range(100, 170)} | {(170, 100)}
    want = set()
    for start in (0, 1, 2, 105, 999):
        layer, seen, distance = {start}, {start}, 0
        while layer:
            want |= {(start, n, distance) for n in layer}
            layer = {b for a, b in edges if a in layer} - seen
            seen |= layer
            distance += 1
    starts = spark.createDataFrame([(s,) for s in (0, 1, 2, 105, 999, 0)], "node int")
    got = reach(starts, spark.createDataFrame(sorted(edges) + [(1, None)], "src int, dst int")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_personal_data_shows_through_a_long_series_and_a_circle(spark):
    series = [("v0", "a", "t.mail")] + [(f"v{i}", "a", f"v{i - 1}.a") for i in range(1, 100)]
    circle = [("x", "c", "y.c"), ("y", "c", "x.c"), ("y", " c", "v0.a"), ("z", "c", "t.plain"), ("z", None, "t.mail")]
    found = {tuple(r) for r in lineage.personal_data_in_views(made_columns(spark, series + circle)).collect()}
    want = {(f"v{i}", "a", "t", "mail", i + 1) for i in range(100)} | {("y", "c", "t", "mail", 2), ("x", "c", "t", "mail", 3)}
    assert found == want


def test_broken_columns_name_what_is_missing(spark):
    views = [
        ("a", "gone", "t.dropped"), ("a", "own", "a.own"), ("a", "none", None), ("b", "up", "a.gone"), ("c", "up", "b.up"),
        ("c", "up", "T.MAIL"), ("p", "q", "q.p"), ("q", "p", "p.q"), ("b", "fine", "t.mail"),
    ]
    found = {tuple(r) for r in lineage.broken_columns(made_columns(spark, views * 2)).collect()}
    assert found == {("a", "gone", "t.dropped", 0), ("b", "up", "t.dropped", 1), ("c", "up", "t.dropped", 2), ("c", "up", "T.MAIL", 0)}
