"""Queries without check SQL, tested against exact answers computed another way."""

from __future__ import annotations

from collections import defaultdict

from strata.plans import crawls, entities, profiles
from strata.sources.crawls import latest_documents
from strata.sources.tables import read_table
from tests.oracle import duck_rows
from pyspark.sql import functions as F

_KEY = r"lower(regexp_replace(json_extract_string(e, '$.name'), '^[\t\n\v\f\r\x{85}\p{Z}]+|[\t\n\v\f\r\x{85}\p{Z}]+$', '', 'g'))"


def test_approx_distinct_within_five_percent(spark, mid_dir):
    from strata.sources.crawls import CRAWL_CTES_SQL

    sql = f"""WITH {CRAWL_CTES_SQL},
    el AS (SELECT service, unnest(json_extract(body, '$.columns[*]')) AS e FROM u)
    SELECT service, count(DISTINCT {_KEY}) FROM el WHERE coalesce({_KEY}, '') <> '' GROUP BY service"""
    exact = dict(duck_rows(mid_dir, sql)[1])
    got = {r.service: r.distinct_names_estimate for r in profiles.run_approx_distinct_column_names(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def test_heavy_hitters_within_tolerance(spark, mid_dir):
    from strata.sources.crawls import CRAWL_CTES_SQL

    sql = f"""WITH {CRAWL_CTES_SQL}, k AS (SELECT {_KEY} AS key FROM lel)
    SELECT key, count(*) * 1.0 / (SELECT count(*) FROM k WHERE coalesce(key, '') <> '')
    FROM k WHERE coalesce(key, '') <> '' GROUP BY key"""
    exact = dict(duck_rows(mid_dir, sql)[1])
    got = {r.column_key: r.share_estimate for r in profiles.run_approx_column_name_heavy_hitters(spark, mid_dir).collect()}
    for key, share in exact.items():
        if share >= 0.011:
            assert key in got and abs(got[key] - share) <= 0.001
        if share < 0.009:
            assert key not in got


def test_width_quantiles_follow_rank_rule(spark, mid_dir):
    latest = latest_documents(read_table(spark, mid_dir, "table_crawls"))
    widths = defaultdict(list)
    for r in latest.select("service", "width").collect():
        widths[r.service].append(r.width)
    for r in profiles.run_approx_table_width_quantiles(spark, mid_dir).collect():
        ws = sorted(widths[r.service])
        n = len(ws)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, w in enumerate(ws) if w == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def _split_fqn(fqn):
    parts, cur, quoted = [], "", False
    for ch in fqn:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "." and not quoted:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return [p[1:-1] if len(p) >= 2 and p.startswith('"') and p.endswith('"') else p for p in parts]


def test_table_fqn_parse_matches_python_split(spark, odd_dir):
    out = crawls.run_table_fqn_parse(spark, odd_dir).collect()
    assert out
    for r in out:
        parts = _split_fqn(r.fqn)
        want = (len(parts), *(parts + [None] * 4)[:4])
        assert (r.parts, r.service_name, r.database_name, r.schema_name, r.table_name) == want


def test_user_rollup_matches_brute_force(spark, mid_dir):
    cur = entities.live(entities._current(spark, mid_dir)).collect()
    teams = {r.id for r in cur if r.kind == "teams"}
    parents = {r.id: {p.id for p in (r.parents or []) if p.id} for r in cur if r.kind == "teams"}
    members = defaultdict(set)
    for r in cur:
        if r.kind == "users":
            for t in r.teams or []:
                if t.id:
                    members[t.id].add(r.id)

    def ancestors(t):
        seen, stack = set(), list(parents.get(t, ()))
        while stack:
            a = stack.pop()
            if a not in seen:
                seen.add(a)
                stack.extend(parents.get(a, ()) if a in teams else ())
        return seen

    ids = set(teams)
    below = defaultdict(set)
    for t in teams:
        for a in ancestors(t):
            ids.add(a)
            below[a].add(t)
    want = {}
    for i in ids:
        everyone = set(members[i])
        for t in below[i]:
            everyone |= members[t]
        want[i] = (len(members[i]), len(everyone))
    got = {r.team_id: (r.direct_members, r.all_members) for r in entities.run_team_hierarchy_user_rollup(spark, mid_dir).collect()}
    assert got == want


def test_domain_classifier_beats_majority_on_held_out_labels(spark, mid_dir):
    out = profiles.run_table_domain_classifier(spark, mid_dir)
    latest = latest_documents(read_table(spark, mid_dir, "table_crawls")).select("fqn", "name")
    dom = read_table(spark, mid_dir, "table_domains").where(F.col("Domain").isNotNull())
    dom = dom.select(F.col("Schema_name").alias("name"), F.trim("Domain").alias("d"))
    lab = dom.groupBy("name").agg(F.min("d").alias("label"), F.count_distinct("d").alias("k")).where("k = 1")
    rows = latest.join(lab, "name").join(out, "fqn").collect()
    assert rows and all(r.labelled for r in rows)
    n = len(rows)
    top = max(sum(1 for r in rows if r.label == x) for x in {r.label for r in rows}) / n
    acc = sum(1 for r in rows if r.label == r.predicted_domain) / n
    assert acc >= top + 0.1
    labels = {r.label for r in lab.collect()}
    assert all(r.predicted_domain in labels for r in out.collect())
