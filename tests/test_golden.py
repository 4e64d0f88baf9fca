"""Golden cases for the parsing rules, the legacy directory, the summary and the CSV dialect."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from strata.functions.names import export_name, schema_name, service_of, split_fqn

KV_CASES = [
    ("{team=Harbour, size=7, floor=Third East}", {"team": "Harbour", "size": "7", "floor": "Third East"}),
    ("[{id=d1, name=A, x=1}, {id=d2, name=B}]", {"id": "d2", "name": "B", "x": "1"}),
    ("{description=one, two, id=d1}", {"description": "one", "id": "d1"}),
    ("{href=http://h/p?a=b, id=d1}", {"id": "d1"}),
    ("{a=, =b}", {"a": "", "": "b"}),
    ("{n=a[0]}", {"n": "a0"}),
    ("{\ta = b\n}", {"a": "b"}),
    ("{a=null}", {"a": "null"}),
    ("[]", {}),
    ('[{"id":"d1"}]', {}),
    ("{a= x　}", {"a": "x"}),
    (None, None),
]


def model_kv(text):
    """The parse rules written plainly in Python."""
    if text is None:
        return None
    for ch in "{}[]":
        text = text.replace(ch, "")
    out = {}
    for part in text.split(","):
        if part.count("=") != 1:
            continue
        k, v = part.split("=")
        out[k.strip(" \t\n\r\x0b\x0c\x85 　")] = v.strip(" \t\n\r\x0b\x0c\x85 　")
    return out


NAME_CASES = [
    ("bronze_parcels_postgres_schema", "parcels", "postgres", "gold_parcels_postgres_schema.csv"),
    ("bronze_meter_data_dynamodb_schema", "meter_data", "dynamodb", "gold_meter_data_dynamodb_schema.csv"),
    ("bronze_customers", "customers", "", "gold_customers.csv"),
    ("bronze_users_omd_data", "users_omd_data", "", None),
    ("bronze_customdata_postgres_schema", "customdata", "postgres", None),
    ("bronze_db_schema_log_postgres_schema", "db_log", "postgres", "gold_db_schema_log_postgres_schema.csv"),
    ("bronze_athena_costs_postgres_schema", "athena_costs", "athena", "gold_athena_costs_postgres_schema.csv"),
    ("bronze_bronze_medals_athena_schema", "bronze_medals", "athena", "gold_medals_athena_schema.csv"),
    ("bronze_x_Postgres_SCHEMA", "x_SCHEMA", "Postgres", "gold_x_Postgres_SCHEMA.csv"),
    ("plain", None, "", "gold_plain.csv"),
]


def test_table_names(spark):
    df = spark.createDataFrame([(c[0],) for c in NAME_CASES], "t string")
    got = df.select(schema_name("t"), service_of("t"), export_name("t")).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in NAME_CASES]


@pytest.mark.parametrize(
    "fqn,parts",
    [
        ("postgres.db.public.orders", ["postgres", "db", "public", "orders"]),
        ('mysql.shop.sales."order.items"', ["mysql", "shop", "sales", "order.items"]),
        ('a."b.c".d', ["a", "b.c", "d"]),
        ("single", ["single"]),
        ("x..y", ["x", "", "y"]),
        ('a."b.c', ["a", '"b.c']),
        ('"a.b"."c', ["a.b", '"c']),
    ],
)
def test_split_fqn(spark, fqn, parts):
    got = spark.createDataFrame([(fqn,)], "f string").select(split_fqn("f")).first()[0]
    assert got == parts


def _legacy_text(domains):
    return "[" + ", ".join("{" + ", ".join(f"{k}={v}" for k, v in d.items()) + "}" for d in domains) + "]"


def _entity(e):
    m = {k: v for k, v in e.items() if k != "domains"}
    if "domains" in e:
        m["domains"] = _legacy_text(e["domains"])
    return m


# Made-up users and teams for the test.
USERS = [
    {"id": "u1", "displayName": "Ada", "email": "ada@example.org", "domains": [{"type": "domain", "displayName": "Finance"}]},
    {"id": "u2", "displayName": "Ben", "email": "ben@example.org",
     "domains": [{"type": "domain", "displayName": "Finance"}, {"type": "domain", "displayName": "Sales"}]},
    {"id": "u3", "displayName": "Cy", "email": "cy@example.org"},
    {"id": "u4", "email": "bot@example.org", "domains": [{"type": "domain", "displayName": "Finance"}]},
    {"id": "u5", "displayName": "Di", "email": "di@example.org", "domains": []},
    {"id": "u6", "displayName": "Eve", "email": "eve@example.org"},
]
TEAMS = [
    {"id": "t1", "teamType": "Group", "name": "l", "fullyQualifiedName": "ledger", "description": "Books",
     "domains": [{"type": "domain", "name": "fin", "displayName": "Finance", "description": "Money"}]},
    {"id": "t2", "teamType": "Group", "fullyQualifiedName": "audit", "domains": [{"type": "domain", "displayName": "Finance"}]},
    {"id": "t3", "teamType": "Department", "fullyQualifiedName": "noc", "description": "Network",
     "domains": [{"type": "domain", "displayName": "Net Ops"}]},
    {"id": "t4", "teamType": "Organization", "fullyQualifiedName": "root"},
    {"id": "t5", "teamType": "Group", "fullyQualifiedName": "lab", "description": "Research", "domains": [{"type": "domain"}]},
]
DIRECTORY = [
    ("Finance", "Group", "ledger", "Books", "Ada", "ada@example.org"),
    ("Finance", "Group", "ledger", "Books", "Cy", "bot@example.org"),
    ("Finance", "Group", "audit", None, "Ada", "ada@example.org"),
    ("Finance", "Group", "audit", None, "Cy", "bot@example.org"),
    ("Sales", None, None, None, "Ben", "ben@example.org"),
    ("Net ops", None, None, None, "Cy", "cy@example.org"),
    ("Net Ops", "Department", "noc", "Network", None, None),
    (None, "Group", "lab", "Research", None, None),
]


def test_json_text_columns_parse(spark):
    # tags and children stay JSON text that parses back to the received values.
    body = json.dumps({"name": "t", "columns": [{"name": "c", "tags": [{"tagFQN": "PII.Email"}], "children": [{"name": "x"}]}]})
    from strata.sources.crawls import descriptor_rows, latest_documents

    crawls = spark.createDataFrame(
        [(1, "postgres", "/tables/name/p.d.s.t/", 200, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), body, None)],
        "crawl_id bigint, service string, path string, status int, fetched_at timestamp, landed_at timestamp, body string, error string",
    )
    r = descriptor_rows(latest_documents(crawls)).first()
    assert json.loads(r["tags"]) == [{"tagFQN": "PII.Email"}]
    assert json.loads(r["children"]) == [{"name": "x"}]
    assert r["bronze_table"] == "bronze_t_postgres_schema" and r["fqn"] == "p.d.s.t"


def test_envelopes_keep_values_as_typed(spark):
    """Pages made up for the test: numbers in unusual forms, nested values, and elements that aren't objects."""
    import datetime as dt

    from strata.plans.entities import bronze_envelopes
    from strata.sources.tables import SCHEMAS

    at = dt.datetime(2026, 5, 1, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
    bodies = [
        '{"data": [{"v": 0.10, "w": 1e3, "x": true,\n "y": null, "s": "q\\"}", "n": {"a": 1.50}, "big": 12345678901234567890123}]}',
        '{"data": [5, {"a": "b"}, null, [1]], "paging": {"after": "x}"}}',
        '{"data": [{"a": 1, "a": 2}], "data2": 1, "data2": 2}',
        '{"data": []}',
    ]
    rows = [(i, "users", "/users", 200, at, at, b) for i, b in enumerate(bodies)]
    got = {r.page_id: r for r in bronze_envelopes(spark.createDataFrame(rows, SCHEMAS["entity_pages"])).collect()}
    first = got[0].data[0]
    assert first.pop("n").replace(" ", "") == '{"a":1.50}'
    assert [first] == [{"v": "0.10", "w": "1e3", "x": "true", "y": None, "s": 'q"}', "big": "12345678901234567890123"}]
    assert got[1].data == [{}, {"a": "b"}, {}, {}] and got[1].paging_after == "x}"
    assert got[2].data == [{"a": "2"}] and got[3].data == []
    assert {r.fetched_at.microsecond for r in got.values()} == {678901}


def test_only_text_describes_a_column(spark):
    import datetime as dt

    from strata.plans.crawls import described_count
    from strata.sources.crawls import latest_documents
    from strata.sources.tables import SCHEMAS

    at = dt.datetime(2026, 5, 1)
    body = '{"columns": [{"description": 5}, {"description": {"a": 1}}, {"description": " x"}, {"description": " "}, {}, {"description": null}], "columns": [{"description": "y"}, {"description": 5}]}'
    crawls = spark.createDataFrame([(1, "s", "/tables/name/t/", 200, at, at, body, None)], SCHEMAS["table_crawls"])
    assert latest_documents(crawls).select("width", described_count()).first()[:] == (2, 1)
