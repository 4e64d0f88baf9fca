"""Compare a Spark result with check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb

from strata.sources.tables import SCHEMAS, table_path


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, as_json=False):
    if v is None:
        return None
    if as_json and isinstance(v, str):
        try:
            return _norm(json.loads(v))
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float | Decimal):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, bool | int | str):
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, as_json)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, as_json) for x in v)
    if isinstance(v, list | tuple):
        return tuple(_norm(x, as_json) for x in v)
    return v


def _rows(rows, json_cols_idx):
    return sorted((tuple(_norm(x, i in json_cols_idx) for i, x in enumerate(r)) for r in rows), key=repr)


def assert_same(df, tables_dir: str, sql: str, json_cols=()):
    """Spark rows and DuckDB rows must be equal as multisets, column by column."""
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    idx = {df.columns.index(c) for c in json_cols}
    got = _rows(df.collect(), idx)
    want = _rows(expected, idx)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
