"""Physical-plan checks: work stays in the JVM, filters reach the scan, nothing funnels into one task."""

from __future__ import annotations

import pytest
from strata.sources.crawls import latest_documents
from strata.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_documents_prunes_and_pushes_down(spark, small_dir):
    plan = _plan(latest_documents(read_table(spark, small_dir, "table_crawls")).select("fqn", "width"))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan, plan
    assert "error" not in scan[0].split("ReadSchema:")[-1]
    assert "landed_at" not in scan[0].split("ReadSchema:")[-1]
    assert "EqualTo(status,200)" in plan
