"""Deep columns, tables stored as folders, and teams above the current ones."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from strata.plans import crawls, entities
from strata.sources.tables import SCHEMAS, read_table
from strata.streaming import jobs

WHEN = datetime(2026, 3, 1, 12)


def test_columns_nested_deeper_than_a_hundred_levels(spark, tmp_path):
    column = {"name": "c0"}
    for i in range(1, 110):
        column = {"name": f"c{i}", "children": [column]}
    row = (1, "mysql", "/tables/name/a.b.c.t/", 200, WHEN, WHEN, json.dumps({"name": "t", "columns": [column]}), None)
    spark.createDataFrame([row], SCHEMAS["table_crawls"]).write.parquet(f"{tmp_path}/table_crawls.parquet")
    deepest = crawls.run_nested_column_paths(spark, str(tmp_path)).orderBy(F.desc("depth")).first()
    assert (deepest.depth, deepest.name) == (110, "c0")


def test_streams_read_a_folder_of_part_files(spark, small_dir, tmp_path):
    for name in ("table_crawls", "entity_pages"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for run in (jobs.run_streaming_crawl_landing, jobs.run_streaming_user_upsert, jobs.run_hourly_crawl_counts_stream):
        one, parts = run(spark, small_dir).collect(), run(spark, str(tmp_path)).collect()
        assert one and sorted(map(str, one)) == sorted(map(str, parts))


def test_ancestor_that_is_no_current_team_counts_its_own_members(spark, tmp_path):
    def page(i, kind, data):
        return (i, kind, f"/{kind}", 200, WHEN, WHEN, json.dumps({"data": data}))

    teams = [{"id": "A", "name": "A", "version": 0.1, "updatedAt": 1, "parents": [{"id": "ROOT", "type": "team"}]}]
    users = [
        {"id": u, "name": u, "version": 0.1, "updatedAt": 1, "teams": [{"id": t, "type": "team"}]}
        for u, t in (("u1", "A"), ("u2", "ROOT"))
    ]
    pages = spark.createDataFrame([page(1, "teams", teams), page(2, "users", users)], SCHEMAS["entity_pages"])
    pages.write.parquet(f"{tmp_path}/entity_pages.parquet")
    rolled = {r.team_id: (r.direct_members, r.all_members) for r in entities.run_team_hierarchy_user_rollup(spark, str(tmp_path)).collect()}
    assert rolled == {"A": (1, 1), "ROOT": (1, 2)}
