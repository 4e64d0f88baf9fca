"""Streams: same result as the check SQL, and restart from the checkpoint
without losing or double-applying rows, whatever the file boundaries."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from strata.streaming import jobs
from strata.sources.tables import table_path
from tests.oracle import assert_same


def _split(src_dir: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files (repeating the first rows in the last file)."""
    t = pq.read_table(table_path(src_dir, table))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = max(1, t.num_rows // parts)
    names = []
    for i in range(parts):
        chunk = t.slice(i * step, step if i < parts - 1 else t.num_rows)
        if i == parts - 1:
            chunk = pq.read_table(table_path(src_dir, table)).slice(0, 5)
            chunk = __import__("pyarrow").concat_tables([t.slice(i * step), chunk])
        name = f"{table}_{i:03d}.parquet"
        names.append(name)
        pq.write_table(chunk, os.path.join(out, name + ".hidden"))
    return out, names


def _publish(folder: str, name: str) -> None:
    os.rename(os.path.join(folder, name + ".hidden"), os.path.join(folder, name))


def test_crawl_landing_matches_sql(spark, small_dir):
    df = jobs.run_streaming_crawl_landing(spark, small_dir)
    assert_same(df, small_dir, jobs.STREAMING_CRAWL_LANDING_SQL)


def test_user_upsert_matches_sql(spark, odd_dir):
    assert_same(jobs.run_streaming_user_upsert(spark, odd_dir), odd_dir, jobs.STREAMING_USER_UPSERT_SQL)


def test_hourly_counts_match_sql(spark, small_dir):
    assert_same(jobs.run_hourly_crawl_counts_stream(spark, small_dir), small_dir, jobs.HOURLY_CRAWL_COUNTS_SQL)


def test_crawl_landing_restarts_without_double_counting(spark, small_dir):
    folder, names = _split(small_dir, "table_crawls", 4)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kw = dict(
        glob="table_crawls_*.parquet",
        current_root=work + "/current",
        quarantine_root=work + "/quarantine",
        checkpoint=work + "/checkpoint",
        max_files=1,
    )
    for n in names[:2]:
        _publish(folder, n)
    jobs.land_crawls(spark, folder, **kw)
    for n in names[2:]:
        _publish(folder, n)
    final = jobs.land_crawls(spark, folder, **kw)
    assert_same(final, small_dir, jobs.STREAMING_CRAWL_LANDING_SQL)
    again = jobs.land_crawls(spark, folder, **kw)
    assert again.count() == final.count()


def test_hourly_counts_restart_without_double_counting(spark, small_dir):
    folder, names = _split(small_dir, "table_crawls", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kw = dict(glob="table_crawls_*.parquet", counts_root=work + "/counts", checkpoint=work + "/ck", max_files=1)
    _publish(folder, names[0])
    jobs.hourly_crawl_counts(spark, folder, **kw)
    for n in names[1:]:
        _publish(folder, n)
    final = jobs.hourly_crawl_counts(spark, folder, **kw)
    assert_same(final, small_dir, jobs.HOURLY_CRAWL_COUNTS_SQL)
