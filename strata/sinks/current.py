"""Current-state tables kept by upsert ("newest version wins").

A current table is a folder of snapshots ``<table>/snapshot=<n>/``.  An upsert
reads the newest committed snapshot, unions the incoming rows, keeps the best
row per key with one ``max_by`` aggregation and writes snapshot ``n + 1``.
Readers always see a complete snapshot: a write that fails leaves no
``_SUCCESS`` marker and is ignored, and the previous snapshot stays current.
Older snapshots are kept as history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import layer_path

_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def snapshots(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Snapshot numbers under ``root``, ascending; only committed ones by default."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith(_PREFIX):
            continue
        if committed and not fs.exists(st.getPath().suffix("/_SUCCESS")):
            continue
        out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    snaps = snapshots(spark, root)
    if not snaps:
        return None
    return spark.read.parquet(f"{root}/{_PREFIX}{snaps[-1]:012d}")


def keep_best(rows: DataFrame, key: list[str], order: list[str], max_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULLs lowest).

    Columns in ``max_cols`` instead take their greatest value over all rows of
    the key, such as a last-seen time.
    """
    others = [c for c in rows.columns if c not in key and c not in max_cols]
    best = F.max_by(F.struct(*others), F.struct(*order))
    aggs = [best.alias("_best")] + [F.max(c).alias(c) for c in max_cols]
    return rows.groupBy(*key).agg(*aggs).select(*key, "_best.*", *max_cols).select(*rows.columns)


def upsert(
    spark: SparkSession,
    root: str,
    updates: DataFrame,
    key: list[str],
    order: list[str],
    max_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Merge ``updates`` into the current table at ``root``; return the new snapshot."""
    current = read_current(spark, root)
    merged = updates if current is None else current.select(*updates.columns).unionByName(updates)
    taken = snapshots(spark, root, committed=False)
    nxt = (taken[-1] + 1) if taken else 1
    path = f"{root}/{_PREFIX}{nxt:012d}"
    keep_best(merged, key, order, max_cols).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_latest(
    spark: SparkSession,
    updates: DataFrame,
    layer: str,
    name: str,
    key: list[str],
    order: list[str],
    max_cols: tuple[str, ...] = (),
) -> DataFrame:
    return upsert(spark, layer_path(spark, layer, name), updates, key, order, max_cols)
