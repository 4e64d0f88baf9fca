"""Where a job writes: the lakehouse root and the checkpoint folder.

Both come from the session, so a cluster points them at shared storage.  The
lakehouse root is ``spark.strata.lakehouse`` when set, else a ``strata``
folder under ``spark.sql.warehouse.dir``.  Checkpoints go to the folder the
cluster names in ``spark.checkpoint.dir``; only when that is unset does a job
choose one, under the lakehouse root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKEHOUSE_CONF = "spark.strata.lakehouse"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def lakehouse_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold layers."""
    root = spark.conf.get(LAKEHOUSE_CONF, None)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _join(warehouse, "strata")


def layer_path(spark: SparkSession, layer: str, name: str) -> str:
    """Folder of one table, such as ``layer_path(spark, "silver", "team_info")``."""
    return _join(lakehouse_root(spark), layer, name)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the lakehouse only if unset."""
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = _join(lakehouse_root(spark), "_checkpoints")
        spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    return _join(checkpoint_root(spark), *parts)


def materialize(df):
    """Write ``df`` to the checkpoint folder and return it read from there.

    For an intermediate result that several later steps read: it is computed
    once, lineage is cut, and a lost executor does not force recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` as a table under the checkpoint folder and return it read from there.

    For loops that join each round's result again: a table read from files has its true
    size, while a checkpoint keeps the size estimated for its query, which such a loop
    multiplies beyond all bounds.
    """
    path = checkpoint_path(df.sparkSession, f"stored-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_tag(*parts: str) -> str:
    """Short stable tag of a source folder (and any shape parts).

    Tables that accumulate across runs (current-state tables, stream outputs)
    carry it in their name, so two source catalogs never merge into one table.
    """
    import hashlib

    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
