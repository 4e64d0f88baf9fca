"""Order-dependent lookups per key that stay balanced when one key holds most rows.

A window partitioned only by the key sends all rows of a hot key to one task.
Here rows are windowed per (key, time bucket) instead, which bounds each
window partition, and a second window over one summary row per (key, bucket)
carries values across bucket boundaries.  The results equal those of the
plain per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MICROS = 3_600_000_000  # one hour


def _bucket(ts: str):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(BUCKET_MICROS)).cast("bigint")


def previous_in_order(df: DataFrame, key: str, ts: str, tie: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in (ts, tie) order.

    NULL for the first row of a key.  Rows must be unique in (key, ts, tie).
    """
    x = df.withColumn("_b", _bucket(ts))
    within = Window.partitionBy(key, "_b").orderBy(ts, tie)
    x = x.withColumn("_prev_in", F.lag(value).over(within))
    last = x.groupBy(key, "_b").agg(F.max_by(value, F.struct(ts, tie)).alias("_last"))
    across = Window.partitionBy(key).orderBy("_b")
    carry = last.select(key, "_b", F.lag("_last").over(across).alias("_prev_bucket"))
    return (
        x.join(carry, [key, "_b"])
        .withColumn(out, F.coalesce("_prev_in", "_prev_bucket"))
        .drop("_b", "_prev_in", "_prev_bucket")
    )


def min_after(df: DataFrame, key: str, ts: str, value: str, out: str) -> DataFrame:
    """Add ``out``: least ``value`` over rows of the same ``key`` with a strictly greater ``ts``.

    NULL values are ignored; NULL when no such row has a value.
    """
    x = df.withColumn("_b", _bucket(ts)).withColumn("_us", F.unix_micros(F.col(ts)))
    later_in = Window.partitionBy(key, "_b").orderBy(F.col("_us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_min_in", F.min(value).over(later_in))
    per_bucket = x.groupBy(key, "_b").agg(F.min(value).alias("_bmin"))
    later_buckets = Window.partitionBy(key).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_b", F.min("_bmin").over(later_buckets).alias("_min_later"))
    return (
        x.join(carry, [key, "_b"])
        .withColumn(out, F.least("_min_in", "_min_later"))
        .drop("_b", "_us", "_min_in", "_min_later")
    )
