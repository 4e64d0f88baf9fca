"""Exact duplicates by two passes over a Bloom filter; only possible copies are shuffled.

The first pass sets two bits per text hash and finds the bits that were set more than
once.  Tasks send positions, four bytes each, and one task per section of the filter
counts them.  The second pass asks the filter about each row: if both its bits were set
once, its text occurs nowhere else and the row passes straight through.  The rest, all
true copies and a few chance hits, are grouped by the exact digest of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import read_documents
from strata.session import materialize

#: Most bits of the filter, 32 MB, which every executor gets.  Above an eighth as many rows more of
#: them hit by chance and are shuffled; results stay exact.
MOST_BITS = 1 << 28
_SECTION = 1 << 20


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space; NULL counts as empty."""
    bare = F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")
    return F.sha2(bare.cast("binary"), 256)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two places in the filter for each 64-bit hash."""
    h = hashes.view(np.uint64)
    return np.stack((h & np.uint64(bits - 1), (h >> np.uint64(32)) & np.uint64(bits - 1))).astype(np.uint32)


def repeated_bits(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the filter's bits that more than one row of ``hashes(hash)`` sets."""
    section = min(bits, _SECTION)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, counts = np.unique(_positions(batch.column(0).to_numpy(), bits), return_counts=True)
            # A bit set often within a batch is sent twice, however many copies a text has.
            places = np.sort(np.concatenate((places, places[counts > 1])))
            edges = np.searchsorted(places, np.arange(0, bits + 1, section))
            rows = [(i, places[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                    ["section", "places"],
                )

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        i = int(pdf["section"].iloc[0])
        seen = np.zeros(section, np.uint8)
        for places in pdf["places"]:
            at = np.frombuffer(places, np.uint32) - np.uint32(i * section)
            unique, counts = np.unique(at, return_counts=True)
            seen[unique] = np.minimum(2, seen[unique] + np.minimum(2, counts)).astype(np.uint8)
        return pd.DataFrame({"section": [i], "twice": [np.packbits(seen == 2, bitorder="little").tobytes()]})

    sections = hashes.mapInArrow(cut, "section int, places binary").groupBy("section")
    out = np.zeros(bits // 8, np.uint8)
    for row in sections.applyInPandas(count, "section int, twice binary").toLocalIterator():
        out[row.section * section // 8 :][: section // 8] = np.frombuffer(row.twice, np.uint8)
    return out


def mark_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``; columns of these names are replaced.

    Texts are equal when they agree after white space is taken out; NULL and blank texts are equal to
    each other.  Of equal texts, one row is kept: the one with the most code points, then the smallest
    ``doc_id``, where a missing one comes last.  Of fully equal rows any one is kept.
    """
    spark = docs.sparkSession
    docs = docs.drop("text_sha256", "keep_id", "group_size", "kept")
    rows = docs.withColumn("text_sha256", text_digest(F.col(text))) if text in docs.columns else docs
    return _mark(spark, rows, F.length(F.coalesce(F.col(text), F.lit(""))))


def _mark(spark: SparkSession, rows: DataFrame, length: Column) -> DataFrame:
    """Mark ``rows`` that already carry ``text_sha256``."""
    hashed = F.xxhash64("text_sha256")
    hashes = materialize(rows.select(hashed.alias("hash")))
    wanted = max(1024, 8 * hashes.count())
    bits = min(MOST_BITS, 1 << (wanted - 1).bit_length())
    twice = spark.sparkContext.broadcast(repeated_bits(hashes, bits))

    @F.arrow_udf("boolean")
    def may_repeat(hash_: pa.Array) -> pa.Array:
        places = _positions(hash_.to_numpy(), bits)
        hit = (twice.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1
        return pa.array(hit.all(axis=0))

    asked = rows.withColumn("_maybe", may_repeat(hashed))
    single = asked.where(~F.col("_maybe")).drop("_maybe")
    single = single.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    several = asked.where("_maybe").drop("_maybe").withColumns({"_n": length, "_row": F.monotonically_increasing_id()})
    several = materialize(several)
    first = F.struct(F.col("_n"), F.col("doc_id").isNotNull(), -F.col("doc_id"), -F.col("_row"))
    groups = materialize(
        several.groupBy(F.col("text_sha256").alias("_sha")).agg(
            F.max_by(F.struct("doc_id", "_row"), first).alias("_keep"), F.count("*").alias("group_size")
        )
    )
    # A plain equi-join of two shuffled sides: adaptive execution splits a text with very many copies.
    joined = several.join(groups, several["text_sha256"] == groups["_sha"])
    joined = joined.withColumns({"keep_id": F.col("_keep.doc_id"), "kept": F.col("_keep._row") == F.col("_row")})
    return single.unionByName(joined.select(single.columns))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_documents(spark, tables_dir)
    length = F.length(F.coalesce("text", F.lit(""))).alias("n_chars")
    slim = materialize(docs.select("doc_id", length, text_digest(F.col("text")).alias("text_sha256")))
    marked = _mark(spark, slim, F.col("n_chars"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
