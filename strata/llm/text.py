"""Shared helpers: the documents table, Arrow batches cut by size, and hashed words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table with the columns that the operators read."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return df.select("doc_id", "text", "lang", "source", "n_chars")


def in_small_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """Have the session send at most ``rows`` documents at a time to Python, since texts are longer than most values.

    Both sides of the transfer hold a batch as a whole.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    return docs


def by_size(batches: Iterable[pa.RecordBatch], text: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(text).cast(pa.large_binary())
        ends = np.cumsum(np.array([0 if v is None else v for v in pa.compute.binary_length(sizes).to_pylist()]))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_LETTER = np.random.default_rng(20).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        tables = []
        for factor in (_BASE, pow(_BASE, -1, 2**64)):
            t = np.full(n, factor, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = tables[0], tables[1]
    return _powers


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and start of each word in a byte array that ends with white space."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    turns = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        turns = np.concatenate(([0], turns))
    starts, ends = turns[0::2], turns[1::2]
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), starts


def hashed_words(texts: list[str | None], piece: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and where each text's words begin.

    Words are runs without white space (``SPACE``), with A-Z as a-z.  Text ``i``
    owns ``hashes[first[i]:first[i + 1]]``; NULL and blank texts own none.  The
    bytes are hashed in pieces cut at white space, so memory doesn't grow with a text.
    """
    encoded = [(t or "").encode() for t in texts]
    offsets = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=offsets[1:])
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8) if encoded else np.zeros(0, np.uint8)
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(len(data), at + piece)
        while end < len(data) and not (data[end - 1] == 32 or 9 <= data[end - 1] <= 13):
            more = data[end : end + 4096]
            found = np.flatnonzero((more == 32) | ((more >= 9) & (more <= 13)))
            end += int(found[0]) + 1 if len(found) else len(more)
        h, s = _hash_words(data[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)
