"""Fingerprints of documents that can be added to and taken from, part by part.

A document is a multiset of parts: its paragraphs, long ones sentence by sentence.  Each
part is hashed to a wide vector, and the fingerprint is their sum modulo 2**32 in every
place.  The order of parts doesn't matter, and inserting or deleting a part adds or
subtracts its vector without reading the rest of the text.

The first ``DENSE`` places get a value from every part, so documents with other parts have
other fingerprints.  Each part also adds to one of ``WIDE`` places on one of ``LEVELS`` levels,
where a level gets half as many parts as the one before.  Comparing two fingerprints, the
places that differ on levels that aren't full tell how many parts two documents don't share.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import by_size, read_documents

DENSE, LEVELS, WIDE = 8, 12, 32
#: Ends of parts: line ends, and blanks after the end of a sentence.
_PART = re.compile(r"[^\n]*?(?:\n|[.!?]\x20|\Z)")


def parts(text: str) -> list[str]:
    """Paragraphs of a text, cut after sentences; joined they are the text."""
    return [p for p in _PART.findall(text) if p]


def vector_sum(of: list[str]) -> np.ndarray:
    """Sum of the parts' vectors; the last place counts the parts."""
    out = np.zeros(DENSE + LEVELS * WIDE + 1, np.uint32)
    if of:
        digests = b"".join([hashlib.blake2b(p.encode("utf-8", "surrogatepass"), digest_size=48).digest() for p in of])
        h = np.frombuffer(digests, np.uint32).reshape(len(of), 12)
        out[:DENSE] = h[:, :DENSE].sum(axis=0, dtype=np.uint32)
        low = h[:, 8] | np.uint32(1 << (LEVELS - 1))
        level = np.log2((low & (~low + np.uint32(1))).astype(np.float64)).astype(np.int64)  # number of zeros at the end
        np.add.at(out, DENSE + level * WIDE + h[:, 9] % WIDE, h[:, 10])
        out[-1] = len(of)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of parts that two fingerprints have in common, 1 for equal ones."""
    if np.array_equal(a, b):
        return 1.0
    differ = (a[DENSE:-1] != b[DENSE:-1]).reshape(LEVELS, WIDE).sum(axis=1)
    # A level with d of WIDE places hit has had about -WIDE * log(1 - d / WIDE) parts.
    first = next((i for i, d in enumerate(differ) if d <= 0.8 * WIDE), LEVELS - 1)
    apart = float(-WIDE * np.log1p(-np.minimum(differ[first:], WIDE - 0.5) / WIDE).sum() * 2.0**first)
    total = float(a[-1]) + float(b[-1])
    return min(1.0, max(0.0, (total - apart) / (total + apart))) if total else 0.0


def fingerprint(text: str) -> np.ndarray:
    return vector_sum(parts(text))


def replace_end(text: str, sums: np.ndarray, keep: int, end: str) -> tuple[str, np.ndarray]:
    """``text[:keep] + end`` and its fingerprint, from that of ``text`` and the parts that change."""
    begin = max(text.rfind("\n", 0, keep) + 1, 0)
    # The part that holds the cut, and so the first that changes, begins after the last full part before it.
    for p in parts(text[begin:keep])[:-1]:
        begin += len(p)
    changed = text[begin:keep] + end
    return text[:begin] + changed, sums - vector_sum(parts(text[begin:])) + vector_sum(parts(changed))


def with_next(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """Deal ``docs(doc_id, text)`` into ranges of ids, each with a copy of the document that follows it."""
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / ranges for i in range(ranges)], 100 * ranges)).first()[0]
    least = docs.agg(F.min(key)).first()[0]
    begins = np.array(sorted({least, *(cuts or [])} - {None}), np.int64)

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy()
        own = np.searchsorted(begins, ids, side="right") - 1
        first = begins[own] == ids
        return pa.array([[o, (o - 1) % len(begins)] if f else [o] for o, f in zip(own.tolist(), first.tolist())], pa.list_(pa.int32()))

    dealt = docs.select("doc_id", "text", key.alias("key"), F.posexplode(places(key)).alias("after", "range"))
    return dealt.repartition("range").sortWithinPartitions("range", "after", "key", "text")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """Each document's id and text with the text that follows, from ranges as ``with_next`` deals them."""
    waiting = None
    for batch in by_size(batches, "text"):
        columns = [batch.column(c).to_pylist() for c in ("range", "after", "doc_id", "text")]
        for place, after, doc_id, text in zip(*columns):
            if waiting and waiting[0] == place:
                yield waiting[1], waiting[2], text or ""
            waiting = None if after else (place, doc_id, text or "")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edit of it that ends in the beginning of the next one.

    The edit replaces the last quarter of the text, rounded down, by as many code points of the next
    document's text in ascending ``doc_id`` order; the first follows the last.  ``near_edited`` and
    ``near_next`` compare the document's fingerprint with those of its edit and of the next document.
    NULL texts are empty.  Missing ids come first, equal ids in order of their texts.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last = [], ("", vector_sum([]))
        for doc_id, text, following in _pairs(batches):
            own = last[1] if last[0] == text else fingerprint(text)
            last = (following, fingerprint(following))
            quarter = len(text) // 4
            edited, sums = replace_end(text, own, len(text) - quarter, following[:quarter])
            digest = hashlib.sha256(edited.encode()).hexdigest()
            near = likeness(own, sums), likeness(own, last[1])
            rows.append((doc_id, len(text), digest, own.tobytes().hex(), sums.tobytes().hex(), *near))
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    return with_next(docs.select("doc_id", "text"), docs.sparkSession).mapInArrow(compare, schema)


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_edits(read_documents(spark, tables_dir))
