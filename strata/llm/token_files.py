"""Token ids in files of directly addressable codes, with random access to any token.

An id is cut into chunks of eight bits.  The first level holds the lowest chunk
of every id and a bitmap that says which ids continue; the next level holds the
following chunk of those alone, and so on.  A rank directory counts the set bits
before every 512th position, so token ``i``'s place on the next level is one
lookup and a count over at most 512 bits.  Nothing else has to be decoded.

A store is a folder of Parquet files, uncompressed, each row a segment of whole
documents in ascending ``doc_id`` order.  ``shard`` numbers the ranges of doc ids
and ``begin`` counts the ids before the segment within its shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.bpe import encode_texts, tokenizer_file
from strata.llm.text import by_size, read_documents
from strata.session import checkpoint_path

_RANK_STEP = 512
_SEGMENT = 1_000_000
SCHEMA = (
    "shard int, begin long, doc_ids array<long>, ends array<long>, "
    "chunks array<binary>, continues array<binary>, ranks array<binary>"
)


class Codes:
    """A list of unsigned 32-bit integers as directly addressable codes."""

    def __init__(self, chunks: list[np.ndarray], continues: list[np.ndarray], ranks: list[np.ndarray]):
        self.chunks, self.continues, self.ranks = chunks, continues, ranks

    @classmethod
    def pack(cls, ids: np.ndarray) -> Codes:
        chunks, continues, ranks = [], [], []
        left = ids.astype(np.uint32)
        while True:
            chunks.append((left & 255).astype(np.uint8))
            more = left > 255
            if not more.any():
                return cls(chunks, continues, ranks)
            continues.append(np.packbits(more, bitorder="little"))
            before = np.concatenate(([0], np.cumsum(more)))
            ranks.append(before[: len(more) : _RANK_STEP].astype(np.uint32))
            left = left[more] >> 8

    def _bits(self, level: int, a: int, b: int) -> np.ndarray:
        first = a // 8
        bits = np.unpackbits(self.continues[level][first : (b + 7) // 8], bitorder="little")
        return bits[a - 8 * first : b - 8 * first].astype(bool)

    def read(self, a: int, b: int, level: int = 0) -> np.ndarray:
        """Ids ``a`` to ``b``, end exclusive."""
        out = self.chunks[level][a:b].astype(np.uint32)
        if level < len(self.continues) and a < b:
            more = self._bits(level, a, b)
            step = a // _RANK_STEP
            start = int(self.ranks[level][step]) + int(self._bits(level, step * _RANK_STEP, a).sum())
            out[more] |= self.read(start, start + int(more.sum()), level + 1) << 8
        return out


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode ``docs(doc_id, text)``, append ``end_id`` to each document and write a new store at ``path``.

    Documents are sorted by ``doc_id``, a missing one first and equal ones by their text.  A NULL or
    empty text holds the end id alone.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, begin = TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            codes = Codes.pack(np.concatenate(parts))
            ends = np.cumsum([len(p) for p in parts]).tolist()
            row = [shard, begin, doc_ids, ends] + [
                [x.tobytes() for x in level] for level in (codes.chunks, codes.continues, codes.ranks)
            ]
            types = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.binary())] * 3]
            names = [f.split()[0] for f in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        end = np.array([end_id], np.uint32)
        for batch in by_size(batches, "text"):
            texts = batch.column("text").to_pylist()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(tokenizer_path, texts)):
                doc_ids.append(doc_id)
                parts.append(np.concatenate((np.frombuffer(ids, np.uint32), end)))
                size += len(parts[-1])
                if size >= _SEGMENT:
                    yield segment()
                    begin, doc_ids, parts, size = begin + size, [], [], 0
        if parts:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: ``doc_id``, ``start`` (ids before it in the store) and its ids as binary."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = [
                    [np.frombuffer(x, kind) for x in row[name]]
                    for name, kind in (("chunks", np.uint8), ("continues", np.uint8), ("ranks", np.uint32))
                ]
                codes, starts = Codes(*levels), [0, *row["ends"][:-1]]
                ids = [codes.read(a, b).tobytes() for a, b in zip(starts, row["ends"])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ids), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["begin"] + a for a in starts], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["shard", "doc_id", "begin", "ids"],
                )

    store = spark.read.schema(SCHEMA).parquet(path)
    # One row for each shard, which is one for each task that wrote, so it can be sent to all.
    sizes = store.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    docs = store.mapInArrow(documents, "shard int, doc_id long, begin long, ids binary")
    return docs.join(F.broadcast(sizes.select("shard", before.alias("before"))), "shard").select(
        "doc_id", (F.col("before") + F.col("begin")).alias("start"), "ids"
    )


def token_file_index(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write a store of all documents under the checkpoint folder; per document, what it reads back."""
    path = checkpoint_path(spark, f"tokens-{uuid.uuid4().hex}")
    write_tokens(docs, tokenizer_path, end_id, path)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def run_token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_file_index(spark, read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
