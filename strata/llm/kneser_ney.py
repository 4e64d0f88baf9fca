"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Tasks count word pairs in their texts and send them, packed by a part of the pair's hash,
to the tasks that add them up.  Those write the pairs as sorted hash arrays, and a second
round does so for words, with what smoothing needs: how often a word occurs, after how many
different words, and how many words follow it once, twice or more often.  Workers map the
arrays into memory to look words up, so a model larger than memory still works and workers
of one machine share it.

Words are 48-bit hashes.  All pairs are stored unless ``least`` asks for fewer: then the share of
probability of pairs seen less often goes to the single words, so the probabilities after a word
still add up to one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language_id import fold
from strata.llm.text import by_size, hashed_words, mix, read_documents
from strata.session import checkpoint_path, materialize

#: Stand for the begin and the end of a text.
BEGIN, END = np.uint64(1), np.uint64(2)
_STATS = ("total", "after", "once", "twice", "often")


def _pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's predecessor, the tokens, and where each text's tokens begin."""
    hashes, first = hashed_words(texts)
    n = len(texts)
    seq = np.empty(len(hashes) + 2 * n, np.uint64)
    begins = first + 2 * np.arange(n + 1)
    inner = np.ones(len(seq), bool)
    inner[begins[:-1]] = inner[begins[1:] - 1] = False
    seq[inner] = hashes >> np.uint64(16)
    seq[begins[:-1]], seq[begins[1:] - 1] = BEGIN, END
    follows = np.ones(len(seq), bool)
    follows[begins[:-1]] = False
    at = np.flatnonzero(follows)
    return seq[at - 1], seq[at], first + np.arange(n + 1)


def _pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _bucket(before: np.ndarray, word: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of a pair: by its first word, but spread over eight by the second, since some words are everywhere."""
    return ((before >> np.uint64(3)) * np.uint64(8) + word % np.uint64(8)) % np.uint64(buckets)


def _six(words: np.ndarray) -> bytes:
    return words.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unsix(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view(np.uint64)


def _write(folder: str, name: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays as raw files under a name that no other attempt of a task uses; returns their common path."""
    base = f"{folder}/{name}-{uuid.uuid4().hex}"
    fs, path = pafs.FileSystem.from_uri(base)
    fs.create_dir(os.path.dirname(path), recursive=True)
    for key, values in arrays.items():
        with fs.open_output_stream(f"{path}.{key}") as out:
            out.write(np.ascontiguousarray(values).tobytes())
    return base


@lru_cache(maxsize=20_000)
def _mapped(path: str, kind: str) -> np.ndarray:
    """A written array, mapped into memory; one that isn't on a local file system is copied first.

    The copy's name goes as soon as it is mapped, so nothing stays behind.
    """
    fs, local = pafs.FileSystem.from_uri(path)
    if not fs.get_file_info(local).size:
        return np.zeros(0, kind)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(local, kind, "r")
    with tempfile.NamedTemporaryFile() as copy, fs.open_input_stream(local) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy.name, kind, "r")


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, sorted, and the sums of each array of values over them."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], *(np.add.reduceat(v[order], starts) for v in values)


def _count_batches(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 8_000_000):
            before, word, _ = _pairs(batch.column("text").to_pylist())
            _, first, counts = np.unique(_pair_hash(before, word), return_index=True, return_counts=True)
            before, word = before[first], word[first]
            bucket = _bucket(before, word, buckets)
            order = np.lexsort((before, bucket))
            before, word, counts, bucket = before[order], word[order], counts[order].astype(np.uint32), bucket[order]
            edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            rows = []
            for i, (a, b) in enumerate(zip(edges, edges[1:])):
                if a < b:
                    # The first words are sorted, so they are stored once each with the number of pairs.
                    heads, runs = np.unique(before[a:b], return_counts=True)
                    rows.append((i, _six(heads), runs.astype(np.uint32).tobytes(), _six(word[a:b]), counts[a:b].tobytes()))
            columns = [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "heads", "runs", "words", "counts"])

    return run


def _add_pairs(folder: str, buckets: int, least: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bucket = int(pdf["bucket"].iloc[0])
        heads = [np.repeat(_unsix(h), np.frombuffer(r, np.uint32)) for h, r in zip(pdf["heads"], pdf["runs"])]
        before, word = np.concatenate(heads), np.concatenate([_unsix(w) for w in pdf["words"]])
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in pdf["counts"]]).astype(np.int64)
        hashes = _pair_hash(before, word)
        keys, first = np.unique(hashes, return_index=True)
        _, counts = _sum_by(hashes, counts)
        before, word = before[first], word[first]
        kept = counts >= least
        path = _write(folder, f"pairs-{bucket}", {"keys": keys[kept], "counts": counts[kept]})
        ones = np.ones(len(keys), np.int64)
        stats = _sum_by(before, counts, ones * 0, *[(counts == c).astype(np.int64) for c in (1, 2)], (counts > 2).astype(np.int64))
        after = _sum_by(word, ones)
        zero = np.zeros(len(after[0]), np.int64)
        merged = _sum_by(
            np.concatenate((stats[0], after[0])),
            *(np.concatenate(x) for x in zip(stats[1:], (zero, after[1], zero, zero, zero))),
        )
        group = merged[0] % np.uint64(buckets)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(buckets + 1, dtype=np.uint64))
        rows = [
            (i, _six(merged[0][order[a:b]]), *(m[order[a:b]].tobytes() for m in merged[1:]), None, None)
            for i, (a, b) in enumerate(zip(edges, edges[1:]))
            if a < b
        ]
        how_many = [int((counts == c).sum()) for c in (1, 2, 3, 4)]
        rows.append((-1 - bucket, *[None] * (1 + len(_STATS)), path, [*how_many, len(keys)]))
        return pd.DataFrame(rows, columns=["bucket", "words", *_STATS, "path", "how_many"], dtype=object)

    return run


def _add_words(folder: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bucket = int(pdf["bucket"].iloc[0])
        stats = [np.concatenate([np.frombuffer(x, np.int64) for x in pdf[c]]) for c in _STATS]
        words, *stats = _sum_by(np.concatenate([_unsix(w) for w in pdf["words"]]), *stats)
        path = _write(folder, f"words-{bucket}", {"keys": words, "stats": np.stack(stats, axis=1)})
        how_many = [int((stats[1] == c).sum()) for c in (1, 2, 3, 4)] + [int((stats[1] > 2).sum())]
        known = int((stats[0] > 0).sum())
        return pd.DataFrame({"bucket": [bucket], "path": [path], "how_many": [[*how_many, known, int(stats[0].sum())]]})

    return run


def _discounts(n: list[int]) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4.

    Few data can lack one of these; discounts then fall back to shares of the count.
    """
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    raw = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] and n[k] else 0.6 * k for k in (1, 2, 3)]
    return np.array([0.0, *(min(0.95 * k, max(0.05, d)) for k, d in zip((1, 2, 3), raw))])


@dataclass(frozen=True)
class Model:
    """Where a trained model's arrays are, and its few overall numbers."""

    pair_paths: dict[int, str]
    word_paths: dict[int, str]
    buckets: int
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float
    least: int

    def _find(self, paths: dict[int, str], bucket: np.ndarray, keys: np.ndarray, values: str, width: int) -> np.ndarray:
        """Stored values of the keys, 0 for those that aren't there."""
        out = np.zeros((len(keys), width), np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(self.buckets + 1, dtype=np.uint64))
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b and i in paths:
                stored, at = _mapped(f"{paths[i]}.keys", "uint64"), order[a:b]
                if len(stored):
                    place = np.minimum(np.searchsorted(stored, keys[at]), len(stored) - 1)
                    hit = stored[place] == keys[at]
                    out[at[hit]] = _mapped(f"{paths[i]}.{values}", "int64").reshape(-1, width)[place[hit]]
        return out

    def probabilities(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word occurs, and its probability after the word before it."""
        distinct, which = np.unique(np.concatenate((before, word, [BEGIN])), return_inverse=True)
        stats = self._find(self.word_paths, distinct % np.uint64(self.buckets), distinct, "stats", len(_STATS))
        total, after, once, twice, often = stats.T
        # Every text ends as often as it begins, and only what precedes another token is counted.
        count = np.where(distinct == END, total[which[-1]], total)
        b, w = which[: len(before)], which[len(before) : -1]
        d = self.word_discounts
        # The rest of single words' probability is spread over the vocabulary and one unknown word.
        single = (np.maximum(after - d[np.minimum(after, 3)], 0) + self.spare / (self.vocabulary + 1)) / max(self.pairs, 1)
        single = single if self.pairs else np.ones(len(distinct))
        pair = self._find(self.pair_paths, _bucket(before, word, self.buckets), _pair_hash(before, word), "counts", 1)[:, 0]
        d = self.pair_discounts
        # For single words after a word remain the discounts, and whole counts of pairs not stored.
        held = np.stack((once, twice, often), axis=1) @ [k if k < self.least else d[k] for k in (1, 2, 3)]
        seen = total[b] > 0
        size = np.maximum(total[b], 1)
        likely = np.where(
            seen, (pair - d[np.minimum(pair, 3)] + held[b] * single[w]) / size, single[w]
        )
        return count[w], likely

    def score(self, texts: list[str | None]) -> list[tuple[int, int, float, float]]:
        """Per text: tokens, known tokens, and log10 probabilities by add-one counts and by the model."""
        before, word, first = _pairs(texts)
        count, likely = self.probabilities(before, word)
        base = np.log10((count + 1) / (self.tokens + self.vocabulary + 1))
        sums = [np.concatenate(([0], np.cumsum(x))) for x in (count > 0, base, np.log10(likely))]
        known, base, model = (s[first[1:]] - s[first[:-1]] for s in sums)
        return list(zip(np.diff(first).tolist(), known.tolist(), base.tolist(), model.tolist()))


def train(docs: DataFrame, least: int = 1) -> Model:
    """Count ``docs(text)`` and write a model under the checkpoint folder.  ``least`` is 1, 2 or 3.

    NULL and empty texts count as a text that ends at once.  The driver gets one row for each bucket.
    """
    spark = docs.sparkSession
    folder = checkpoint_path(spark, f"bigrams-{uuid.uuid4().hex}")
    buckets = 8 * max(2, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
    packed = "bucket int, heads binary, runs binary, words binary, counts binary"
    added = ", ".join(f"{c} binary" for c in ("words", *_STATS))
    pairs = docs.select("text").mapInArrow(_count_batches(buckets), packed).groupBy("bucket")
    pairs = materialize(
        pairs.applyInPandas(_add_pairs(folder, buckets, least), f"bucket int, {added}, path string, how_many array<long>")
    )
    words = pairs.where("bucket >= 0").groupBy("bucket")
    words = words.applyInPandas(_add_words(folder), "bucket int, path string, how_many array<long>").collect()
    tops = pairs.where("bucket < 0").select("bucket", "path", "how_many").collect()
    of_pairs = np.sum([r.how_many for r in tops], axis=0).tolist() if tops else [0] * 5
    of_words = np.sum([r.how_many for r in words], axis=0).tolist() if words else [0] * 7
    once, twice, _, _, often, vocabulary, tokens = of_words
    d = _discounts(of_words[:4])
    return Model(
        {-1 - r.bucket: r.path for r in tops}, {r.bucket: r.path for r in words}, buckets,
        tokens, vocabulary, of_pairs[4], _discounts(of_pairs[:4]), d, float(d[1:] @ [once, twice, often]), least,
    )


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``, replacing columns of these names."""
    kind = "struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>"
    names = ["n_tokens", "n_known", "base_score", "score"]

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for batch in by_size([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 2_000_000):
            rows += model.score(batch.column(0).to_pylist())
        types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    found = docs.withColumn("_found", find(F.col(text)))
    return found.withColumns({n: F.col(f"_found.{n}") for n in names}).drop("_found")


def score_held_out(docs: DataFrame) -> DataFrame:
    """Train on six sevenths of the documents and score all."""
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    model = train(docs.where(~held_out))
    scored = score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", tokens, "base_score", "score")


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_held_out(read_documents(spark, tables_dir))
