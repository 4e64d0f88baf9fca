"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound into
one vector: the first letter's, permuted twice, times the second's, permuted once, times
the third's.  The sum over a text bundles them into its profile; the sum over a language's
texts is its prototype.  A text gets the language whose prototype has the largest cosine
with its profile.  Letters are lower-cased; everything else only marks where words begin
and end, so a word of one letter still has a profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import by_size, in_small_batches, read_documents
from strata.session import materialize

DIMENSIONS = 1024
UNKNOWN = "und"
#: Bytes of text whose profiles are computed at once, about; distinct trigrams that are added up at once;
#: cells of a table of texts by trigrams for each trigram that occurs, above which texts are split.
_BYTES, _TOGETHER, _SPARSE = 400_000, 8192, 64
#: Letters in different words from which a text's language can be doubted, a power of two.
JUDGED = 32
#: Share of a low score among labelled texts under which a text is in none of their languages.
FAR_BELOW = 0.6


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@lru_cache(maxsize=100_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([7, code]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


class _Trigrams:
    """The trigrams in some texts: distinct ones by key, and for each occurrence its text and trigram."""

    def __init__(self, texts: list[str | None]):
        joined = [np.frombuffer(f" {t or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
        codes = np.concatenate(joined)
        owner = np.repeat(np.arange(len(joined)), [len(j) for j in joined])
        codes = np.where(_is_letter()[codes], codes, 0)
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
        codes, owner = codes[keep], owner[keep]
        alphabet = np.flatnonzero(np.bincount(codes))
        place = np.zeros(int(alphabet[-1]) + 1, np.int64)
        place[alphabet] = np.arange(len(alphabet))
        n, at = len(alphabet), place[codes]
        inner = np.flatnonzero(codes[1:-1] != 0) + 1
        self.keys, self.which = np.unique((at[inner - 1] * n + at[inner]) * n + at[inner + 1], return_inverse=True)
        self.owner = owner[inner]
        self.letters = np.stack([_letter_vector(int(c)) for c in alphabet])

    def vectors(self, keys: np.ndarray) -> np.ndarray:
        n = len(self.letters)
        first, second = np.roll(self.letters[keys // (n * n)], 2, axis=1), np.roll(self.letters[keys // n % n], 1, axis=1)
        return (first * second * self.letters[keys % n]).astype(np.float32)


def _add_up(trigrams: _Trigrams, keys: np.ndarray, owner: np.ndarray, which: np.ndarray, out: np.ndarray) -> None:
    """Add the vector of each occurrence to the row of ``out`` that owns it; ``owner`` ascends.

    Rows are taken together while they have trigrams in common, so work and memory follow the text.
    """
    if not len(owner):
        return
    low, high = int(owner[0]), int(owner[-1]) + 1
    if high - low > 1 and (high - low) * len(keys) > _SPARSE * len(which):
        cut = int(np.searchsorted(owner, (low + high) // 2))
        for part in (slice(0, cut), slice(cut, None)):
            some, at = np.unique(which[part], return_inverse=True)
            _add_up(trigrams, keys[some], owner[part], at, out)
        return
    for start in range(0, len(keys), _TOGETHER):
        vectors = trigrams.vectors(keys[start : start + _TOGETHER])
        here = (which >= start) & (which < start + len(vectors))
        cells = (owner[here] - low) * len(vectors) + which[here] - start
        counts = np.bincount(cells, minlength=(high - low) * len(vectors)).reshape(high - low, -1)
        out[low:high] += counts.astype(np.float32) @ vectors


def profiles(texts: list[str | None], groups: np.ndarray | None = None, count: int | None = None) -> np.ndarray:
    """Profile of each text, or the summed profile of each group of texts."""
    trigrams = _Trigrams(texts)
    owner, which, rows = trigrams.owner, trigrams.which, len(texts)
    if groups is not None:
        order = np.argsort(groups[owner], kind="stable")
        owner, which, rows = groups[owner][order], which[order], count
    out = np.zeros((rows, DIMENSIONS), np.float32)
    _add_up(trigrams, trigrams.keys, owner, which, out)
    return out


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype of each language in ``docs(text, lang)``; rows without a language are ignored.

    Each task adds up its texts.  What reaches the driver is one vector for each language.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in by_size(batches, "text", _BYTES):
            langs = batch.column("lang").to_pylist()
            names = sorted(set(langs))
            groups = np.array([names.index(x) for x in langs])
            for name, p in zip(names, profiles(batch.column("text").to_pylist(), groups, len(names))):
                total[name] = total.get(name, 0) + p.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()), pa.array([p.tolist() for p in total.values()], pa.list_(pa.int64()))],
            ["lang", "profile"],
        )

    sums = in_small_batches(docs).where("lang IS NOT NULL").select("text", "lang").mapInArrow(add, "lang string, profile array<long>")
    dims = sums.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    out: dict[str, np.ndarray] = {}
    for row in dims.collect():
        out.setdefault(row.lang, np.zeros(DIMENSIONS))[row.pos] = row.value
    return {lang: p / np.linalg.norm(p) for lang, p in sorted(out.items()) if p.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine from 0 to 1; columns of these names are replaced.

    NULL texts and texts without a letter get ``und`` and 0, as do all when there is no prototype.
    Of equal cosines the first language in alphabetical order wins.
    """
    names = [*prototypes]
    table = np.stack([*prototypes.values()]).astype(np.float32).T if names else None

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for batch in by_size([pa.RecordBatch.from_arrays([texts], ["text"])], "text", _BYTES):
            values = batch.column(0).to_pylist()
            lettered = [i for i, t in enumerate(values) if t and any(map(str.isalpha, t))] if names else []
            lang, score = [UNKNOWN] * len(values), [0.0] * len(values)
            if lettered:
                p = profiles([values[i] for i in lettered])
                cosines = p @ table / np.maximum(np.linalg.norm(p, axis=1, keepdims=True), 1e-9)
                for i, best, c in zip(lettered, cosines.argmax(axis=1), cosines.max(axis=1)):
                    lang[i], score[i] = names[best], float(min(1.0, max(0.0, c)))
            langs += lang
            scores += score
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = in_small_batches(docs).withColumn("_found", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def keep_recognized(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Rows of ``docs(text, lang)`` in a learned language, with ``lang_pred`` and ``score``.

    Texts without a letter go, and so do those that score far below the labelled ones of the predicted
    language.  Scores rise with the number of different words, so texts are compared with those that have
    about as many letters in them, or fewer if there are none.  Every word counts once: a text that repeats
    a word is no less in its language.  Texts under ``JUDGED`` such letters say too little and stay.
    """
    words = F.array_join(F.array_distinct(F.split(F.lower("text"), r"\P{L}+")), " ")
    size = F.floor(F.log2(F.greatest(F.length(F.replace("_words", F.lit(" "), F.lit(""))), F.lit(1)))).cast("int")
    found = materialize(identify(docs.withColumn("_words", words), prototypes, "_words").withColumn("_size", size).drop("_words"))
    judged = found.where((F.col("_size") >= int(np.log2(JUDGED))) & F.col("lang").isNotNull() & (F.col("lang_pred") != UNKNOWN))
    low = judged.groupBy("lang_pred", "_size").agg(F.percentile_approx("score", 0.01).alias("low")).collect()
    floors: dict[str, list[float]] = {}
    for row in sorted(low, key=lambda r: r["_size"]):
        steps = floors.setdefault(row.lang_pred, [0.0] * 32)
        steps[row["_size"] :] = [FAR_BELOW * row.low] * (32 - row["_size"])
    table = F.create_map(*[c for lang, steps in floors.items() for c in (F.lit(lang), F.array(*map(F.lit, steps)))])
    least = F.coalesce(table[F.col("lang_pred")][F.col("_size")], F.lit(0.0)) if floors else F.lit(0.0)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).drop("_size")


def fold(parts: int):
    """A document's part from 0 to ``parts - 1``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Predict every document's language from prototypes of three quarters of the labelled ones."""
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    prototypes = learn_prototypes(docs.where(~held_out))
    marked = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify(marked, prototypes).select("doc_id", "held_out", "lang_pred", "score")


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identify_held_out(read_documents(spark, tables_dir))
