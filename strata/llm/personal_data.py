"""Personal data: fixed patterns, and identifiers found by the words around them.

Matches of the fixed patterns are the seeds.  The words before and after an identifier
make lexical patterns.  Patterns and identifiers form a bipartite graph that is scored in
rounds: a pattern is as reliable as the share of its identifiers that are known, and an
unknown identifier is as likely of a kind as its reliable patterns say together.  Those
above the threshold become known, until a round adds none, and are reported as ``<kind>_like``.

Words and groups of digits are candidates everywhere.  Words without a digit are too many for
that; reliable patterns propose them, and all words in these patterns then count in their scores.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.secrets import count_kind, span_text
from strata.llm.text import read_documents
from strata.session import materialize

#: In the order in which kinds with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL}++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_EMAIL_START = re.compile(rf"(?<!{_LOCAL}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words with a digit that could identify someone.
_WORD = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
#: Groups of digits joined by blanks or signs.
_GROUPS = re.compile(r"""(?<!\S)[\[{"'<]*+([+(]*+[0-9]++(?:[\x20()./+-]{1,3}[0-9]++)+)(?![^\s.,;:!?)\]}>"'])""")
_EDGE = ".,;:!?()[]{}<>\"'"
_MENTION = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string,after:string>>"


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches that don't overlap.  A match begins where a run of its characters does, or right
    after the previous match; trying no other place keeps long runs without an @ cheap."""
    out, at = [], 0
    while m := (out and _EMAIL.match(text, at)) or _EMAIL_START.search(text, at):
        out.append(m.span())
        at = m.end()
    return out


def find_base(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end in code points of every match of the fixed patterns, by start, then kind."""
    found = [("email", *s) for s in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub(r"[\x20-]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _context(text: str, start: int, end: int) -> tuple[str, str]:
    """The words next to a span, lower-cased, without signs at their edges."""
    before, after = text[max(0, start - 40) : start].split(), text[end : end + 40].split()
    return (before[-1].strip(_EDGE).lower() if before else "", after[0].strip(_EDGE).lower() if after else "")


def find_mentions(text: str) -> list[tuple]:
    """Base matches, then other groups of digits and words with one (kind None), each with its value and context."""
    base = find_base(text)
    spans = list(base)
    taken = sorted((a, b) for _, a, b in base)
    for m in _GROUPS.finditer(text):
        a, b = m.span(1)
        if " " in m[1] and 5 <= b - a <= 64 and not any(a < y and x < b for x, y in taken):
            spans.append((None, a, b))
    k = 0
    for m in _WORD.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k < len(taken) and taken[k][0] < m.end():
            continue
        word = m[0].strip(_EDGE)
        start = m.start() + m[0].find(word)
        if 5 <= len(word) <= 64:
            spans.append((None, start, start + len(word)))
    return [(kind, a, b, text[a:b].lower(), *_context(text, a, b)) for kind, a, b in spans]


def find_words(text: str, patterns: set[str]) -> list[tuple]:
    """Words without a digit that stand in one of the patterns: start, end, value and context."""
    near = ["", *(w.strip(_EDGE).lower() for w in text.split()), ""]
    hits = {
        i for i in range(1, len(near) - 1)
        if f"<{near[i - 1]}" in patterns or f">{near[i + 1]}" in patterns or f"<{near[i - 1]}>{near[i + 1]}" in patterns
    }
    if not hits:
        return []
    taken, out = find_base(text), []
    for i, m in enumerate(re.finditer(r"\S+", text), 1):
        word = m[0].strip(_EDGE) if i in hits else ""
        if word and not any(map(str.isdigit, word)):
            a = m.start() + m[0].find(word)
            b = a + len(word)
            before, after = _context(text, a, b)
            stands = {f"<{before}", f">{after}", f"<{before}>{after}"} & patterns
            if stands and not any(a < y and x < b for _, x, y in taken):
                out.append((a, b, word.lower(), before, after))
    return out


def words_in(docs: DataFrame, patterns: set[str], text: str) -> DataFrame:
    """Words without a digit in the patterns, by the digest ``_key`` of their text."""
    names = ("start", "end", "value", "before", "after")

    @F.arrow_udf("array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>")
    def find(texts: pa.Array) -> pa.Array:
        types = [pa.int64(), pa.int64(), *[pa.string()] * 3]
        rows = [[dict(zip(names, m)) for m in find_words(t or "", patterns)] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct(list(zip(names, types)))))

    return docs.select(F.md5(F.col(text)).alias("_key"), F.explode(find(F.col(text))).alias("m")).select("_key", "m.*")


def mentions(docs: DataFrame, text: str = "text", to: str = "mentions") -> DataFrame:
    """``docs`` with the identifiers of ``text`` and what could be some, as an array column."""
    names = ("kind", "start", "end", "value", "before", "after")

    @F.arrow_udf(_MENTION)
    def find(texts: pa.Array) -> pa.Array:
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 3]
        rows = [[dict(zip(names, m)) for m in find_mentions(t or "")] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct(list(zip(names, types)))))

    return docs.withColumn(to, find(F.col(text)))


def _edges(found: DataFrame) -> DataFrame:
    """Each pattern with the different values in it; ``seed`` is the kind of known ones."""
    word = [F.when(F.col(c) != "", F.concat(F.lit(p), c)) for p, c in (("<", "before"), (">", "after"))]
    patterns = F.array_compact(F.array(*word, F.when(word[0].isNotNull() & word[1].isNotNull(), F.concat(*word))))
    edges = found.select("kind", "value", F.explode(patterns).alias("pattern"))
    return materialize(edges.groupBy("pattern", "value").agg(F.max("kind").alias("seed")))


def discover(
    edges: DataFrame, open_to: DataFrame, known: DataFrame | None = None, support: int = 3, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Known identifiers (``value``, ``kind``, ``confidence``) with those that reliable contexts give away, and these contexts.

    ``open_to(pattern, value)`` are the places where unknown values may be recognized.  A pattern counts when
    at least ``support`` different known identifiers stand in it and they make up ``threshold`` of all that do.
    Counts are of different values, so copies of a text add nothing.  Known identifiers stay known, so the
    rounds end.
    """
    size = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    if known is None:
        known = edges.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("confidence"))
        known = materialize(known.distinct())
    while True:
        share = edges.select("pattern", "value").join(known, "value").groupBy("pattern", "kind")
        share = share.agg(F.sum("confidence").alias("sum"), F.count("*").alias("n")).join(size, "pattern")
        reliable = share.where((F.col("n") >= support) & (F.col("sum") >= threshold * F.col("size")))
        reliable = materialize(reliable.select("pattern", "kind", (F.col("sum") / (F.col("size") + 1)).alias("trust")))
        doubt = F.exp(F.sum(F.log1p(-F.col("trust"))))
        new = open_to.join(reliable, "pattern").groupBy("value", "kind").agg((1 - doubt).alias("confidence"))
        best = F.max_by(F.struct("kind", "confidence"), F.struct("confidence", "kind"))
        new = new.groupBy("value").agg(best.alias("b")).select("value", "b.kind", "b.confidence")
        new = materialize(new.where(F.col("confidence") >= threshold).join(known, "value", "left_anti"))
        if new.isEmpty():
            return known, reliable
        known = materialize(known.unionByName(new))


def with_personal_data(docs: DataFrame, text: str = "text", to: str = "personal") -> DataFrame:
    """``docs`` without ``text``, with its personal data as an array of (kind, start, end).

    Spans are in code points, end exclusive, by start, then kind; a column named ``to`` is replaced.  NULL
    and empty texts have none.  Rows may repeat; each is reported.
    """
    rows = mentions(docs, text, "_found").withColumn("_key", F.md5(F.col(text)))
    rows = materialize(rows.drop(text, to).withColumn("_row", F.monotonically_increasing_id()))
    each = rows.select("_row", F.explode("_found").alias("m")).select("_row", "m.*")
    numbers = _edges(each)
    digits = numbers.where("seed IS NULL").select("pattern", "value")
    known, reliable = discover(numbers, digits)
    asked: set[str] = set()
    words = None
    # The driver holds the reliable patterns.  Words found by them can make more patterns reliable.
    while fresh := {r.pattern for r in reliable.select("pattern").distinct().collect()} - asked:
        asked |= fresh
        words = materialize(words_in(docs, asked, text).distinct())
        if words.isEmpty():
            break
        named = _edges(words.withColumn("kind", F.lit(None).cast("string")))
        scanned = docs.sparkSession.createDataFrame([(p,) for p in asked], "pattern string")
        places = named.select("pattern", "value").join(scanned, "pattern", "left_semi")
        known, reliable = discover(numbers.unionByName(named), digits.unionByName(places), known)
    new = known.select("value", "kind")
    like = each.where("kind IS NULL").drop("kind").join(new, "value").select("_row", "kind", "start", "end")
    if words is not None and not words.isEmpty():
        named = words.join(new, "value").select("_key", "kind", "start", "end")
        like = like.unionByName(rows.select("_row", "_key").join(named, "_key").drop("_key"))
    like = like.groupBy(F.col("_row").alias("_r")).agg(
        F.collect_list(F.struct(F.concat("kind", F.lit("_like")).alias("kind"), "start", "end")).alias("_like")
    )
    # A group of digits stands for its parts.
    whole = F.filter("_like", lambda s: ~F.exists("_like", lambda t: (t["start"] <= s["start"]) & (t["end"] >= s["end"]) & (t["end"] - t["start"] > s["end"] - s["start"])))
    order = F.array(*[F.lit(k) for k in (*KINDS, *(f"{k}_like" for k in KINDS))])
    base = F.transform(
        F.filter("_found", lambda m: m["kind"].isNotNull()),
        lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")),
    )
    spans = F.transform(
        F.concat(base, F.coalesce(whole, F.array())),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("k"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    spans = F.transform(F.array_sort(spans), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(like, rows["_row"] == like["_r"], "left").withColumn(to, spans).drop("_row", "_r", "_key", "_found", "_like")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each fixed pattern, a digest of their places, and all spans as text."""
    found, spans = with_personal_data(docs.select("doc_id", "text")), F.col("personal")
    base = span_text(spans, lambda s: ~s["kind"].endswith("_like"))
    return found.select(
        "doc_id",
        *[count_kind(spans, k).alias(f"n_{k}") for k in KINDS],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personal_data_report(read_documents(spark, tables_dir))
