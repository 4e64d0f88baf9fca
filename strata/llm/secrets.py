"""Secrets in text: fixed patterns, and windows of high entropy in long strings.

Long strings of key-like characters are searched with a sliding window.  Counts of the
characters in the window are updated as it moves, and with them its Shannon entropy.
How much entropy is suspicious depends on the characters: a hexadecimal string can't
reach what a mix of letters, digits and signs does.  So a key behind a name, as in ``id=KEY``, is
also judged by its own characters.  Stretches on the allow-list are let go, but not what is next to them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import read_documents

#: In the order in which kinds with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_PIECE = re.compile(r"[A-Za-z0-9+]{20,}")

WINDOW = 20
#: Character classes from narrow to wide, each with the entropy in bits that a window must reach.
CLASSES = (
    (re.compile(r"[0-9]+"), 9.9),  # numbers are not keys
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.2),
    (re.compile(r"[a-z_-]+|[A-Z_-]+|[A-Z]?[a-z]+(?:[A-Z_-][a-z]+)*"), 9.9),  # words and names made of words
    (re.compile(r"[A-Z0-9]+|[a-z0-9]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8),
)
#: Stretches that look random and are harmless: UUIDs, alphabets and counted digits, samples in manuals.
ALLOWED = (
    r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])",
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    r"(?i)(?<![a-z0-9+])[a-z0-9+]*(abcdefghij|0123456789|example|placeholder|changeme)[a-z0-9+]*",
)


def entropy_spans(text: str, threshold: float, width: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` covered by windows with at least ``threshold`` bits of entropy a character.

    Entropy is ``log2(width) - sum(c * log2(c)) / width`` over the counts ``c``, so a step of the window
    changes two terms of the sum.
    """
    term = [0.0, *(c * math.log2(c) for c in range(1, width + 1))]
    counts: dict[str, int] = {}
    total, begin, end = 0.0, -1, -1
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += term[c + 1] - term[c]
        if i >= width:
            old = text[i - width]
            c = counts[old]
            counts[old] = c - 1
            total += term[c - 1] - term[c]
        if i >= width - 1 and math.log2(width) - total / width >= threshold:
            if i - width + 1 > end:
                if begin >= 0:
                    yield begin, end
                begin = i - width + 1
            end = i + 1
    if begin >= 0:
        yield begin, end


def _threshold(text: str) -> float:
    return next(t for c, t in CLASSES if c.fullmatch(text))


def random_stretches(text: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """Stretches of high entropy in a run of key-like characters, outside of what is allowed."""
    found, at = [], 0
    for begin, end in [*(m.span() for m in allowed.finditer(text)), (len(text), len(text))]:
        if begin - at >= WINDOW:
            part = text[at:begin]
            whole = _threshold(part)
            scans = [(0, part, whole)] if whole < 9 else []
            scans += [(m.start(), m[0], t) for m in _PIECE.finditer(part) if (t := _threshold(m[0])) < whole]
            found += [(at + i + a, at + i + b) for i, run, t in scans for a, b in entropy_spans(run, t)]
        at = end
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a <= merged[-1][1]:
            a, b = merged[-1][0], max(b, merged.pop()[1])
        merged.append((a, b))
    return merged


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """Kind, start and end in code points of every secret in ``text``, by start, then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = list(found)
    for m in _LONG.finditer(text):
        for a, b in random_stretches(m[0], allowed):
            a, b = a + m.start(), b + m.start()
            if not any(a < y and x < b for _, x, y in known):
                found.append(("entropy", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secrets(docs: DataFrame, text: str = "text", to: str = "secrets", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with the secrets of ``text`` as an array of (kind, start, end), replacing a column of that name.

    Spans are in code points, end exclusive, sorted by start, then kind.  NULL and empty texts have
    none.  ``allow`` holds patterns of stretches that the entropy search lets go; matches of the fixed
    patterns always stay.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        allowed = re.compile("|".join(f"(?:{p})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in allow))
        out = [find_secrets(t or "", allowed) for t in texts.to_pylist()]
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in out], kind)

    return docs.withColumn(to, spans(F.col(text)))


def span_text(spans, keep=None):
    """``kind:start:end`` of the spans in an array column, joined by commas; ``keep`` chooses among them."""
    spans = F.filter(spans, keep) if keep else spans
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: secrets of each fixed pattern, a digest of their places, and all spans as text."""
    found, spans = with_secrets(docs.select("doc_id", "text")), F.col("secrets")
    base = span_text(spans, lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *[count_kind(spans, k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
        count_kind(spans, "entropy").alias("n_entropy"),
    )


def run_secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secret_report(read_documents(spark, tables_dir))
