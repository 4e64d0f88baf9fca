"""Prepare a training corpus: filter, deduplicate, mix and tokenize the documents table.

Each stage is a function of (spark, docs, tables_dir).  ``run`` writes its result as
Parquet and gives the next stage what it reads from there.  All stages but the last
return the columns of documents.  Rows with NULLs stay unless a stage says otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, exact_dedup, language_id, mixing, near_duplicates
from strata.llm.text import read_documents
from strata.session import checkpoint_path, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _row_key():
    return F.xxhash64("doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in languages that no label names, and those without a letter.  A missing ``lang`` is filled in.

    Without any label no language is known, and all documents with a letter stay.
    """
    prototypes = language_id.learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    known = language_id.keep_recognized(docs, prototypes)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ in white space at most."""
    return exact_dedup.mark_copies(docs).where("kept").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = near_duplicates.near_duplicates(docs.select("doc_id", "text", _row_key().alias("key")))
    # Stored, the few keys have a known size, and are sent to the texts rather than the texts shuffled to them.
    others = stored(found.where(~F.col("component_id").eqNullSafe(F.col("doc_id"))).select("key"))
    return docs.join(others, _row_key() == others["key"], "left_anti").select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken several times becomes several rows."""
    slim = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"), _row_key().alias("key"))
    slim = slim.withColumn("preference", mixing.by_length(F.col("size")))
    taken = mixing.mix_sources(slim, preference="preference", carry=("key",)).where("copies > 0")
    taken = taken.groupBy("key").agg(F.max("copies").alias("copies"))
    mixed = docs.join(taken, _row_key() == taken["key"])
    return mixed.select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the tokenized corpus as read from its files."""
    folder = checkpoint_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
