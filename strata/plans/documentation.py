"""Finding and filling in documentation: ranked search over tables, and suggested descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import name_key, strip_ws
from strata.plans.crawls import text_at
from strata.session import materialize, stored
from strata.sinks.tables import save_table
from strata.sources.crawls import CRAWL_CTES_SQL, column_elements, latest_documents, vget
from strata.sources.tables import read_table

QUESTIONS = ("daily customer payment status", "Which device session events arrive late?", "employee payroll ledger")

#: BM25: how soon repeated words stop adding to a score, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Lower-cased runs of letters and decimal digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def word_index(latest: DataFrame) -> DataFrame:
    """How often each table's name, description and first-level columns hold each word: ``word, fqn, n, length``.

    ``length`` is the number of words of the table; a table without words has one row with a NULL word.
    """
    texts = F.concat(
        F.array(F.col("name"), vget("doc", "$.description", "string")),
        F.flatten(F.transform("columns", lambda e: F.array(vget(e, "$.name", "string"), vget(e, "$.description", "string")))),
    )
    found = F.flatten(F.transform(texts, lambda t: words(F.coalesce(t, F.lit("")))))
    tables = latest.select("fqn", found.alias("words")).withColumn("length", F.size("words").cast("long"))
    counts = tables.select("fqn", "length", F.explode_outer("words").alias("word"))
    return counts.groupBy("word", "fqn").agg(F.count("word").alias("n"), F.max("length").alias("length"))


def search(index: DataFrame, questions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` tables for each ``question`` by BM25 relevance: ``question, rank, fqn, score``.

    Rare words count more than common ones; tables without any of a question's words aren't listed.
    Equal scores are in the order of ``fqn``.
    """
    sizes = index.groupBy("fqn").agg(F.max("length").alias("length")).agg(F.count("*").alias("tables"), F.avg("length").alias("mean")).first()
    asked = questions.select("question", F.explode(F.array_distinct(words(F.col("question")))).alias("word"))
    hits = materialize(index.join(asked, "word"))
    rarity = hits.groupBy("question", "word").agg(F.count("*").alias("holding"))
    inverse = F.log(1 + (sizes.tables - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(sizes.mean))
    part = inverse * (SATURATION + 1) * F.col("n") / (F.col("n") + held_back)
    scores = hits.join(rarity, ["question", "word"]).groupBy("question", "fqn").agg(F.round(F.sum(part), 6).alias("score"))
    order = Window.partitionBy("question").orderBy(F.desc("score"), "fqn")
    ranked = scores.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("question", F.col("rank").cast("int").alias("rank"), "fqn", "score")


def run_table_search(spark: SparkSession, d: str, questions: tuple[str, ...] = QUESTIONS) -> DataFrame:
    """Index the current tables' words, store the index sorted by word, and answer questions from it."""
    index = word_index(latest_documents(read_table(spark, d, "table_crawls")))
    index = save_table(spark, index.repartitionByRange("word").sortWithinPartitions("word"), "silver", "table_word_index")
    return search(index, spark.createDataFrame([(q,) for q in questions], "question string"))


def description_suggestions(latest: DataFrame) -> DataFrame:
    """For columns without a description, the one that most tables give to columns of that name.

    Names compare without case and outer white space; among equally common descriptions the first
    in text order is taken.  ``support`` is the number of tables that give it, ``alternatives``
    the number of different descriptions of the name.
    """
    elements = column_elements(latest, "fqn").select(
        "fqn", "position", vget("e", "$.name", "string").alias("name"), strip_ws(text_at(F.col("e"), "$.description")).alias("description")
    )
    elements = stored(elements.withColumn("key", name_key(F.col("name"))).where("key <> ''"))
    real = F.col("description") != ""
    given = elements.where(real).groupBy("key", "description").agg(F.count_distinct("fqn").alias("support"))
    best = F.min(F.struct((-F.col("support")).alias("least"), "description"))
    chosen = given.groupBy("key").agg(best.alias("best"), F.count("*").alias("alternatives"))
    return elements.where(~F.coalesce(real, F.lit(False))).join(chosen, "key").select(
        "fqn",
        "position",
        "name",
        F.col("best.description").alias("suggested_description"),
        (-F.col("best.least")).alias("support"),
        "alternatives",
    )


def run_column_description_suggestions(spark: SparkSession, d: str) -> DataFrame:
    return description_suggestions(latest_documents(read_table(spark, d, "table_crawls")))


# ---------------------------------------------------------------- check SQL (DuckDB dialect)

TABLE_SEARCH_SQL = f"""WITH {CRAWL_CTES_SQL},
texts AS (
  SELECT fqn, doc_name AS t FROM latest UNION ALL SELECT fqn, json_extract_string(body, '$.description') FROM latest
  UNION ALL SELECT fqn, json_extract_string(e, '$.name') FROM lel UNION ALL SELECT fqn, json_extract_string(e, '$.description') FROM lel),
w AS (SELECT fqn, lower(unnest(regexp_extract_all(t, '[\\p{{L}}\\p{{Nd}}]+'))) AS word FROM texts WHERE t IS NOT NULL),
f AS (SELECT fqn, word, count(*) AS f FROM w GROUP BY ALL),
l AS (SELECT latest.fqn, count(word) AS l FROM latest LEFT JOIN w ON w.fqn = latest.fqn GROUP BY latest.fqn),
q AS (SELECT DISTINCT question, lower(unnest(regexp_extract_all(question, '[\\p{{L}}\\p{{Nd}}]+'))) AS word
      FROM (VALUES {", ".join(f"('{q}')" for q in QUESTIONS)}) v(question)),
s AS (SELECT question, f.fqn, round(sum(ln(1 + ((SELECT count(*) FROM l) - n + 0.5) / (n + 0.5)) * 2.2 * f
             / (f + 1.2 * (0.25 + 0.75 * l / (SELECT avg(l) FROM l)))), 6) AS score
      FROM q JOIN f ON f.word = q.word JOIN l ON l.fqn = f.fqn JOIN (SELECT word, count(*) AS n FROM f GROUP BY word) d ON d.word = f.word
      GROUP BY question, f.fqn)
SELECT question, CAST(row_number() OVER (PARTITION BY question ORDER BY score DESC, fqn) AS INTEGER) AS rank, fqn, score
FROM s WHERE score > 0 QUALIFY rank <= 10"""

_TRIM = r"regexp_replace({}, '^[\t\n\v\f\r\x{{85}}\p{{Z}}]+|[\t\n\v\f\r\x{{85}}\p{{Z}}]+$', '', 'g')"

COLUMN_DESCRIPTION_SUGGESTIONS_SQL = f"""WITH {CRAWL_CTES_SQL},
el AS (SELECT fqn, position, json_extract_string(e, '$.name') AS name,
              lower({_TRIM.format("json_extract_string(e, '$.name')")}) AS key,
              CASE WHEN json_type(e, '$.description') = 'VARCHAR'
                   THEN nullif({_TRIM.format("json_extract_string(e, '$.description')")}, '') END AS description
       FROM lel),
g AS (SELECT key, description, count(DISTINCT fqn) AS support FROM el WHERE key <> '' AND description IS NOT NULL GROUP BY ALL),
b AS (SELECT *, count(*) OVER (PARTITION BY key) AS alternatives FROM g
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY support DESC, description) = 1)
SELECT fqn, position, name, b.description AS suggested_description, support, alternatives
FROM el JOIN b ON b.key = el.key WHERE el.description IS NULL"""
