"""Saved table-document responses: classification, parsing and latest documents.

A response body is parsed once into a VARIANT.  From it come the outcome class
of the response and, for usable ones, the ``columns`` list as an array of
variants, so every later step reads typed fields without parsing text again.

Outcome classes, checked in this order:

``timeout``      status is NULL
``http_error``   status is not 200
``unparseable``  body NULL, not valid JSON, or not a JSON object
``no_columns``   a JSON object whose ``columns`` is absent, NULL or not a list
``ok``           usable
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.names import bronze_table, fqn_from_path

OUTCOMES = ("timeout", "http_error", "unparseable", "no_columns", "ok")


def vget(v: Column | str, path: str, type_: str) -> Column:
    """``try_variant_get``: the value at ``path`` cast to ``type_``, NULL if absent or not castable."""
    col = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(col, path, type_)


def json_object(body: Column) -> Column:
    """The body as a VARIANT when it is one valid JSON object, else NULL."""
    return F.when(body.rlike(r"^\s*\{"), F.try_parse_json(body))


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """Have the session read JSON objects that repeat a key, the last value counting, instead of rejecting them."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    return df


def classify(crawls: DataFrame) -> DataFrame:
    """Add ``fqn``, ``doc`` (VARIANT), ``columns`` (array<variant>) and ``outcome``."""
    allow_repeated_keys(crawls)
    doc = json_object(F.col("body"))
    outcome = (
        F.when(F.col("status").isNull(), "timeout")
        .when(F.col("status") != 200, "http_error")
        .when(F.col("doc").isNull(), "unparseable")
        .when(F.col("columns").isNull(), "no_columns")
        .otherwise("ok")
    )
    return (
        crawls.withColumn("fqn", fqn_from_path("path"))
        # A generator, so that filters on the document don't copy the parsing below themselves.
        .withColumn("doc", F.explode(F.array(F.when(F.col("status") == 200, doc))))
        .withColumn("columns", vget("doc", "$.columns", "array<variant>"))
        .withColumn("outcome", outcome)
    )


def usable(crawls: DataFrame) -> DataFrame:
    """Usable responses only (copies of a crawl_id are kept; callers count distinct).

    The explicit status test reaches the Parquet scan as a pushed filter, so
    failed responses are skipped before any body is parsed.
    """
    return classify(crawls.where(F.col("status") == 200)).where(F.col("outcome") == "ok")


def latest_documents(crawls: DataFrame) -> DataFrame:
    """The newest usable document of every fqn: greatest fetched_at, then crawl_id.

    One aggregation with ``max_by``: each task keeps one candidate per fqn
    before the shuffle, so a path fetched millions of times costs one row per
    task, not one task holding all its responses.  Copies of a response are
    identical and so harmless here.
    """
    u = usable(crawls)
    # Only the document travels through the shuffle; its column list is read
    # again from it afterwards.
    best = F.max_by(F.struct("service", "crawl_id", "fetched_at", "doc"), F.struct("fetched_at", "crawl_id"))
    return (
        u.groupBy("fqn")
        .agg(best.alias("d"))
        .select("fqn", "d.*")
        .withColumn("columns", vget("doc", "$.columns", "array<variant>"))
        .withColumn("name", vget("doc", "$.name", "string"))
        .withColumn("width", F.size("columns"))
    )


DESCRIPTOR_TEXT_KEYS = (
    "name",
    "dataType",
    "dataTypeDisplay",
    "description",
    "constraint",
    "fullyQualifiedName",
)

DESCRIPTOR_COLUMNS = (
    "fqn",
    "service",
    "bronze_table",
    "position",
    "name",
    "dataType",
    "dataTypeDisplay",
    "dataLength",
    "description",
    "ordinalPosition",
    "constraint",
    "fullyQualifiedName",
    "tags",
    "children",
)


def column_elements(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per first-level element of ``columns``: ``position`` (1-based) and ``e``."""
    return docs.select(*keep, F.posexplode("columns").alias("pos0", "e")).withColumn(
        "position", (F.col("pos0") + 1).cast("int")
    ).drop("pos0")


def descriptor_rows(latest: DataFrame) -> DataFrame:
    """Bronze column-descriptor rows: one per element of each latest document.

    Only the first level is flattened; ``tags`` and ``children`` stay JSON text.
    """
    elems = column_elements(latest, "fqn", "service", "name")
    elems = elems.withColumn("bronze_table", bronze_table(F.col("name"), F.col("service")))
    fields = [vget("e", f"$.{k}", "string").alias(k) for k in DESCRIPTOR_TEXT_KEYS]
    return elems.select(
        "fqn",
        "service",
        "bronze_table",
        "position",
        *fields,
        vget("e", "$.dataLength", "bigint").alias("dataLength"),
        vget("e", "$.ordinalPosition", "bigint").alias("ordinalPosition"),
        vget("e", "$.tags", "string").alias("tags"),
        vget("e", "$.children", "string").alias("children"),
    ).select(*DESCRIPTOR_COLUMNS)


# Check SQL (DuckDB dialect) over a ``table_crawls`` view, used by tests to
# check the Spark plans.  ``cls`` classifies each distinct response, ``u`` keeps
# usable ones, ``latest`` the newest usable per fqn and ``lel`` its elements.
CRAWL_CTES_SQL = r"""
c AS (SELECT DISTINCT ON (crawl_id) * FROM table_crawls),
cls AS (
  SELECT *,
    regexp_replace(regexp_replace(path, '^/tables/name/', ''), '/$', '') AS fqn,
    CASE WHEN status IS NULL THEN 'timeout'
         WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
         WHEN coalesce(json_type(body, '$.columns'), '') <> 'ARRAY' THEN 'no_columns'
         ELSE 'ok' END AS outcome
  FROM c),
u AS (SELECT * FROM cls WHERE outcome = 'ok'),
latest AS (
  SELECT *, json_extract_string(body, '$.name') AS doc_name,
         CAST(json_array_length(body, '$.columns') AS INTEGER) AS width
  FROM u QUALIFY row_number() OVER (PARTITION BY fqn ORDER BY fetched_at DESC, crawl_id DESC) = 1),
lel AS (
  SELECT fqn, service, doc_name, crawl_id,
         CAST(generate_subscripts(json_extract(body, '$.columns[*]'), 1) AS INTEGER) AS position,
         unnest(json_extract(body, '$.columns[*]')) AS e
  FROM latest)
"""
