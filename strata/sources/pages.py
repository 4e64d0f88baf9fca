"""Saved users and teams API pages: validation, entity records and current versions.

A page body is ``{"data": [entity, ...], "paging": {...}}``.  Each element of
``data`` is one version of a user or team.  Parsing happens once, into a
VARIANT, and typed fields are read from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_path
from strata.sources.crawls import allow_repeated_keys, json_object, vget

_EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

REF_KEYS = ("id", "type", "name", "fullyQualifiedName", "displayName", "description", "href")


def refs(e: str, key: str):
    """A list of references (domains, teams, parents) as array<struct> of text fields.

    Each element is read on its own, so one odd element does not void the list.
    """
    return F.transform(
        vget(e, f"$.{key}", "array<variant>"),
        lambda x: F.struct(*[vget(x, f"$.{k}", "string").alias(k) for k in REF_KEYS]),
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc``, ``data`` (array<variant>) and ``outcome`` ('http_error', 'unparseable', 'ok')."""
    allow_repeated_keys(pages)
    return (
        # A generator, so that filters on the document don't copy the parsing below themselves.
        pages.withColumn("doc", F.explode(F.array(F.when(F.col("status") == 200, json_object(F.col("body"))))))
        .withColumn("data", vget("doc", "$.data", "array<variant>"))
        .withColumn(
            "outcome",
            F.when(F.col("status").isNull() | (F.col("status") != 200), "http_error")
            .when(F.col("data").isNull(), "unparseable")
            .otherwise("ok"),
        )
    )


def with_exact_entities(pages: DataFrame) -> DataFrame:
    """Replace ``body`` and ``data`` with ``data``: a map of each entity's attributes, with values exactly as typed.

    Functions that parse JSON columns rewrite numbers; Spark's reader of JSON files keeps their
    text.  The pages are therefore written as lines of JSON and read back.  An element that isn't
    an object gives an empty map; the reader takes no list with such an element, so the other
    elements of that list come from the parsed page, with numbers in their shortest form.
    """
    path = checkpoint_path(pages.sparkSession, f"page-lines-{uuid.uuid4().hex}")
    none = F.create_map().cast("map<string,string>")
    mixed = F.exists("data", lambda e: ~F.schema_of_variant(e).startswith("OBJECT"))
    parsed = F.transform("data", lambda e: F.coalesce(vget(e, "$", "map<string,string>"), none))
    pages = pages.withColumn("parsed", F.when(mixed, parsed)).drop("data")
    others = [f for f in pages.schema.fields if f.name != "body"]
    start = F.to_json(F.struct(*[f.name for f in others]), {"timestampFormat": _EXACT_TIME})
    # Line breaks in JSON only stand between values.
    line = F.concat(F.rtrim(start, F.lit("}")), F.lit(', "body": '), F.translate("body", "\r\n", "  "), F.lit("}"))
    pages.select(line).write.text(path)
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in others]
    schema = ", ".join([*kinds, "body struct<data: array<map<string,string>>>"])
    read = pages.sparkSession.read.schema(schema).json(path, timestampFormat=_EXACT_TIME)
    return read.withColumn("data", F.coalesce("body.data", "parsed")).drop("body", "parsed")


def entity_records(pages: DataFrame) -> DataFrame:
    """One row per element of ``data`` of every good page, with typed attributes.

    Copies of a page give copies of its records; current-version selection and
    distinct counts make them harmless.
    """
    good = classify_pages(pages.where(F.col("status") == 200)).where(F.col("outcome") == "ok")
    recs = good.select(
        "page_id", "kind", "fetched_at", F.posexplode("data").alias("pos0", "e")
    )
    def s(k):
        return vget("e", f"$.{k}", "string")

    def b(k):
        return vget("e", f"$.{k}", "boolean")

    return recs.select(
        "page_id",
        "kind",
        "fetched_at",
        (F.col("pos0") + 1).cast("int").alias("position"),
        s("id").alias("id"),
        s("name").alias("name"),
        s("fullyQualifiedName").alias("fullyQualifiedName"),
        s("displayName").alias("displayName"),
        s("email").alias("email"),
        s("teamType").alias("teamType"),
        s("description").alias("description"),
        b("isBot").alias("is_bot"),
        b("isAdmin").alias("is_admin"),
        b("isJoinable").alias("is_joinable"),
        b("deleted").alias("deleted"),
        vget("e", "$.version", "double").alias("version"),
        vget("e", "$.updatedAt", "bigint").alias("updated_ms"),
        refs("e", "domains").alias("domains"),
        refs("e", "teams").alias("teams"),
        refs("e", "parents").alias("parents"),
        vget("e", "$", "map<string,string>").alias("attrs"),
    )


RECORD_FIELDS = (
    "name",
    "fullyQualifiedName",
    "displayName",
    "email",
    "teamType",
    "description",
    "is_bot",
    "is_admin",
    "is_joinable",
    "deleted",
    "version",
    "updated_ms",
    "domains",
    "teams",
    "parents",
    "attrs",
    "fetched_at",
    "page_id",
)


def current_versions(records: DataFrame) -> DataFrame:
    """The current version of every (kind, id): greatest updatedAt, version, fetched_at, page_id.

    NULLs rank lowest.  ``max_by`` keeps one candidate per id in each task
    before the shuffle.  ``last_seen_at`` is the latest fetch of any record of
    the id.  Records without id are ignored; deleted versions are kept.
    """
    best = F.max_by(
        F.struct(*RECORD_FIELDS),
        F.struct("updated_ms", "version", "fetched_at", "page_id"),
    )
    return (
        records.where(F.col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(best.alias("r"), F.max("fetched_at").alias("last_seen_at"))
        .select("kind", "id", "r.*", "last_seen_at")
        .withColumn("updated_at", F.timestamp_millis("updated_ms"))
    )


def list_size(col: str):
    """Length of a list; 0 when it is absent or NULL."""
    return F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.size(col)).cast("int")


def live(current: DataFrame) -> DataFrame:
    """Current entities: those whose current version is not marked deleted."""
    return current.where(~F.coalesce(F.col("deleted"), F.lit(False)))


# Check SQL (DuckDB dialect) over an ``entity_pages`` view, used by tests.
# ``rec`` holds entity records, ``cur`` the current version per (kind, id) and
# ``live`` the current versions not marked deleted.
PAGE_CTES_SQL = r"""
p AS (SELECT DISTINCT ON (page_id) * FROM entity_pages),
good AS (
  SELECT * FROM p
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
rec0 AS (SELECT page_id, kind, fetched_at, unnest(json_extract(body, '$.data[*]')) AS e FROM good),
rec AS (
  SELECT page_id, kind, fetched_at, e,
    json_extract_string(e, '$.id') AS id,
    json_extract_string(e, '$.name') AS name,
    json_extract_string(e, '$.displayName') AS displayName,
    json_extract_string(e, '$.email') AS email,
    json_extract_string(e, '$.teamType') AS teamType,
    json_extract_string(e, '$.fullyQualifiedName') AS fullyQualifiedName,
    json_extract_string(e, '$.description') AS description,
    TRY_CAST(json_extract_string(e, '$.deleted') AS BOOLEAN) AS deleted,
    TRY_CAST(json_extract_string(e, '$.version') AS DOUBLE) AS version,
    TRY_CAST(json_extract_string(e, '$.updatedAt') AS BIGINT) AS updated_ms
  FROM rec0),
cur AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY kind, id) AS last_seen_at
  FROM rec WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY updated_ms DESC NULLS LAST,
          version DESC NULLS LAST, fetched_at DESC, page_id DESC) = 1),
live AS (SELECT * FROM cur WHERE NOT coalesce(deleted, false))
"""
