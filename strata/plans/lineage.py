"""Where view columns come from: references between columns, personal data they show, and broken ones.

A column refers to another by naming its address, ``<table or view>.<column>``, as its
``fullyQualifiedName``.  The references form one graph over table and view columns; the
reports walk it from the few columns they ask about, so long series of views and views
that name each other need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import reach
from strata.session import stored
from strata.sources.crawls import CRAWL_CTES_SQL, column_elements, latest_documents, vget
from strata.sources.tables import read_table

PERSONAL = "PII."


def _node(owner: str, name: str) -> Column:
    return F.struct(F.col(owner).alias("owner"), F.col(name).alias("name"))


def catalog_columns(crawls: DataFrame, view_columns: DataFrame) -> DataFrame:
    """Every named column of the current tables and of the views.

    ``owner, name, address, reference`` (the ``fullyQualifiedName`` as received), ``is_view`` and
    ``personal``, whether a tag of a table column marks it as personal data.
    """
    elements = column_elements(latest_documents(crawls), "fqn")
    tags = F.transform(vget("e", "$.tags", "array<variant>"), lambda t: vget(t, "$.tagFQN", "string"))
    tables = elements.select(
        F.col("fqn").alias("owner"),
        F.trim(vget("e", "$.name", "string")).alias("name"),
        vget("e", "$.fullyQualifiedName", "string").alias("reference"),
        F.lit(False).alias("is_view"),
        F.coalesce(F.exists(tags, lambda t: F.coalesce(t.startswith(PERSONAL), F.lit(False))), F.lit(False)).alias("personal"),
    )
    views = view_columns.select(
        F.col("view_fqn").alias("owner"),
        F.trim("name").alias("name"),
        F.col("fullyQualifiedName").alias("reference"),
        F.lit(True).alias("is_view"),
        F.lit(False).alias("personal"),
    )
    columns = tables.unionByName(views).where(F.col("name").isNotNull())
    return stored(columns.withColumn("address", F.concat("owner", F.lit("."), "name")).distinct())


def column_references(columns: DataFrame) -> DataFrame:
    """Distinct references from a column to a column of another table or view."""
    to = columns.select(F.col("owner").alias("to_table"), F.col("name").alias("to_column"), F.col("address").alias("reference")).distinct()
    found = columns.join(to, "reference").where(F.col("owner") != F.col("to_table"))
    return found.select(F.col("owner").alias("from_table"), F.col("name").alias("from_column"), "to_table", "to_column").distinct()


def _views_above(columns: DataFrame, starts: DataFrame) -> DataFrame:
    """View columns that lead to a start by references: ``start, view_fqn, view_column, distance``."""
    refs = column_references(columns)
    found = reach(starts, refs.select(_node("to_table", "to_column").alias("src"), _node("from_table", "from_column").alias("dst")))
    views = columns.where("is_view").select(_node("owner", "name").alias("node")).distinct()
    return found.join(views, "node").select(
        "start", F.col("node.owner").alias("view_fqn"), F.col("node.name").alias("view_column"), "distance"
    )


def personal_data_in_views(columns: DataFrame) -> DataFrame:
    """Each view column with each personal table column beneath it, and the fewest references between them."""
    personal = columns.where("personal").select(_node("owner", "name").alias("node")).distinct()
    found = _views_above(columns, personal).where("distance > 0")
    return found.select(
        "view_fqn", "view_column", F.col("start.owner").alias("source_table"), F.col("start.name").alias("source_column"), "distance"
    )


def broken_columns(columns: DataFrame) -> DataFrame:
    """Each view column with each name beneath it that no column has any more.

    ``distance`` is 0 where the view column itself names what is missing.
    """
    addresses = columns.select(F.col("address").alias("reference")).distinct()
    missing = columns.where("is_view AND reference IS NOT NULL").join(addresses, "reference", "left_anti")
    missing = stored(missing.select(_node("owner", "name").alias("start"), F.col("reference").alias("missing")).distinct())
    found = _views_above(columns, missing.select(F.col("start").alias("node")).distinct())
    return found.join(missing, "start").groupBy("view_fqn", "view_column", "missing").agg(F.min("distance").alias("distance"))


def _columns(spark: SparkSession, d: str) -> DataFrame:
    return catalog_columns(read_table(spark, d, "table_crawls"), read_table(spark, d, "view_columns"))


def run_column_lineage(spark: SparkSession, d: str) -> DataFrame:
    return column_references(_columns(spark, d))


def run_view_pii_exposure(spark: SparkSession, d: str) -> DataFrame:
    return personal_data_in_views(_columns(spark, d))


def run_broken_view_columns(spark: SparkSession, d: str) -> DataFrame:
    return broken_columns(_columns(spark, d))


# Check SQL (DuckDB dialect).  Walks longer than any series of views end, so that circles do.
_GRAPH = f"""{CRAWL_CTES_SQL},
cols AS (
  SELECT DISTINCT owner, name, owner || '.' || name AS address, reference, is_view, personal FROM (
    SELECT fqn AS owner, trim(json_extract_string(e, '$.name'), ' ') AS name,
           json_extract_string(e, '$.fullyQualifiedName') AS reference, false AS is_view,
           len(list_filter(json_extract_string(e, '$.tags[*].tagFQN'), lambda t: starts_with(t, 'PII.'))) > 0 AS personal
    FROM lel
    UNION ALL
    SELECT view_fqn, trim(name, ' '), fullyQualifiedName, true, false FROM view_columns)
  WHERE name IS NOT NULL),
refs AS (SELECT DISTINCT a.owner AS from_table, a.name AS from_column, b.owner AS to_table, b.name AS to_column
         FROM cols a JOIN cols b ON a.reference = b.address AND a.owner <> b.owner)"""

_WALKS = """
walks(start_owner, start_name, owner, name, distance) AS (
  SELECT DISTINCT owner, name, owner, name, 0 FROM cols WHERE {starts}
  UNION
  SELECT start_owner, start_name, from_table, from_column, distance + 1
  FROM walks JOIN refs ON to_table = owner AND to_column = name WHERE distance < 200),
above AS (SELECT start_owner, start_name, owner, name, min(distance) AS distance FROM walks
          WHERE (owner, name) IN (SELECT (owner, name) FROM cols WHERE is_view) GROUP BY ALL)"""

COLUMN_LINEAGE_SQL = f"WITH {_GRAPH} SELECT * FROM refs"

VIEW_PII_EXPOSURE_SQL = f"""WITH RECURSIVE {_GRAPH}, {_WALKS.format(starts='personal')}
SELECT owner AS view_fqn, name AS view_column, start_owner AS source_table, start_name AS source_column, distance
FROM above WHERE distance > 0"""

_MISSING = "is_view AND reference IS NOT NULL AND reference NOT IN (SELECT address FROM cols)"

BROKEN_VIEW_COLUMNS_SQL = f"""WITH RECURSIVE {_GRAPH}, {_WALKS.format(starts=_MISSING)}
SELECT a.owner AS view_fqn, a.name AS view_column, m.reference AS missing, min(distance) AS distance
FROM above a JOIN (SELECT * FROM cols WHERE {_MISSING}) m ON m.owner = start_owner AND m.name = start_name GROUP BY ALL"""
