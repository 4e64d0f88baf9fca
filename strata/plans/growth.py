"""How the catalog and its memberships changed over time, from the versions that crawls saw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.crawls import described_count
from strata.session import stored
from strata.sources.crawls import CRAWL_CTES_SQL, usable
from strata.sources.pages import PAGE_CTES_SQL, entity_records
from strata.sources.tables import read_table

SIZES = ("tables", "columns", "documented")


def _month(ts: str) -> Column:
    """First day of the month in UTC, whatever the session's time zone."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.trunc(F.timestamp_add("SECOND", F.floor(F.unix_micros(ts) / 1_000_000), start).cast("date"), "month")


def growth_by_month(crawls: DataFrame) -> DataFrame:
    """Tables, columns and documented columns of each service at the end of every month.

    A table counts as its last usable response before the month's end shows it.  Each month's last
    response changes the running totals by its difference to the one before, so a table
    adds a row only for months in which it was crawled, however long the history is.
    """
    seen = usable(crawls).select(
        "fqn", _month("fetched_at").alias("month"), "fetched_at", "crawl_id", "service",
        F.lit(1).alias("tables"), F.size("columns").alias("columns"), described_count().alias("documented"),
    )
    state = F.struct("service", *SIZES)
    last = seen.groupBy("fqn", "month").agg(F.max_by(state, F.struct("fetched_at", "crawl_id")).alias("now"))
    last = last.withColumn("before", F.lag("now").over(Window.partitionBy("fqn").orderBy("month")))
    signed = lambda s, sign: F.struct(F.col(f"{s}.service").alias("service"), *[(sign * F.col(f"{s}.{c}")).alias(c) for c in SIZES])
    changes = last.select("month", F.explode(F.array(signed("now", 1), signed("before", -1))).alias("c")).select("month", "c.*")
    totals = [F.sum(c).alias(c) for c in SIZES]
    changes = stored(changes.where("service IS NOT NULL").groupBy("month", "service").agg(*totals))
    end = changes.select(F.max("month")).scalar()
    months = changes.groupBy("service").agg(F.min("month").alias("start"))
    months = months.select("service", F.explode(F.sequence("start", end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    running = Window.partitionBy("service").orderBy("month")
    known = months.join(changes, ["month", "service"], "left")
    known = known.select("month", "service", *[F.coalesce(F.sum(c).over(running), F.lit(0)).cast("bigint").alias(c) for c in SIZES])
    return known.where("tables > 0")


def run_catalog_growth(spark: SparkSession, d: str) -> DataFrame:
    return growth_by_month(read_table(spark, d, "table_crawls"))


def membership_changes(records: DataFrame) -> DataFrame:
    """When users and teams joined or left business domains, one row per entity, domain and change.

    Consecutive versions are compared by the set of domain ids; a deleted entity is in no domain.
    Records seen again, or late, are versions already known and change nothing.
    """
    known = records.where(F.col("id").isNotNull() & F.col("updated_ms").isNotNull())
    ids = F.array_distinct(F.filter(F.transform("domains", lambda d: d["id"]), lambda i: i.isNotNull()))
    none = F.array().cast("array<string>")
    held = F.when(F.coalesce("deleted", F.lit(False)), none).otherwise(F.coalesce(ids, none))
    known = known.select("kind", "id", "updated_ms", "version", "fetched_at", "page_id", held.alias("domains"))
    versions = known.groupBy("kind", "id", "updated_ms", "version").agg(
        F.max_by("domains", F.struct("fetched_at", "page_id")).alias("domains")
    )
    before = F.lag("domains").over(Window.partitionBy("kind", "id").orderBy("updated_ms", "version"))
    versions = versions.withColumn("before", F.coalesce(before, none))
    as_change = lambda ids, change: F.transform(ids, lambda i: F.struct(i.alias("domain_id"), F.lit(change).alias("change")))
    changes = F.concat(
        as_change(F.array_except("domains", "before"), "joined"), as_change(F.array_except("before", "domains"), "left")
    )
    return versions.select("kind", F.col("id").alias("entity_id"), "updated_ms", "version", F.inline(changes)).select(
        "kind", "entity_id", "domain_id", "change", F.timestamp_millis("updated_ms").alias("changed_at"), "version"
    )


def run_domain_membership_changes(spark: SparkSession, d: str) -> DataFrame:
    return membership_changes(entity_records(read_table(spark, d, "entity_pages")))


# ---------------------------------------------------------------- check SQL (DuckDB dialect)

CATALOG_GROWTH_SQL = f"""WITH {CRAWL_CTES_SQL},
m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(fetched_at)) FROM u), (SELECT max(fetched_at) FROM u), INTERVAL 1 MONTH)) AS month),
s AS (SELECT m.month, u.service, u.body FROM m JOIN u ON u.fetched_at < m.month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m.month, fqn ORDER BY fetched_at DESC, crawl_id DESC) = 1)
SELECT CAST(month AS DATE) AS month, service, count(*) AS tables, CAST(sum(json_array_length(body, '$.columns')) AS BIGINT) AS columns,
       CAST(sum(len(list_filter(json_extract_string(body, '$.columns[*].description'),
                lambda t: length(regexp_replace(t, '^[\\t\\n\\v\\f\\r\\x{{85}}\\p{{Z}}]+', '')) > 0))) AS BIGINT) AS documented
FROM s GROUP BY 1, 2"""

DOMAIN_MEMBERSHIP_CHANGES_SQL = f"""WITH {PAGE_CTES_SQL},
v AS (SELECT kind, id, updated_ms, version,
             CASE WHEN coalesce(deleted, false) THEN [] ELSE coalesce(list_distinct(json_extract_string(e, '$.domains[*].id')), []) END AS now
      FROM rec WHERE id IS NOT NULL AND updated_ms IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY kind, id, updated_ms, version ORDER BY fetched_at DESC, page_id DESC) = 1),
w AS (SELECT *, coalesce(lag(now) OVER (PARTITION BY kind, id ORDER BY updated_ms, version NULLS FIRST), []) AS before FROM v),
c AS (SELECT *, unnest(list_filter(now, lambda x: NOT list_contains(before, x))) AS domain_id, 'joined' AS change FROM w
      UNION ALL SELECT *, unnest(list_filter(before, lambda x: NOT list_contains(now, x))), 'left' FROM w)
SELECT kind, id AS entity_id, domain_id, change, make_timestamp(updated_ms * 1000) AS changed_at, version FROM c"""
