"""Crawl landing and crawl analytics over saved table-document responses.

Everything starts from ``table_crawls``: one row per saved response, possibly
stored twice.  ``strata.sources.crawls`` classifies each response once and
picks the latest usable document per table (fqn); the reports here are
aggregations, joins and windows over those two layers.

Copies of a response carry the same ``crawl_id``; counts that must see each
response once use distinct crawl ids, and latest-document selection is
unaffected by copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.names import bronze_table, export_name, request_path, split_fqn
from strata.functions.text import name_key, strip_ws
from strata.operators.ordered import min_after, previous_in_order
from strata.session import materialize, source_tag
from strata.sinks.files import write_csv_per_value
from strata.sinks.tables import save_table
from strata.sources.crawls import (
    CRAWL_CTES_SQL as _C,
    DESCRIPTOR_COLUMNS,
    classify,
    column_elements,
    descriptor_rows,
    latest_documents,
    usable,
    vget,
)
from strata.sources.tables import read_table


def _crawls(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "table_crawls")


def _secs(ts: str) -> Column:
    return F.unix_micros(F.col(ts)) / F.lit(1_000_000.0)


# ---------------------------------------------------------------- bronze landing


def quarantined(crawls: DataFrame) -> DataFrame:
    """Responses that cannot feed bronze, one row per crawl_id, with the reason."""
    bad = classify(crawls).where(F.col("outcome") != "ok")
    return bad.select(
        "crawl_id", "path", "service", "status", "fetched_at", F.col("outcome").alias("reason"), "error", "body"
    ).dropDuplicates(["crawl_id"])


def run_bronze_schema_extract(spark: SparkSession, d: str) -> DataFrame:
    """Land descriptor rows of each table's latest usable document as bronze.

    The long descriptor table is written partitioned by service, replacing
    earlier contents; unusable responses go to a quarantine table.  A table
    whose newest response is unusable keeps its last good document, because
    only usable responses compete for latest.
    """
    crawls = _crawls(spark, d)
    save_table(spark, quarantined(crawls), "quarantine", "table_crawls")
    rows = descriptor_rows(latest_documents(crawls))
    stored = save_table(spark, rows, "bronze", "column_descriptors", partition_by=["service"])
    return stored.select(*DESCRIPTOR_COLUMNS)


def run_complete_descriptor_rows(spark: SparkSession, d: str) -> DataFrame:
    rows = descriptor_rows(latest_documents(_crawls(spark, d)))
    complete = F.lit(True)
    for c in DESCRIPTOR_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return rows.where(complete)


DICTIONARY_COLUMNS = (
    "export_name",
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


def data_dictionaries(rows: DataFrame, excluded_token: str = "omd") -> DataFrame:
    """Descriptor rows with their export file; tables holding the token are skipped."""
    named = rows.withColumn("export_name", export_name("bronze_table", excluded_token))
    return named.where(F.col("export_name").isNotNull()).select(*DICTIONARY_COLUMNS)


def run_gold_data_dictionaries(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Export one CSV data dictionary per bronze table name."""
    # The files and the caller read one stored result.
    dicts = materialize(data_dictionaries(descriptor_rows(latest_documents(_crawls(spark, d)))))
    write_csv_per_value(spark, dicts, "export_name", "gold", "data_dictionaries", out_dir)
    return dicts


def run_descriptor_key_union(spark: SparkSession, d: str) -> DataFrame:
    """Every key that column descriptors carry, per service, over all usable versions.

    Each response contributes its per-key element counts once: copies of a
    response share a crawl_id and give the same counts, so ``max`` per
    (crawl_id, key) removes them before the sum.
    """
    u = usable(_crawls(spark, d))
    keys = F.flatten(
        F.transform(
            "columns",
            lambda e: F.coalesce(F.map_keys(vget(e, "$", "map<string,variant>")), F.array().cast("array<string>")),
        )
    )
    per = u.select("crawl_id", "service", keys.alias("keys"))
    counts = per.select(
        "crawl_id",
        "service",
        F.explode(F.transform(F.array_distinct("keys"), lambda k: F.struct(k.alias("key_name"), F.size(F.filter("keys", lambda x: x == k)).alias("n")))).alias("kc"),
    ).select("crawl_id", "service", "kc.key_name", "kc.n")
    once = counts.groupBy("service", "key_name", "crawl_id").agg(F.max("n").alias("n"))
    return once.groupBy("service", "key_name").agg(F.sum("n").cast("bigint").alias("occurrences"))


# ---------------------------------------------------------------- current state


def latest_summary(latest: DataFrame) -> DataFrame:
    return latest.select(
        "fqn",
        "service",
        "crawl_id",
        "fetched_at",
        vget("doc", "$.id", "string").alias("table_id"),
        "name",
        vget("doc", "$.version", "double").alias("version"),
        F.timestamp_millis(vget("doc", "$.updatedAt", "bigint")).alias("updated_at"),
        vget("doc", "$.description", "string").alias("description"),
        F.col("width").cast("int").alias("column_count"),
    )


def run_latest_table_documents(spark: SparkSession, d: str) -> DataFrame:
    """Merge the newest usable document per fqn into the current-documents table."""
    from strata.sinks.current import merge_latest

    docs = latest_summary(latest_documents(_crawls(spark, d)))
    name = "current_table_documents_" + source_tag(d, *docs.columns)
    return merge_latest(spark, docs, "silver", name, ["fqn"], ["fetched_at", "crawl_id"])


def _column_slim(crawls: DataFrame) -> DataFrame:
    """Usable responses reduced to their column names and types, parsed once and stored.

    ``fqn, crawl_id, fetched_at, cols`` with ``cols`` an array of
    ``struct<position, column_name, dataType>``; several reports read it twice.
    """
    cols = F.transform(
        "columns",
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("position"),
            vget(e, "$.name", "string").alias("column_name"),
            vget(e, "$.dataType", "string").alias("dataType"),
        ),
    )
    return materialize(usable(crawls).select("fqn", "crawl_id", "fetched_at", cols.alias("cols")))


def run_column_history(spark: SparkSession, d: str) -> DataFrame:
    """First and last sighting of every column of every table, and whether it is still there.

    One pass: each usable response contributes its distinct column names (or
    one NULL row when it has none, so it still counts as a version of its
    table).  One aggregation per (fqn, name) keeps the newest response holding
    the name; a window over those aggregated rows finds each table's newest
    response, so no second parse of the documents is needed.
    """
    u = usable(_crawls(spark, d))
    names = F.array_distinct(F.filter(F.transform("columns", lambda e: vget(e, "$.name", "string")), lambda x: x.isNotNull()))
    seen = u.select("fqn", "crawl_id", "fetched_at", F.explode_outer(names).alias("column_name"))
    per = seen.groupBy("fqn", "column_name").agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count_distinct("crawl_id").alias("responses"),
        F.max(F.struct("fetched_at", "crawl_id")).alias("_last"),
    )
    newest = F.max("_last").over(Window.partitionBy("fqn"))
    return per.withColumn("present_now", F.col("_last") == newest).where(F.col("column_name").isNotNull()).select(
        "fqn", "column_name", "first_seen_at", "last_seen_at", "responses", "present_now"
    )


def run_schema_change_log(spark: SparkSession, d: str) -> DataFrame:
    """Columns added, dropped or retyped between consecutive usable responses of a table.

    The predecessor of each response comes from ``previous_in_order`` over
    slim per-response rows, balanced even for a table fetched very often.
    Each response's columns (the first element bearing a name represents it)
    come from one aggregation keyed by (crawl_id, name), and the comparison is
    an equi-join keyed by the pair of crawl ids.
    """
    slim = _column_slim(_crawls(spark, d))
    resp = slim.select("fqn", "crawl_id", "fetched_at").dropDuplicates(["crawl_id"])
    pairs = previous_in_order(resp, "fqn", "fetched_at", "crawl_id", "crawl_id", "prev_id").where(
        F.col("prev_id").isNotNull()
    )
    el = slim.select("crawl_id", F.inline("cols"))
    cols = (
        el.where(F.col("column_name").isNotNull())
        .groupBy("crawl_id", "column_name")
        .agg(F.min_by("dataType", "position").alias("dataType"))
    )
    later = pairs.join(cols, "crawl_id").select(
        "fqn", "crawl_id", "fetched_at", "column_name", F.col("dataType").alias("new_type"), F.lit(True).alias("_in_new")
    )
    earlier = pairs.join(cols.withColumnRenamed("crawl_id", "prev_id"), "prev_id").select(
        "fqn", "crawl_id", "fetched_at", "column_name", F.col("dataType").alias("old_type"), F.lit(True).alias("_in_old")
    )
    both = later.join(earlier, ["fqn", "crawl_id", "fetched_at", "column_name"], "full")
    change = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "dropped")
        .when(~F.col("old_type").eqNullSafe(F.col("new_type")), "retyped")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "fqn", "crawl_id", "fetched_at", "column_name", "change", "old_type", "new_type"
    )


# ---------------------------------------------------------------- crawl health


def run_table_crawl_summary(spark: SparkSession, d: str) -> DataFrame:
    c = classify(_crawls(spark, d))
    ok = F.col("outcome") == "ok"
    return c.groupBy("fqn").agg(
        F.max("service").alias("service"),
        F.count_distinct("crawl_id").alias("responses"),
        F.count_distinct(F.when(ok, F.col("crawl_id"))).alias("usable"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct(F.when(ok, vget("doc", "$.version", "double"))).alias("distinct_versions"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_usable_at"),
    )


def run_crawl_error_report(spark: SparkSession, d: str) -> DataFrame:
    c = classify(_crawls(spark, d))
    return c.groupBy("service", F.col("outcome")).agg(
        F.count_distinct("crawl_id").alias("responses"), F.count_distinct("path").alias("paths")
    )


def run_crawl_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Write unusable responses to the quarantine table and return them."""
    return save_table(spark, quarantined(_crawls(spark, d)), "quarantine", "table_crawls")


def request_plan(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct table-document requests and the rejected manifest entries."""
    m = manifest.withColumn("table_name", strip_ws(F.col("table_name")))
    bad = F.col("table_name").isNull() | (F.col("table_name") == "")
    rejected = m.where(bad).withColumn(
        "reason", F.when(F.col("table_name").isNull(), "null table_name").otherwise("empty table_name")
    )
    plan = (
        m.where(~bad)
        .select("service", "prefix", "table_name")
        .distinct()
        .withColumn("path", request_path("prefix", "table_name"))
        .withColumn("bronze_table", bronze_table(F.col("table_name"), F.col("service")))
    )
    return plan, rejected


def run_crawl_request_plan(spark: SparkSession, d: str) -> DataFrame:
    plan, rejected = request_plan(read_table(spark, d, "crawl_manifest"))
    save_table(spark, rejected, "quarantine", "crawl_manifest")
    return plan


def run_manifest_coverage(spark: SparkSession, d: str) -> DataFrame:
    plan, _ = request_plan(read_table(spark, d, "crawl_manifest"))
    requested = plan.select("path").distinct().withColumn("in_manifest", F.lit(True))
    c = classify(_crawls(spark, d))
    ok = F.col("outcome") == "ok"
    crawled = c.groupBy("path").agg(
        F.count_distinct("crawl_id").alias("responses"),
        F.count_distinct(F.when(ok, F.col("crawl_id"))).alias("usable"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_usable_at"),
    )
    return requested.join(crawled, "path", "full").select(
        "path",
        F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
        F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
        F.coalesce("usable", F.lit(0)).cast("bigint").alias("usable"),
        "last_usable_at",
    )


def run_listing_reconcile(spark: SparkSession, d: str) -> DataFrame:
    listing = read_table(spark, d, "catalog_listing")
    listed = (
        listing.where((F.col("namespace") == "bronze") & ~F.col("isTemporary"))
        .select(F.col("tableName").alias("bronze_table"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    latest = latest_documents(_crawls(spark, d))
    expected = (
        latest.select(bronze_table(F.col("name"), F.col("service")).alias("bronze_table"))
        .where(F.col("bronze_table").isNotNull())
        .distinct()
        .withColumn("expected", F.lit(True))
    )
    return listed.join(expected, "bronze_table", "full").select(
        "bronze_table",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("expected", F.lit(False)).alias("expected"),
    )


def run_crawl_delay_stats(spark: SparkSession, d: str) -> DataFrame:
    once = _crawls(spark, d).select("crawl_id", "service", "fetched_at", "landed_at").dropDuplicates(["crawl_id"])
    delay = _secs("landed_at") - _secs("fetched_at")
    return once.withColumn("delay", delay).groupBy("service").agg(
        F.count("*").alias("responses"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
        F.avg("delay").alias("avg_delay_seconds"),
    )


def run_late_crawl_report(spark: SparkSession, d: str, threshold_seconds: int = 3600) -> DataFrame:
    """Responses landing over an hour late, and whether a newer usable one had already landed.

    A late response is superseded when some usable response for its path was
    fetched later but landed earlier: the least landing time of the usable
    responses fetched strictly later (``min_after``, balanced per path and
    hour) is before its own.  No pairing of responses is needed.
    """
    c = classify(_crawls(spark, d)).select(
        "crawl_id", "path", "fetched_at", "landed_at", (F.col("outcome") == "ok").alias("ok")
    ).dropDuplicates(["crawl_id"])
    delay = _secs("landed_at") - _secs("fetched_at")
    c = c.withColumn("_usable_landed", F.when(F.col("ok"), F.col("landed_at")))
    marked = min_after(c, "path", "fetched_at", "_usable_landed", "_min_landed").withColumn("delay_seconds", delay)
    return marked.where(F.col("delay_seconds") > threshold_seconds).select(
        "crawl_id",
        "path",
        "fetched_at",
        "landed_at",
        "delay_seconds",
        F.coalesce(F.col("_min_landed") < F.col("landed_at"), F.lit(False)).alias("superseded"),
    )


def run_stale_tables(spark: SparkSession, d: str, days: int = 30) -> DataFrame:
    c = classify(_crawls(spark, d))
    as_of = c.select(F.max("fetched_at")).scalar()
    per = c.groupBy("fqn").agg(
        F.max("service").alias("service"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("outcome") == "ok", F.col("fetched_at"))).alias("last_usable_at"),
    )
    gap = (F.unix_micros(as_of) - F.unix_micros("last_usable_at")) / F.lit(86_400_000_000.0)
    return per.withColumn("days_stale", gap).where(
        F.col("last_usable_at").isNull() | (F.col("days_stale") > days)
    ).select("fqn", "service", "last_fetched_at", "last_usable_at", "days_stale")


# ---------------------------------------------------------------- catalog profile


def _latest_elements(spark: SparkSession, d: str) -> DataFrame:
    return column_elements(latest_documents(_crawls(spark, d)), "fqn", "service")


def run_column_type_distribution(spark: SparkSession, d: str) -> DataFrame:
    el = _latest_elements(spark, d).withColumn("dataType", vget("e", "$.dataType", "string"))
    return el.groupBy("service", "dataType").agg(
        F.count("*").alias("columns"), F.count_distinct("fqn").alias("tables")
    )


def run_table_width_stats(spark: SparkSession, d: str) -> DataFrame:
    latest = latest_documents(_crawls(spark, d))
    return latest.groupBy("service").agg(
        F.count("*").alias("tables"),
        F.min("width").cast("int").alias("min_width"),
        F.max("width").cast("int").alias("max_width"),
        F.avg("width").alias("avg_width"),
        F.sum("width").cast("bigint").alias("total_columns"),
    )


def _ranked(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """Top ``n`` rows by ``order`` with a consecutive ``rank`` (a per-task top-n, then n rows ranked)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def run_widest_tables_top(spark: SparkSession, d: str, n: int = 20) -> DataFrame:
    latest = latest_documents(_crawls(spark, d)).select("fqn", "service", F.col("width").cast("int").alias("width"))
    return _ranked(latest, n, F.col("width").desc(), F.col("fqn").asc()).select("rank", "fqn", "service", "width")


def _keyed_names(el: DataFrame) -> DataFrame:
    k = name_key(vget("e", "$.name", "string"))
    return el.withColumn("column_key", k).where(F.col("column_key").isNotNull() & (F.col("column_key") != ""))


def run_column_name_frequency_top(spark: SparkSession, d: str, n: int = 50) -> DataFrame:
    el = _keyed_names(_latest_elements(spark, d))
    counts = el.groupBy("column_key").agg(F.count_distinct("fqn").alias("tables"))
    return _ranked(counts, n, F.col("tables").desc(), F.col("column_key").asc()).select("rank", "column_key", "tables")


def text_at(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a string; NULL for numbers, lists and other values."""
    found = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", vget(v, path, "string"))


def described_count(columns: str = "columns") -> Column:
    """How many elements of a document's columns list have a description with more than white space in it."""
    return F.size(F.filter(columns, lambda e: F.coalesce(F.length(strip_ws(text_at(e, "$.description"))) > 0, F.lit(False))))


def run_documentation_coverage(spark: SparkSession, d: str) -> DataFrame:
    latest = latest_documents(_crawls(spark, d))
    out = latest.select(
        "fqn", "service", F.col("width").cast("int").alias("columns"), described_count().cast("int").alias("described")
    )
    return out.withColumn("undocumented", (F.col("columns") - F.col("described")).cast("int")).withColumn(
        "coverage", F.when(F.col("columns") > 0, F.col("described") / F.col("columns"))
    )


def run_documentation_coverage_by_domain(spark: SparkSession, d: str) -> DataFrame:
    latest = latest_documents(_crawls(spark, d)).select("fqn", "name", "width", described_count().alias("described"))
    domains = (
        read_table(spark, d, "table_domains")
        .where(F.col("Schema_name").isNotNull() & F.col("Domain").isNotNull())
        .select(F.col("Schema_name").alias("name"), F.col("Domain").alias("domain"))
        .distinct()
    )
    per = latest.join(domains, "name", "left")
    return per.groupBy("domain").agg(
        F.count_distinct("fqn").alias("tables"),
        F.sum("width").cast("bigint").alias("columns"),
        F.sum("described").cast("bigint").alias("described"),
    ).withColumn("coverage", F.when(F.col("columns") > 0, F.col("described") / F.col("columns")))


def run_cross_service_name_clash(spark: SparkSession, d: str) -> DataFrame:
    latest = latest_documents(_crawls(spark, d)).where(F.col("name").isNotNull())
    return (
        latest.groupBy("name")
        .agg(F.array_sort(F.collect_set("service")).alias("service_list"), F.count_distinct("fqn").alias("fqns"))
        .where(F.size("service_list") >= 2)
    )


def run_table_fqn_parse(spark: SparkSession, d: str) -> DataFrame:
    from strata.functions.names import fqn_from_path

    fqns = _crawls(spark, d).select(fqn_from_path("path").alias("fqn")).distinct()
    parts = split_fqn("fqn")
    return fqns.select(
        "fqn",
        F.size(parts).cast("int").alias("parts"),
        F.get(parts, 0).alias("service_name"),
        F.get(parts, 1).alias("database_name"),
        F.get(parts, 2).alias("schema_name"),
        F.get(parts, 3).alias("table_name"),
    )


def run_dictionary_keyword_search(spark: SparkSession, d: str, query: str = "customer id") -> DataFrame:
    words = [w.lower() for w in query.split()]
    el = _latest_elements(spark, d).select(
        "fqn", "position", vget("e", "$.name", "string").alias("name"), vget("e", "$.description", "string").alias("description")
    )
    cond = F.lit(True)
    for w in words:
        hit = F.coalesce(F.lower("name").contains(w), F.lit(False)) | F.coalesce(F.lower("description").contains(w), F.lit(False))
        cond = cond & hit
    return el.where(cond)


def run_column_type_conflicts(spark: SparkSession, d: str) -> DataFrame:
    el = _keyed_names(_latest_elements(spark, d)).withColumn("dataType", vget("e", "$.dataType", "string"))
    return (
        el.groupBy("service", "column_key")
        .agg(F.array_sort(F.collect_set("dataType")).alias("type_list"), F.count_distinct("fqn").alias("tables"))
        .where(F.size("type_list") >= 2)
    )


def run_identical_schemas(spark: SparkSession, d: str, min_columns: int = 5) -> DataFrame:
    """Tables whose (name, dataType) multisets are equal, grouped under the least fqn."""
    latest = latest_documents(_crawls(spark, d)).where(F.col("width") >= min_columns)
    sig = F.to_json(
        F.array_sort(
            F.transform(
                "columns",
                lambda e: F.struct(vget(e, "$.name", "string").alias("n"), vget(e, "$.dataType", "string").alias("t")),
            )
        )
    )
    docs = latest.select("fqn", sig.alias("sig"))
    groups = docs.groupBy("sig").agg(F.min("fqn").alias("group_fqn"), F.count_distinct("fqn").alias("group_size"))
    return docs.join(groups.where(F.col("group_size") >= 2), "sig").select("fqn", "group_fqn", "group_size")


def run_pii_tagged_columns(spark: SparkSession, d: str, prefix: str = "PII.") -> DataFrame:
    el = _latest_elements(spark, d).select(
        "fqn",
        "position",
        vget("e", "$.name", "string").alias("name"),
        F.transform(vget("e", "$.tags", "array<variant>"), lambda t: vget(t, "$.tagFQN", "string")).alias("fqns"),
    )
    return el.where(F.exists("fqns", lambda t: F.coalesce(t.startswith(prefix), F.lit(False)))).select(
        "fqn", "position", "name", F.array_sort(F.array_distinct(F.filter("fqns", lambda t: t.isNotNull()))).alias("tag_list")
    )


# ---------------------------------------------------------------- nested columns

def nested_elements(spark: SparkSession, latest: DataFrame) -> DataFrame:
    """Every element at any depth of the ``children`` trees, read level by level until none is left.

    Each level is stored, so a level costs one pass over its own elements.
    """

    def level(df: DataFrame, children: Column, place: Column, depth: int, path: Column) -> DataFrame:
        found = df.select("fqn", place.alias("place"), path.alias("path"), F.posexplode(children).alias("pos", "c"))
        return materialize(
            found.select(
                "fqn",
                F.concat("place", (F.col("pos") + 1).cast("string")).alias("position_path"),
                F.lit(depth).alias("depth"),
                F.concat("path", F.coalesce(vget("c", "$.name", "string"), F.lit(""))).alias("column_path"),
                F.col("c").alias("e"),
            )
        )

    new = level(latest.select("fqn", "columns"), F.col("columns"), F.lit(""), 1, F.lit(""))
    levels = [new]
    while not new.isEmpty():
        inner = vget("e", "$.children", "array<variant>")
        dotted = [F.concat(c, F.lit(".")) for c in ("position_path", "column_path")]
        new = level(new, inner, dotted[0], len(levels) + 1, dotted[1])
        levels.append(new)
    return reduce(DataFrame.unionByName, levels).select(
        "fqn",
        "position_path",
        "depth",
        "column_path",
        vget("e", "$.name", "string").alias("name"),
        vget("e", "$.dataType", "string").alias("dataType"),
    )


def run_nested_column_paths(spark: SparkSession, d: str) -> DataFrame:
    return nested_elements(spark, latest_documents(_crawls(spark, d)))


def run_nesting_depth_by_table(spark: SparkSession, d: str) -> DataFrame:
    latest = latest_documents(_crawls(spark, d))
    el = nested_elements(spark, latest)
    per = el.groupBy("fqn").agg(
        F.count(F.when(F.col("depth") >= 2, 1)).alias("nested_fields"), F.max("depth").alias("max_depth")
    )
    return latest.select("fqn", F.col("width").cast("int").alias("top_columns")).join(per, "fqn", "left").select(
        "fqn",
        "top_columns",
        F.coalesce("nested_fields", F.lit(0)).cast("bigint").alias("nested_fields"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
    )


# ---------------------------------------------------------------- check SQL
# DuckDB-dialect statements over a ``table_crawls`` view (plus other raw tables
# where named); tests compare them with the Spark jobs.



_WS = r"'^[\t\n\v\f\r\x{85}\p{Z}]+|[\t\n\v\f\r\x{85}\p{Z}]+$'"


def _jtext(e: str, key: str) -> str:
    return (
        f"CASE WHEN coalesce(json_type({e}, '$.{key}'), 'NULL') = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract({e}, '$.{key}') AS VARCHAR) END"
    )


_DESCRIPTORS = f"""
desc_rows AS (
  SELECT fqn, service, 'bronze_' || doc_name || '_' || service || '_schema' AS bronze_table, position,
    json_extract_string(e, '$.name') AS name,
    json_extract_string(e, '$.dataType') AS dataType,
    json_extract_string(e, '$.dataTypeDisplay') AS dataTypeDisplay,
    TRY_CAST(json_extract_string(e, '$.dataLength') AS BIGINT) AS dataLength,
    json_extract_string(e, '$.description') AS description,
    TRY_CAST(json_extract_string(e, '$.ordinalPosition') AS BIGINT) AS ordinalPosition,
    json_extract_string(e, '$.constraint') AS "constraint",
    json_extract_string(e, '$.fullyQualifiedName') AS fullyQualifiedName,
    {_jtext('e', 'tags')} AS tags,
    {_jtext('e', 'children')} AS children
  FROM lel)
"""

BRONZE_SCHEMA_EXTRACT_SQL = f"WITH {_C}, {_DESCRIPTORS} SELECT * FROM desc_rows"

COMPLETE_DESCRIPTOR_ROWS_SQL = (
    f"WITH {_C}, {_DESCRIPTORS} SELECT * FROM desc_rows WHERE "
    + " AND ".join(f'"{c}" IS NOT NULL' for c in DESCRIPTOR_COLUMNS)
)

GOLD_DATA_DICTIONARIES_SQL = f"""WITH {_C}, {_DESCRIPTORS}
SELECT 'gold_' || replace(bronze_table, 'bronze_', '') || '.csv' AS export_name, position, name, dataType,
       dataTypeDisplay, dataLength, description, ordinalPosition, "constraint", fullyQualifiedName, tags, children
FROM desc_rows WHERE bronze_table IS NOT NULL AND strpos(lower(bronze_table), 'omd') = 0"""

DESCRIPTOR_KEY_UNION_SQL = f"""WITH {_C},
el AS (SELECT service, unnest(json_extract(body, '$.columns[*]')) AS e FROM u),
k AS (SELECT service, unnest(json_keys(e)) AS key_name FROM el WHERE json_type(e) = 'OBJECT')
SELECT service, key_name, count(*) AS occurrences FROM k GROUP BY service, key_name"""

LATEST_TABLE_DOCUMENTS_SQL = f"""WITH {_C}
SELECT fqn, service, crawl_id, fetched_at, json_extract_string(body, '$.id') AS table_id, doc_name AS name,
       TRY_CAST(json_extract_string(body, '$.version') AS DOUBLE) AS version,
       make_timestamp(TRY_CAST(json_extract_string(body, '$.updatedAt') AS BIGINT) * 1000) AS updated_at,
       json_extract_string(body, '$.description') AS description, width AS column_count
FROM latest"""

_USABLE_ELEMENTS = """
uel AS (
  SELECT fqn, crawl_id, fetched_at,
         unnest(json_extract(body, '$.columns[*]')) AS e,
         generate_subscripts(json_extract(body, '$.columns[*]'), 1) AS pos
  FROM u)
"""

COLUMN_HISTORY_SQL = f"""WITH {_C}, {_USABLE_ELEMENTS},
seen AS (SELECT DISTINCT fqn, crawl_id, fetched_at, json_extract_string(e, '$.name') AS column_name
         FROM uel WHERE json_extract_string(e, '$.name') IS NOT NULL),
now AS (SELECT DISTINCT fqn, json_extract_string(e, '$.name') AS column_name FROM lel),
h AS (SELECT fqn, column_name, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
             count(DISTINCT crawl_id) AS responses FROM seen GROUP BY fqn, column_name)
SELECT h.fqn, h.column_name, first_seen_at, last_seen_at, responses, now.column_name IS NOT NULL AS present_now
FROM h LEFT JOIN now ON now.fqn = h.fqn AND now.column_name = h.column_name"""

SCHEMA_CHANGE_LOG_SQL = f"""WITH {_C}, {_USABLE_ELEMENTS},
resp AS (SELECT fqn, crawl_id, fetched_at,
                lag(crawl_id) OVER (PARTITION BY fqn ORDER BY fetched_at, crawl_id) AS prev_id FROM u),
firsts AS (
  SELECT crawl_id, json_extract_string(e, '$.name') AS column_name, json_extract_string(e, '$.dataType') AS dataType
  FROM uel WHERE json_extract_string(e, '$.name') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crawl_id, json_extract_string(e, '$.name') ORDER BY pos) = 1),
pairs AS (SELECT * FROM resp WHERE prev_id IS NOT NULL),
newc AS (SELECT p.fqn, p.crawl_id, p.fetched_at, f.column_name, f.dataType AS new_type
         FROM pairs p JOIN firsts f ON f.crawl_id = p.crawl_id),
oldc AS (SELECT p.fqn, p.crawl_id, p.fetched_at, f.column_name, f.dataType AS old_type
         FROM pairs p JOIN firsts f ON f.crawl_id = p.prev_id),
j AS (
  SELECT coalesce(n.fqn, o.fqn) AS fqn, coalesce(n.crawl_id, o.crawl_id) AS crawl_id,
         coalesce(n.fetched_at, o.fetched_at) AS fetched_at, coalesce(n.column_name, o.column_name) AS column_name,
         n.column_name IS NOT NULL AS in_new, o.column_name IS NOT NULL AS in_old, o.old_type, n.new_type
  FROM newc n FULL JOIN oldc o ON n.crawl_id = o.crawl_id AND n.column_name = o.column_name)
SELECT fqn, crawl_id, fetched_at, column_name,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'dropped' ELSE 'retyped' END AS change,
       old_type, new_type
FROM j WHERE NOT in_old OR NOT in_new OR old_type IS DISTINCT FROM new_type"""

TABLE_CRAWL_SUMMARY_SQL = f"""WITH {_C}
SELECT fqn, max(service) AS service, count(DISTINCT crawl_id) AS responses,
       count(DISTINCT crawl_id) FILTER (WHERE outcome = 'ok') AS usable,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT ver) AS distinct_versions,
       max(fetched_at) FILTER (WHERE outcome = 'ok') AS last_usable_at
FROM (SELECT *, CASE WHEN outcome = 'ok' THEN TRY_CAST(json_extract_string(body, '$.version') AS DOUBLE) END AS ver
      FROM cls) GROUP BY fqn"""

CRAWL_ERROR_REPORT_SQL = f"""WITH {_C}
SELECT service, outcome, count(DISTINCT crawl_id) AS responses, count(DISTINCT path) AS paths
FROM cls GROUP BY service, outcome"""

CRAWL_QUARANTINE_SQL = f"""WITH {_C}
SELECT crawl_id, path, service, status, fetched_at, outcome AS reason, error, body FROM cls WHERE outcome <> 'ok'"""

REQUESTS_SQL = f"""
mf AS (SELECT service, prefix, regexp_replace(table_name, {_WS}, '', 'g') AS table_name FROM crawl_manifest),
req AS (
  SELECT DISTINCT service, prefix, table_name,
    '/tables/name/' || prefix || '.' ||
      CASE WHEN strpos(table_name, '.') > 0 THEN '"' || table_name || '"' ELSE table_name END || '/' AS path,
    'bronze_' || table_name || '_' || service || '_schema' AS bronze_table
  FROM mf WHERE table_name IS NOT NULL AND table_name <> '')
"""

CRAWL_REQUEST_PLAN_SQL = f"WITH {REQUESTS_SQL} SELECT * FROM req"

MANIFEST_COVERAGE_SQL = f"""WITH {_C}, {REQUESTS_SQL},
rp AS (SELECT DISTINCT path FROM req),
cp AS (SELECT path, count(DISTINCT crawl_id) AS responses, count(DISTINCT crawl_id) FILTER (WHERE outcome = 'ok') AS usable,
              max(fetched_at) FILTER (WHERE outcome = 'ok') AS last_usable_at FROM cls GROUP BY path)
SELECT coalesce(rp.path, cp.path) AS path, rp.path IS NOT NULL AS in_manifest,
       coalesce(cp.responses, 0) AS responses, coalesce(cp.usable, 0) AS usable, cp.last_usable_at
FROM rp FULL JOIN cp ON rp.path = cp.path"""

LISTING_RECONCILE_SQL = f"""WITH {_C},
l AS (SELECT DISTINCT tableName AS bronze_table FROM catalog_listing WHERE namespace = 'bronze' AND NOT isTemporary),
x AS (SELECT DISTINCT 'bronze_' || doc_name || '_' || service || '_schema' AS bronze_table FROM latest
      WHERE doc_name IS NOT NULL)
SELECT coalesce(l.bronze_table, x.bronze_table) AS bronze_table, l.bronze_table IS NOT NULL AS listed,
       x.bronze_table IS NOT NULL AS expected
FROM l FULL JOIN x ON l.bronze_table = x.bronze_table"""

CRAWL_DELAY_STATS_SQL = f"""WITH {_C},
d AS (SELECT service, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay FROM c)
SELECT service, count(*) AS responses, count(*) FILTER (WHERE delay > 3600) AS late,
       max(delay) AS max_delay_seconds, avg(delay) AS avg_delay_seconds
FROM d GROUP BY service"""

LATE_CRAWL_REPORT_SQL = f"""WITH {_C}
SELECT a.crawl_id, a.path, a.fetched_at, a.landed_at,
       (epoch_us(a.landed_at) - epoch_us(a.fetched_at)) / 1e6 AS delay_seconds,
       EXISTS (SELECT 1 FROM cls b WHERE b.outcome = 'ok' AND b.path = a.path
               AND b.fetched_at > a.fetched_at AND b.landed_at < a.landed_at) AS superseded
FROM cls a WHERE (epoch_us(a.landed_at) - epoch_us(a.fetched_at)) / 1e6 > 3600"""

STALE_TABLES_SQL = f"""WITH {_C},
snap AS (SELECT max(fetched_at) AS as_of FROM table_crawls),
per AS (SELECT fqn, max(service) AS service, max(fetched_at) AS last_fetched_at,
               max(fetched_at) FILTER (WHERE outcome = 'ok') AS last_usable_at FROM cls GROUP BY fqn)
SELECT fqn, service, last_fetched_at, last_usable_at,
       (epoch_us(as_of) - epoch_us(last_usable_at)) / 86400e6 AS days_stale
FROM per, snap
WHERE last_usable_at IS NULL OR (epoch_us(as_of) - epoch_us(last_usable_at)) / 86400e6 > 30"""

COLUMN_TYPE_DISTRIBUTION_SQL = f"""WITH {_C}
SELECT service, json_extract_string(e, '$.dataType') AS dataType, count(*) AS columns, count(DISTINCT fqn) AS tables
FROM lel GROUP BY 1, 2"""

TABLE_WIDTH_STATS_SQL = f"""WITH {_C}
SELECT service, count(*) AS tables, CAST(min(width) AS INTEGER) AS min_width, CAST(max(width) AS INTEGER) AS max_width,
       avg(width) AS avg_width, CAST(sum(width) AS BIGINT) AS total_columns
FROM latest GROUP BY service"""

WIDEST_TABLES_TOP_SQL = f"""WITH {_C}
SELECT CAST(row_number() OVER (ORDER BY width DESC, fqn) AS INTEGER) AS rank, fqn, service, width
FROM latest QUALIFY rank <= 20"""

_KEYED = f"""
keyed AS (
  SELECT fqn, service, position, e, lower(regexp_replace(json_extract_string(e, '$.name'), {_WS}, '', 'g')) AS column_key
  FROM lel),
kk AS (SELECT * FROM keyed WHERE column_key IS NOT NULL AND column_key <> '')
"""

COLUMN_NAME_FREQUENCY_TOP_SQL = f"""WITH {_C}, {_KEYED},
t AS (SELECT column_key, count(DISTINCT fqn) AS tables FROM kk GROUP BY column_key)
SELECT CAST(row_number() OVER (ORDER BY tables DESC, column_key) AS INTEGER) AS rank, column_key, tables
FROM t QUALIFY rank <= 50"""

COLUMN_TYPE_CONFLICTS_SQL = f"""WITH {_C}, {_KEYED},
t AS (SELECT service, column_key, json_extract_string(e, '$.dataType') AS dataType, fqn FROM kk)
SELECT service, column_key, list_sort(list(DISTINCT dataType) FILTER (WHERE dataType IS NOT NULL)) AS type_list,
       count(DISTINCT fqn) AS tables
FROM t GROUP BY service, column_key HAVING count(DISTINCT dataType) >= 2"""

_DESCRIBED = f"""
dsc AS (SELECT fqn, count(*) FILTER (WHERE length(regexp_replace(json_extract_string(e, '$.description'), {_WS}, '', 'g')) > 0)
               AS described FROM lel GROUP BY fqn)
"""

DOCUMENTATION_COVERAGE_SQL = f"""WITH {_C}, {_DESCRIBED}
SELECT l.fqn, l.service, l.width AS columns, CAST(coalesce(d.described, 0) AS INTEGER) AS described,
       CAST(l.width - coalesce(d.described, 0) AS INTEGER) AS undocumented,
       CASE WHEN l.width > 0 THEN coalesce(d.described, 0) / l.width END AS coverage
FROM latest l LEFT JOIN dsc d ON d.fqn = l.fqn"""

DOCUMENTATION_COVERAGE_BY_DOMAIN_SQL = f"""WITH {_C}, {_DESCRIBED},
dm AS (SELECT DISTINCT Schema_name, Domain FROM table_domains WHERE Schema_name IS NOT NULL AND Domain IS NOT NULL),
per AS (SELECT l.fqn, l.width, coalesce(d.described, 0) AS described, dm.Domain AS domain
        FROM latest l LEFT JOIN dsc d ON d.fqn = l.fqn LEFT JOIN dm ON dm.Schema_name = l.doc_name)
SELECT domain, count(DISTINCT fqn) AS tables, CAST(sum(width) AS BIGINT) AS columns,
       CAST(sum(described) AS BIGINT) AS described,
       CASE WHEN sum(width) > 0 THEN sum(described) / sum(width) END AS coverage
FROM per GROUP BY domain"""

CROSS_SERVICE_NAME_CLASH_SQL = f"""WITH {_C}
SELECT doc_name AS name, list_sort(list(DISTINCT service)) AS service_list, count(DISTINCT fqn) AS fqns
FROM latest WHERE doc_name IS NOT NULL GROUP BY doc_name HAVING count(DISTINCT service) >= 2"""

DICTIONARY_KEYWORD_SEARCH_SQL = f"""WITH {_C},
t AS (SELECT fqn, position, json_extract_string(e, '$.name') AS name,
             json_extract_string(e, '$.description') AS description FROM lel)
SELECT * FROM t
WHERE (strpos(lower(coalesce(name, '')), 'customer') > 0 OR strpos(lower(coalesce(description, '')), 'customer') > 0)
  AND (strpos(lower(coalesce(name, '')), 'id') > 0 OR strpos(lower(coalesce(description, '')), 'id') > 0)"""

IDENTICAL_SCHEMAS_SQL = f"""WITH {_C},
sig AS (SELECT fqn, list_sort(list({{'n': json_extract_string(e, '$.name'), 't': json_extract_string(e, '$.dataType')}}))
               AS s FROM lel WHERE fqn IN (SELECT fqn FROM latest WHERE width >= 5) GROUP BY fqn),
g AS (SELECT s, min(fqn) AS group_fqn, count(*) AS group_size FROM sig GROUP BY s HAVING count(*) >= 2)
SELECT fqn, group_fqn, group_size FROM sig JOIN g ON sig.s = g.s"""

PII_TAGGED_COLUMNS_SQL = f"""WITH {_C},
t0 AS (SELECT fqn, position, json_extract_string(e, '$.name') AS name,
              unnest(json_extract(e, '$.tags[*]')) AS tg FROM lel),
t AS (SELECT fqn, position, name, json_extract_string(tg, '$.tagFQN') AS tag FROM t0)
SELECT fqn, position, name, list_sort(list(DISTINCT tag) FILTER (WHERE tag IS NOT NULL)) AS tag_list
FROM t GROUP BY fqn, position, name HAVING bool_or(starts_with(tag, 'PII.'))"""

_NESTED = f"""
nel(fqn, position_path, depth, column_path, e) AS (
  SELECT fqn, CAST(position AS VARCHAR), 1, coalesce(json_extract_string(e, '$.name'), ''), e FROM lel
  UNION ALL
  SELECT nel.fqn, nel.position_path || '.' || CAST(c.pos AS VARCHAR), nel.depth + 1,
         nel.column_path || '.' || coalesce(json_extract_string(c.ch, '$.name'), ''), c.ch
  FROM nel, LATERAL (SELECT unnest(json_extract(nel.e, '$.children[*]')) AS ch,
                            generate_subscripts(json_extract(nel.e, '$.children[*]'), 1) AS pos) c)
"""

NESTED_COLUMN_PATHS_SQL = f"""WITH RECURSIVE {_C}, {_NESTED}
SELECT fqn, position_path, CAST(depth AS INTEGER) AS depth, column_path, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.dataType') AS dataType FROM nel"""

NESTING_DEPTH_BY_TABLE_SQL = f"""WITH RECURSIVE {_C}, {_NESTED},
per AS (SELECT fqn, count(*) FILTER (WHERE depth >= 2) AS nested_fields, max(depth) AS max_depth FROM nel GROUP BY fqn)
SELECT l.fqn, l.width AS top_columns, coalesce(per.nested_fields, 0) AS nested_fields,
       CAST(coalesce(per.max_depth, 0) AS INTEGER) AS max_depth
FROM latest l LEFT JOIN per ON per.fqn = l.fqn"""

TABLE_FQN_PARSE_SQL = f"""WITH {_C},
f AS (SELECT DISTINCT fqn FROM cls),
m AS (SELECT fqn, array_to_string(list_transform(string_split(fqn, '"'),
        lambda p, i: CASE WHEN i % 2 = 1 THEN replace(p, '.', chr(1)) ELSE p END), '"') AS marked FROM f),
s AS (SELECT fqn, list_transform(string_split(marked, chr(1)),
        lambda p: CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"')
                       THEN substr(p, 2, length(p) - 2) ELSE p END) AS parts FROM m)
SELECT fqn, CAST(len(parts) AS INTEGER) AS parts, parts[1] AS service_name, parts[2] AS database_name,
       parts[3] AS schema_name, parts[4] AS table_name FROM s"""
