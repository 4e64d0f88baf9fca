"""Catalog-wide profiles that tolerate bounded error, similarity and domain prediction.

* distinct column names per service, by HyperLogLog++ (``approx_count_distinct``);
* column names holding more than 1% of current columns;
* table-width quantiles per service, by ``percentile_approx``;
* pairs of tables whose column-name sets largely overlap (exact Jaccard);
* a business domain predicted for every current table from labelled tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import name_key, strip_ws
from strata.operators.classify import naive_bayes_predict
from strata.operators.similarity import jaccard_pairs
from strata.session import materialize
from strata.sources.crawls import CRAWL_CTES_SQL, column_elements, latest_documents, usable, vget
from strata.sources.tables import read_table


def _keys(elements: DataFrame) -> DataFrame:
    k = name_key(vget("e", "$.name", "string"))
    return elements.withColumn("column_key", k).where(F.col("column_key").isNotNull() & (F.col("column_key") != ""))


def run_approx_distinct_column_names(spark: SparkSession, d: str, rsd: float = 0.01) -> DataFrame:
    """Distinct column-name keys per service over every usable version, within ~1% error."""
    el = _keys(column_elements(usable(read_table(spark, d, "table_crawls")), "service"))
    return el.groupBy("service").agg(F.approx_count_distinct("column_key", rsd).cast("double").alias("distinct_names_estimate"))


def run_approx_column_name_heavy_hitters(spark: SparkSession, d: str, min_share: float = 0.01) -> DataFrame:
    """Column-name keys above ``min_share`` of all current columns.

    The per-key counts are an aggregation combined map-side, so they cost one
    small shuffle and are exact.  The total is summed over those per-key
    counts (one row per distinct name), so the documents are parsed once.
    """
    el = _keys(column_elements(latest_documents(read_table(spark, d, "table_crawls")), "fqn"))
    counts = materialize(el.groupBy("column_key").agg(F.count("*").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return counts.select("column_key", (F.col("n") / F.lit(total)).alias("share_estimate")).where(
        F.col("share_estimate") > min_share
    )


def run_approx_table_width_quantiles(spark: SparkSession, d: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of table width per service (rank error below 1/accuracy)."""
    latest = latest_documents(read_table(spark, d, "table_crawls"))
    q = F.percentile_approx("width", [0.5, 0.9, 0.99], accuracy)
    return latest.groupBy("service").agg(F.count("*").alias("n"), q.alias("q")).select(
        "service",
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def run_similar_table_pairs(spark: SparkSession, d: str, threshold: float = 0.8, min_names: int = 5) -> DataFrame:
    """Current tables whose distinct column-name keys overlap with Jaccard >= ``threshold``."""
    el = _keys(column_elements(latest_documents(read_table(spark, d, "table_crawls")), "fqn"))
    sets = el.select(F.col("fqn").alias("id"), F.col("column_key").alias("token")).distinct()
    big = sets.groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") >= min_names).select("id")
    pairs = jaccard_pairs(sets.join(big, "id"), threshold)
    return pairs.select(F.col("id_a").alias("fqn_a"), F.col("id_b").alias("fqn_b"), "jaccard")


_TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def _words(col):
    """Lower-cased words of two or more characters, numbers left out."""
    words = F.split(F.lower(F.coalesce(col, F.lit(""))), _TOKEN_SPLIT)
    return F.filter(words, lambda w: (F.length(w) >= 2) & ~w.rlike(r"^\d+$"))


def document_tokens(latest: DataFrame) -> DataFrame:
    """Distinct words of a document's table name, the part that names its subject.

    Descriptions and column names were tried as features and only added
    noise: column names recur across every domain.
    """
    return latest.select(F.col("fqn").alias("doc"), F.explode(F.array_distinct(_words(F.col("name")))).alias("token"))


def run_table_domain_classifier(spark: SparkSession, d: str) -> DataFrame:
    latest = materialize(latest_documents(read_table(spark, d, "table_crawls")).select("fqn", "name"))
    domains = read_table(spark, d, "table_domains").where(F.col("Domain").isNotNull()).select(
        F.col("Schema_name").alias("name"), strip_ws(F.col("Domain")).alias("dom")
    )
    per_name = domains.groupBy("name").agg(F.min("dom").alias("label"), F.count_distinct("dom").alias("k"))
    labelled = per_name.where(F.col("k") == 1).select("name", "label")
    labels = latest.select("fqn", "name").join(labelled, "name").select(F.col("fqn").alias("doc"), "label")
    pred = naive_bayes_predict(document_tokens(latest), labels)
    return (
        latest.select(F.col("fqn").alias("doc"))
        .join(pred, "doc", "left")
        .join(labels.select("doc", F.lit(True).alias("labelled")), "doc", "left")
        .select(
            F.col("doc").alias("fqn"),
            F.coalesce("labelled", F.lit(False)).alias("labelled"),
            F.col("predicted").alias("predicted_domain"),
        )
    )


# Check SQL (DuckDB dialect): every pair of current tables whose distinct
# column-name keys have Jaccard >= 0.8, by brute-force self-join.
SIMILAR_TABLE_PAIRS_SQL = f"""WITH {CRAWL_CTES_SQL},
k AS (SELECT DISTINCT fqn, lower(regexp_replace(json_extract_string(e, '$.name'),
        '^[\\t\\n\\v\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\v\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')) AS key FROM lel),
kk0 AS (SELECT * FROM k WHERE key IS NOT NULL AND key <> ''),
sz AS (SELECT fqn, count(*) AS n FROM kk0 GROUP BY fqn HAVING count(*) >= 5),
kk AS (SELECT kk0.* FROM kk0 JOIN sz ON sz.fqn = kk0.fqn),
pairs AS (SELECT a.fqn AS fqn_a, b.fqn AS fqn_b, count(*) AS common
          FROM kk a JOIN kk b ON a.key = b.key AND a.fqn < b.fqn GROUP BY 1, 2)
SELECT fqn_a, fqn_b, common / (sa.n + sb.n - common) AS jaccard
FROM pairs JOIN sz sa ON sa.fqn = fqn_a JOIN sz sb ON sb.fqn = fqn_b
WHERE common / (sa.n + sb.n - common) >= 0.8"""
