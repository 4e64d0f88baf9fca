"""Naive Bayes text classification as Spark aggregations and joins.

Documents are bags of distinct tokens.  Training counts, per class, how many
documents hold each token; scoring joins a document's tokens with those
counts.  Only classes sharing at least one token with a document are scored
against it, so no document-by-class product is formed; a document sharing no
token with any class gets the most frequent class.  With ``leave_one_out`` a
labelled document's own counts are subtracted before it is scored, so its
prediction never uses its own label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import salted_inner_join
from strata.session import materialize

#: Pairs of a document's token and a class that one task adds up.
PAIRS_PER_TASK = 500_000


def naive_bayes_predict(tokens: DataFrame, labels: DataFrame, alpha: float = 0.5, leave_one_out: bool = True) -> DataFrame:
    """Predict a class for every document.

    ``tokens(doc, token)`` holds distinct tokens per document and ``labels(doc,
    label)`` one label per labelled document.  Returns ``doc, predicted``.
    """
    tokens = materialize(tokens.select("doc", "token"))
    labels = materialize(labels.select("doc", "label"))
    lab_tok = tokens.join(labels, "doc")
    n_ct = lab_tok.groupBy("label", "token").agg(F.count("*").alias("n_ct"))
    class_stats = lab_tok.groupBy("label").agg(F.count("*").alias("t_c")).join(
        labels.groupBy("label").agg(F.count("*").alias("d_c")), "label"
    )
    vocab = tokens.select("token").distinct().select(F.count("*").alias("v")).scalar()
    n_docs = labels.select(F.count("*")).scalar()
    common = labels.groupBy("label").agg(F.count("*").alias("c")).orderBy(F.desc("c"), F.desc("label")).limit(2).collect()
    first, second = [*common, None, None][:2]

    doc_len = tokens.groupBy("doc").agg(F.count("*").alias("len_d"))
    own = labels.withColumnRenamed("label", "own_label")
    # A frequent token meets every class that has it, so both steps get as many tasks as their pairs need.
    counted = n_ct.groupBy("token").agg(F.count("*").alias("n"))
    pairs = tokens.join(counted, "token").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hits = (
        salted_inner_join(tokens, n_ct.withColumnRenamed("token", "_token"), "token", "_token", F.xxhash64("doc"))
        .join(own, "doc", "left")
        .withColumn("self", F.when(F.lit(leave_one_out) & (F.col("own_label") == F.col("label")), 1).otherwise(0))
        .withColumn("n", F.col("n_ct") - F.col("self"))
        .where(F.col("n") > 0)  # else a document's own words would propose its own label
        .repartition(1 + pairs // PAIRS_PER_TASK, "doc")
    )
    per = hits.groupBy("doc", "label", "own_label").agg(
        F.sum(F.log(F.col("n") + alpha)).alias("s_hit"), F.count("*").alias("k")
    )
    scored = (
        per.join(class_stats, "label")
        .join(doc_len, "doc")
        .withColumn("is_own", F.lit(leave_one_out) & F.coalesce(F.col("own_label") == F.col("label"), F.lit(False)))
        .withColumn("t", F.col("t_c") - F.when(F.col("is_own"), F.col("len_d")).otherwise(0))
        .withColumn("dc", F.col("d_c") - F.when(F.col("is_own"), 1).otherwise(0))
        .withColumn("nd", n_docs - F.when(F.lit(leave_one_out) & F.col("own_label").isNotNull(), 1).otherwise(0))
        .where(F.col("dc") > 0)
    )
    score = (
        F.log(F.col("dc") / F.col("nd"))
        + F.col("s_hit")
        + (F.col("len_d") - F.col("k")) * F.log(F.lit(float(alpha)))
        - F.col("len_d") * F.log(F.col("t") + alpha * vocab)
    )
    best = scored.groupBy("doc").agg(F.max_by("label", F.struct(score, F.col("label"))).alias("predicted"))
    docs = tokens.select("doc").distinct().unionByName(labels.select("doc")).distinct()
    # The most frequent label of the other documents: one's own may only lead by the document itself.
    majority = F.lit(first and first.label)
    if leave_one_out and second and (first.c - 1, first.label) < (second.c, second.label):
        majority = F.when(F.col("own_label") == first.label, second.label).otherwise(majority)
    return docs.join(best, "doc", "left").join(own, "doc", "left").select(
        "doc", F.coalesce("predicted", majority).alias("predicted")
    )
