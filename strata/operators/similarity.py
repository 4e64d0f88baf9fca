"""Exact set-similarity join (Jaccard) with prefix filtering.

Follows the prefix-filtering scheme for parallel set-similarity joins
(Vernica, Carey, Li: "Efficient parallel set-similarity joins using
MapReduce", SIGMOD 2010): order every token by global rarity; two sets with
Jaccard at least ``t`` must share a token among the first
``|A| - ceil(t * |A|) + 1`` rarest tokens of each.  Candidate pairs come only
from those prefix tokens, which are rare by construction, and a length filter
drops pairs whose sizes alone rule them out.  Every candidate is then verified
exactly, so no pair at or above the threshold is missed and none below it is
returned.

Sets travel to their prefix tokens whole, so a pair is verified where it is made
and dropped at once unless it is a result.  Candidates, whose number grows with the
square of the sets, are never stored, sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import salted_inner_join
from strata.session import materialize


def jaccard_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``id_a < id_b`` of ``sets(id, token)`` rows with Jaccard >= ``threshold``.

    Tokens of one id must be distinct.  Returns ``id_a, id_b, jaccard``.
    """
    sets = materialize(sets.select("id", "token"))
    # Numbers stand for tokens, since they are compared faster.
    freq = materialize(sets.groupBy("token").agg(F.count("*").alias("freq")).withColumn("number", F.monotonically_increasing_id()))
    # Tokens of each set in global rarity order; the prefix holds the rarest.
    ranked = F.array_sort(F.collect_list(F.struct("freq", "number")))["number"]
    per_set = sets.join(freq, "token").groupBy("id").agg(ranked.alias("tokens")).withColumn("n", F.size("tokens"))
    # A small epsilon keeps n * t from rounding up past a whole number, which
    # would shorten the prefix and lose pairs exactly at the threshold.
    eps = 1e-9
    plen = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - eps) + 1
    prefix = materialize(per_set.select("id", "n", "tokens", F.explode(F.slice("tokens", 1, plen.cast("int"))).alias("tok")))
    a, b = (prefix.select(*[F.col(c).alias(f"{c}_{side}") for c in prefix.columns]) for side in "ab")
    both = F.array_intersect("tokens_a", "tokens_b")
    jaccard = F.size(both) / (F.col("n_a") + F.col("n_b") - F.size(both))
    pairs = salted_inner_join(a, b, "tok_a", "tok_b", F.xxhash64("id_a")).where(
        (F.col("n_b") >= F.col("n_a") * threshold - eps)
        & (F.col("n_a") >= F.col("n_b") * threshold - eps)
        & (F.col("id_a") < F.col("id_b"))
        & (jaccard >= threshold)
        # Of the prefix tokens that two sets share, only the rarest gives the pair.
        & (both[0] == F.col("tok_a"))
    )
    return pairs.select("id_a", "id_b", jaccard.alias("jaccard"))
