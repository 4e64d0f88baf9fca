"""Near duplicates: documents whose sets of five-word shingles overlap by three quarters or more.

The exact join runs in four steps.

1. Every document becomes a set of shingle hashes.  Equal sets are one class from here on.
2. Shingles are counted by how many different sets have them.  A shingle in one set only can't be
   shared, so a set is a candidate only if enough of its shingles occur elsewhere.  Few are.
3. Candidates with the same least shingle, in either of two random orders, are dealt to groups of bounded
   size and compared within them.  This ties large groups of near copies together without all their pairs.
4. Two sets that overlap enough have a common one among their rarest shingles.  A matrix holds which groups
   have which of those, and every group has the union of its members' shingles.  Groups that meet in the
   matrix are opened for each other only if a member's overlap with the other's union is large enough.

Sets are compared in whole groups within a task, so no pair of sets ever becomes a row.
Links are exact up to collisions of 64-bit hashes of sets and 48-bit hashes of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import by_size, hashed_words, in_small_batches, mix, read_documents
from strata.operators.graph import connected_components
from strata.session import materialize

WORDS = 5
#: Least overlap, in hundredths of the union.
LEAST = 75
#: Sets of a group, and their shingles, on average at most, so a group fits a row.
GROUP = 256
VOLUME = 1_000_000
#: Orders of shingles by which sets with the same least one are compared first.
CANOPIES = 2
#: Bytes of text that are hashed together.
BATCH = 8_000_000
#: Shingles that are dealt out together; copies among them are sent once.
PACKED = 1_000_000
#: Sets that are dealt out together at most.
SETS = 65536
#: Candidates that one task reads.  They are few, and so are the files that their joins leave.
SETS_PER_TASK = 2000
#: Shingles at most that are known to be everywhere, and sent around by themselves.
FREQUENT = 100_000
#: Count of those, and of all that more sets have.
_EVERYWHERE = 65535


def shingle_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; one hash for a shorter text, none for none."""
    hashes, first = hashed_words(texts)
    factors = np.random.default_rng(words).integers(1, 2**63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    n = max(0, len(hashes) - words + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(words):
        runs += hashes[k : k + n] * factors[k]
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
        else:
            short = (hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short])) if b > a else np.zeros(0, np.uint64))
    return out


def _set_key(s: np.ndarray) -> int:
    total = s.sum(dtype=np.uint64, keepdims=True)
    return int(mix(total * np.uint64(3) + np.uint64(len(s))).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each shingle that is frequent within a batch."""
    for batch in by_size(batches, "text", BATCH):
        sets = shingle_sets(batch.column("text").to_pylist())
        keys = [_set_key(s) for s in sets]
        distinct = {k: s for k, s in zip(keys, sets)}
        shingles, counts = np.unique(np.concatenate([*distinct.values()]), return_counts=True)
        often = counts >= max(8, len(distinct) // 1000)
        n, m = len(sets), int(often.sum())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(batch.column("_row").to_pylist() + [None] * m, pa.int64()),
                pa.array(keys + shingles[often].view(np.int64).tolist(), pa.int64()),
                pa.array([len(s) for s in sets] + counts[often].tolist(), pa.int64()),
            ],
            ["_row", "key", "n"],
        )


def _six_bytes(hashes: np.ndarray) -> bytes:
    """The 48 upper bits of each hash."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _from_six_bytes(data: bytes) -> np.ndarray:
    hashes = np.zeros((len(data) // 6, 8), np.uint8)
    hashes[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return hashes.view(np.uint64).ravel()


def _counts(owner: np.ndarray, n: int) -> bytes:
    """How many entries each of ``n`` owners has, in as few bytes each as the largest count takes."""
    counts = np.bincount(owner, minlength=n)
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _owners(counts: bytes, n: int) -> np.ndarray:
    return np.repeat(np.arange(n), np.frombuffer(counts, f"u{len(counts) // n}"))


def _deal(buckets: int, frequent: np.ndarray):
    """Send each shingle of each set to the bucket that counts it, as six bytes; entries are in the order of their sets.

    Frequent shingles needn't be counted; they go to buckets by set, so none gets a hot one's sets all.
    """
    bits = buckets.bit_length() - 1
    frequent = np.sort(frequent)

    def pack(distinct: dict[int, np.ndarray]) -> pa.RecordBatch:
        keys = np.array([*distinct], np.int64)
        sizes = np.array([len(s) for s in distinct.values()], np.int32)
        shingles = np.concatenate([*distinct.values()])
        owner = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
        hot = np.zeros(len(shingles), bool)
        if len(frequent):
            hot = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
        # Of a bucket's entries, those to be counted come first.
        bucket = shingles >> np.uint64(64 - bits) if bits else np.zeros(len(shingles), np.uint64)
        place = (2 * np.where(hot, owner % buckets, bucket.astype(np.int64)) + hot).astype(np.min_scalar_type(2 * buckets))
        order = np.argsort(place, kind="stable")
        edges = np.searchsorted(place[order], np.arange(2 * buckets).astype(place.dtype)).tolist() + [len(order)]
        rows = []
        for i in range(buckets):
            a, middle, b = edges[2 * i : 2 * i + 3]
            if a < b:
                at, plain = order[a:b], middle - a
                members, local = np.unique(owner[at], return_inverse=True)
                entries = shingles[at]
                if bits:
                    entries[:plain] <<= np.uint64(bits)
                n = len(members)
                rows.append(
                    (i, keys[members].tobytes(), sizes[members].tobytes(), _six_bytes(entries[:plain]), _counts(local[:plain], n),
                     _six_bytes(entries[plain:]), _counts(local[plain:], n))
                )
        columns = [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "sizes", "packed", "counts", "hot", "hot_counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct, held = {}, 0
        for batch in by_size(batches, "text", BATCH):
            for s in shingle_sets(batch.column("text").to_pylist()):
                key = _set_key(s) if len(s) else None
                if key is None or key in distinct:
                    continue
                distinct[key] = s
                held += len(s)
                if held >= PACKED or len(distinct) == SETS:
                    yield pack(distinct)
                    distinct, held = {}, 0
        if distinct:
            yield pack(distinct)

    return run


def _shared(buckets: int):
    """Of one bucket's shingles, those that several sets have, dealt out by set.

    A shingle is its hash's 48 upper bits, with the number of sets that have it in front, so rare ones sort first.
    """
    bits = buckets.bit_length() - 1

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bucket = int(pdf["bucket"].iloc[0])
        own = np.frombuffer(b"".join(pdf["keys"]), np.int64)
        keys, first, number = np.unique(own, return_index=True, return_inverse=True)
        sizes, number, begin = np.frombuffer(b"".join(pdf["sizes"]), np.int32)[first], number.astype(np.int32), 0
        shingles, owner, often = [], [], []
        for row in pdf.itertuples():
            n = len(row.keys) // 8
            at = np.concatenate((_owners(row.counts, n), _owners(row.hot_counts, n)))
            # The bucket's bits come back in front, so a frequent shingle and a counted one are comparable.
            plain, hot = _from_six_bytes(row.packed) >> np.uint64(bits), _from_six_bytes(row.hot)
            if bits:
                plain |= np.uint64(bucket) << np.uint64(64 - bits)
            shingles.append(np.concatenate((plain, hot)) >> np.uint64(16))
            often.append(np.repeat([False, True], [len(plain), len(hot)]))
            owner.append(number[begin : begin + n][at])
            begin += n
        shingles, owner, often = map(np.concatenate, (shingles, owner, often))
        order = np.lexsort((owner, shingles))
        shingles, owner, often = shingles[order], owner[order], often[order]
        new = np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])))  # a set once
        shingles, owner, often = shingles[new], owner[new], often[new]
        starts = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
        counts = np.diff(np.append(starts, len(shingles)))
        count = np.where(often, _EVERYWHERE, np.repeat(np.minimum(counts, _EVERYWHERE), counts)).astype(np.uint64)
        keep = count > 1
        shingles, owner = shingles[keep] | count[keep] << np.uint64(48), owner[keep]
        to = (keys.view(np.uint64) % np.uint64(buckets)).astype(np.int32)[owner]
        order = np.lexsort((owner, to))
        shingles, owner, to = shingles[order], owner[order], to[order]
        edges = np.searchsorted(to, np.arange(buckets + 1))
        rows = []
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                members, has = np.unique(owner[a:b], return_counts=True)
                columns = keys[members], sizes[members], has.astype(np.int32), shingles[a:b]
                rows.append((i, *(c.tobytes() for c in columns)))
        return pd.DataFrame(rows, columns=["bucket", "keys", "sizes", "has", "shingles"])

    return run


def _candidates(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sets with enough shared shingles, with all of those and the rarest that a partner must meet."""
    kinds = {"keys": np.int64, "sizes": np.int32, "has": np.int32, "shingles": np.uint64}
    own, sizes, has, shingles = (np.frombuffer(b"".join(pdf[c]), k) for c, k in kinds.items())
    keys, first, number = np.unique(own, return_index=True, return_inverse=True)
    owner = np.repeat(number.astype(np.int32), has)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])))  # copies of a set repeat them
    shingles, owner = (shingles[new] & np.uint64(2**48 - 1)).view(np.int64), owner[new]
    edges = np.searchsorted(owner, np.arange(len(keys) + 1))
    rows = []
    for key, n, a, b in zip(keys.tolist(), sizes[first].tolist(), edges.tolist(), edges[1:].tolist()):
        least = -(-LEAST * n // 100)
        if b - a >= least:
            # The prefix has n - least + 1 shingles; the n - (b - a) that no other set has come first in it.
            hashes = shingles[a:b].view(np.uint64)
            canopies = [int(mix(hashes + np.uint64(i << 50)).min().view(np.int64)) for i in range(CANOPIES)]
            rows.append((key, n, np.sort(shingles[a:b]), shingles[a : b - least + 1], canopies))
    return pd.DataFrame(rows, columns=["key", "n", "shingles", "prefix", "canopies"])


def _common(a: np.ndarray, of_a: np.ndarray, b: np.ndarray, of_b: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """How many shingles each set of one group shares with each set of another, by products of 0-1 matrices."""
    both = np.intersect1d(a, b)
    total = np.zeros(shape, np.float32)
    at_a, at_b = np.searchsorted(both, a), np.searchsorted(both, b)
    step = max(1, 4_000_000 // max(shape))
    for low in range(0, len(both), step):
        sides = []
        for values, at, owner, k in ((a, at_a, of_a, shape[0]), (b, at_b, of_b, shape[1])):
            here = np.flatnonzero((at >= low) & (at < min(low + step, len(both))))
            here = here[both[at[here]] == values[here]]
            side = np.zeros((k, min(step, len(both) - low)), np.float32)
            side[owner[here], at[here] - low] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total.astype(np.int64)


def _members(column: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each row's group: its sets' names and sizes, all their shingles and the set that each belongs to."""
    out = []
    for i in range(len(column)):
        group = column[i].values
        shingles = group.field("shingles")
        owner = np.repeat(np.arange(len(group)), pa.compute.list_value_length(shingles).to_numpy())
        name, n = group.field("name").to_numpy(), group.field("n").to_numpy()
        out.append((name, n, shingles.flatten().to_numpy(), owner))
    return out


def _ties(groups: str, others: str):
    """Links between the sets of two groups, or within one, as few as connect what is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            left = _members(batch.column(groups))
            right = left if groups == others else _members(batch.column(others))
            for (name_a, n_a, a, of_a), (name_b, n_b, b, of_b) in zip(left, right):
                common = _common(a, of_a, b, of_b, (len(n_a), len(n_b)))
                linked = 100 * common >= LEAST * (n_a[:, None] + n_b[None, :] - common)
                # Every set takes the least label among its links until nothing changes.
                most = len(n_a) + len(n_b)
                x, y = np.arange(len(n_a)), np.arange(len(n_a), most)
                while True:
                    new_y = np.minimum(y, np.where(linked, x[:, None], most).min(axis=0))
                    new_x = np.minimum(x, np.where(linked, new_y[None, :], most).min(axis=1))
                    if (new_x == x).all() and (new_y == y).all():
                        break
                    x, y = new_x, new_y
                names = np.concatenate((name_a, name_b))
                least = names[np.concatenate((x, y))]
                src.append(names[names != least])
                dst.append(least[names != least])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    return run


def _parts(members: Column, shingles: Column) -> Column:
    """Number of groups that so many sets with so many shingles are dealt to."""
    return F.ceil(F.greatest(members / GROUP, shingles / VOLUME))


def link_sets(sets: DataFrame) -> DataFrame:
    """Component of each candidate in ``sets(key, n, shingles, prefix, canopies)``: ``node_id`` and ``component_id``."""
    spark = sets.sparkSession
    sets = sets.coalesce(1 + sets.count() // SETS_PER_TASK)
    nodes = sets.select(F.col("key").alias("node_id"))
    shared = F.size("shingles").alias("shared")

    # Sets with the same least shingle are compared within groups, which ties most near copies together.
    spots = sets.select("key", shared, F.posexplode("canopies").alias("i", "canopy"))
    canopies = spots.groupBy("i", "canopy").agg(F.count("*").alias("m"), _parts(F.count("*"), F.sum("shared")).alias("parts"))
    spots = spots.join(canopies.where("m > 1"), ["i", "canopy"])
    spots = spots.select("key", "i", "canopy", F.pmod(F.xxhash64("key", "i"), "parts").alias("part"))
    member = F.struct(F.col("key").alias("name"), F.col("n"), F.col("shingles"))
    together = spots.join(sets.select("key", member.alias("member")), "key").groupBy("i", "canopy", "part")
    together = together.agg(F.collect_list("member").alias("members")).select("members")
    ties = together.mapInArrow(_ties("members", "members"), "src long, dst long")
    tied = materialize(connected_components(spark, nodes, ties))

    # From here on, a large component has groups of its own, and the other sets keep their first one.
    homes = sets.select("key", "n", shared, F.col("canopies")[0].alias("canopy"))
    homes = homes.join(tied.select(F.col("node_id").alias("key"), F.col("component_id").alias("name")), "key")
    large = homes.groupBy("name").agg(F.count("*").alias("m"), _parts(F.count("*"), F.sum("shared")).alias("own"))
    homes = homes.join(large.where(F.col("m") > GROUP).drop("m"), "name", "left")
    homes = homes.join(canopies.where("i = 0").select("canopy", "parts"), "canopy")
    own = F.xxhash64("name", F.pmod(F.xxhash64("key"), "own"), F.lit("component"))
    first = F.xxhash64("canopy", F.pmod(F.xxhash64("key", F.lit(0)), "parts"))
    homes = materialize(homes.select("key", "n", "shared", "name", F.when(F.col("own").isNotNull(), own).otherwise(first).alias("group")))

    # The matrix: which group has which prefix shingle, and the range of the sets that have it there.
    ranges = {"least": F.min("n"), "most": F.max("n"), "top": F.max("shared"), "low": F.min("name"), "high": F.max("name")}
    matrix = sets.select("key", F.explode("prefix").alias("shingle")).join(homes, "key").groupBy("shingle", "group")
    matrix = materialize(matrix.agg(*[v.alias(k) for k, v in ranges.items()]))
    other = matrix.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("group", *ranges)])
    may = (
        (F.col("group") < F.col("group_b"))
        & ((F.least("low", "low_b") != F.greatest("high", "high_b")))
        & (100 * F.col("most") >= LEAST * F.col("least_b"))
        & (100 * F.col("most_b") >= LEAST * F.col("least"))
        & ((100 + LEAST) * F.least("top", "top_b") >= LEAST * (F.col("least") + F.col("least_b")))
    )
    asked = matrix.join(other, "shingle").where(may).select("group", "group_b").distinct()

    # A group is opened for another if the overlap of one of the other's sets with its union is large enough.
    member = F.struct("name", "n", "shingles").alias("member")
    groups = sets.select("key", "shingles").join(homes, "key").select("group", member).groupBy("group")
    groups = groups.agg(F.collect_list("member").alias("members"))
    groups = materialize(groups.withColumn("union", F.array_distinct(F.flatten("members.shingles"))))
    others = groups.select(F.col("group").alias("group_b"), F.col("members").alias("others"), F.col("union").alias("union_b"))
    fits = F.exists("members", lambda s: 100 * F.size(F.array_intersect(s["shingles"], F.col("union_b"))) >= LEAST * s["n"])
    opened = asked.join(groups.drop("union"), "group").join(others.drop("others"), "group_b").where(fits)
    opened = opened.select("group", "group_b").join(groups.drop("union"), "group").join(others.drop("union_b"), "group_b")
    links = opened.select("members", "others").mapInArrow(_ties("members", "others"), "src long, dst long")
    merged = connected_components(spark, tied.select(F.col("component_id").alias("node_id")).distinct(), links)
    merged = merged.select(F.col("node_id").alias("name"), "component_id")
    return tied.select("node_id", F.col("component_id").alias("name")).join(merged, "name").drop("name")


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``: its other columns, ``n_shingles`` and ``component_id``, without ``text``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included.  Texts without
    words are linked with nothing.  A missing ``doc_id`` is ignored where others are in the component.
    Columns named like the results are replaced.
    """
    spark = docs.sparkSession
    rows = in_small_batches(docs).drop("n_shingles", "component_id").withColumn("_row", F.xxhash64("doc_id", text))
    described = rows.select("_row", F.col(text).alias("text")).mapInArrow(_describe, "_row long, key long, n long")
    described = materialize(described)
    total = described.where("_row IS NULL").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = [r.key for r in total.orderBy(F.desc("n"), "key").limit(FREQUENT).select("key").collect()]
    frequent = np.array(frequent, np.int64).view(np.uint64)
    classes = described.where("_row IS NOT NULL").select("_row", "key", "n").distinct()

    buckets = 1 << max(2, (4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // 3).bit_length() - 1)
    packed = "bucket int, keys binary, sizes binary, packed binary, counts binary, hot binary, hot_counts binary"
    dealt = rows.select(F.col(text).alias("text")).mapInArrow(_deal(buckets, frequent), packed)
    shared = dealt.groupBy("bucket").applyInPandas(
        _shared(buckets), "bucket int, keys binary, sizes binary, has binary, shingles binary"
    )
    sets = shared.groupBy("bucket").applyInPandas(
        _candidates, "key long, n long, shingles array<long>, prefix array<long>, canopies array<long>"
    )
    components = link_sets(materialize(sets)).select(F.col("node_id").alias("_key"), F.col("component_id").alias("_c"))
    classes = classes.select("_row", F.col("key").alias("_key"), F.col("n").alias("n_shingles"))
    named = rows.drop(text).join(classes, "_row").join(components, "_key", "left")
    named = materialize(named.withColumn("_c", F.when(F.col("n_shingles") > 0, F.coalesce("_c", "_key"))))
    least = named.where("_c IS NOT NULL").groupBy(F.col("_c").alias("_of")).agg(F.min("doc_id").alias("component_id"))
    out = named.join(least, F.col("_c") == F.col("_of"), "left")
    return out.withColumn("component_id", F.coalesce("component_id", "doc_id")).drop("_row", "_key", "_c", "_of")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = near_duplicates(read_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id")
