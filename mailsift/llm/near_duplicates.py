"""Near duplicates: documents linked by the similarity of their word shingle sets, found exactly.

Two texts link when the Jaccard similarity of their sets reaches a share. The join has these steps:

1. Texts with the same set form a class; only one document of each goes on.
2. Sets that similar must share one of their rarest shingles (a quarter of them, and one more). These
   are the keys under which documents meet. Shingles that repeat across many texts count as
   frequent, by counters over the whole corpus, and so rarely become keys.
   The counters are shared, so a passage that repeats all over a very large corpus may still give keys.
   These show when the documents under each key are counted: documents that have one choose again, with
   the crowded keys last in the order.
3. The documents under a key are points in an R-tree of count vectors. Pairs whose overlap cannot
   be large enough drop out; the rest form loose clusters.
4. Inside a cluster, the shingle sets of the pairs that the tree admits are compared. A pair
   already linked through others needs no comparison, so large groups of copies stay cheap, and
   no list of pairs is ever written. Clusters too large for one task are compared in blocks, of
   which a task holds two at most.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.components import connected_components
from mailsift.llm.count_tree import Roots, candidate_partners, count_vector
from mailsift.llm.rows import documents, map_batches, map_groups, utf8, written
from mailsift.llm.shingles import Shingler
from mailsift.session import broadcast_if_small

SHARE = 75  # least similarity that links, in hundredths
COUNTER_BITS = 20  # shingle frequencies are counted in this many bits' worth of counters
TREE_LIMIT = 4096  # most documents under one key that one task holds as a tree
BLOCK_SHINGLES = 4_000_000  # most shingles of a cluster that one task compares
MOST_CROWDED = 200_000  # keys that can be put last
PIVOTS = 64  # documents of a large cluster that every block of it sees


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


class _Describe:
    """Set size and digest of each document; then the counters that stand out in the task."""

    def start(self) -> None:
        self.shingler = Shingler()
        self.counters = np.zeros(1 << COUNTER_BITS, np.int64)

    def __call__(self, batch: pa.RecordBatch) -> dict:
        sets = [self.shingler.set_of(text) for text in utf8(batch["text"])]
        for one in sets:
            self.counters[_counter(one)] += 1
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(one) for one in sets],
            "digest": [hashlib.blake2b(one, digest_size=16).digest() for one in sets],
            "counter": [None] * len(sets),
        }

    def finish(self) -> dict:
        usual = self.counters.mean()
        often = np.flatnonzero(self.counters > usual + 4 * usual**0.5 + 2)
        none = [None] * len(often)
        return {"doc_id": none, "n_shingles": self.counters[often], "digest": none, "counter": often}


class _Keys:
    """The rarest shingles of each document's set, enough of them that similar sets share one.

    Those in ``crowded``, in order, count as more frequent than all others.
    """

    def __init__(self, frequency: np.ndarray, share: int, crowded: np.ndarray):
        self.frequency, self.share, self.crowded = frequency, share, crowded

    def start(self) -> None:
        self.shingler = Shingler()

    def __call__(self, batch: pa.RecordBatch) -> dict:
        keys, vectors = [], []
        for text in utf8(batch["text"]):
            one = self.shingler.set_of(text)
            wanted = len(one) - -(-self.share * len(one) // 100) + 1 if len(one) else 0
            order = self.frequency[_counter(one)].astype(np.int16)
            if len(self.crowded):
                place = np.searchsorted(self.crowded, one) % len(self.crowded)
                order[self.crowded[place] == one] += 256
            rarest = np.argsort(order, kind="stable")[:wanted]
            keys.append(one[rarest].view(np.int64))
            vectors.append(count_vector(one).tobytes() if len(one) else b"")
        ends = np.cumsum([0, *map(len, keys)]).astype("int32")
        lists = pa.ListArray.from_arrays(ends, np.concatenate(keys) if keys else np.empty(0, np.int64))
        return {"doc_id": batch["doc_id"], "counts": vectors, "keys": lists}


class _LooseClusters:
    """Links each document under a key to the first one it is connected to by the tree's bounds."""

    def __init__(self, share: int):
        self.share = share

    def __call__(self, group: dict) -> list[tuple]:
        ids = group["doc_id"]
        vectors = [np.frombuffer(c, np.uint8) for c in group["counts"]]
        roots = Roots(len(ids))
        for i, partners in candidate_partners(vectors, np.array(group["n_shingles"]), self.share):
            for j in partners:
                roots.join(i, j)
        return [(ids[i], ids[roots.of(i)]) for i in range(len(ids)) if roots.of(i) != i]


class _Compare:
    """Links the documents of one task that are similar, leaving out what is known to be linked.

    Where a task holds two blocks, only documents of different blocks are compared.
    """

    def __init__(self, share: int):
        self.share = share

    def start(self) -> None:
        self.shingler = Shingler()

    def __call__(self, group: dict) -> list[tuple]:
        ids, block = group["doc_id"], group["block"]
        two = len(set(block)) > 1
        sets = [self.shingler.set_of((text or "").encode()) for text in group["text"]]
        sizes = np.array([len(one) for one in sets])
        roots, first = Roots(len(ids)), {}
        for i, known in enumerate(group["known"]):
            roots.join(i, first.setdefault(known, i))
        links = []
        for i, partners in candidate_partners([count_vector(one) for one in sets], sizes, self.share):
            for j in partners:
                if two and block[i] == block[j] or roots.of(i) == roots.of(j):
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= self.share * (sizes[i] + sizes[j] - shared):
                    roots.join(i, j)
                    links.append((ids[i], ids[j]))
        return links


def _frequencies(described: DataFrame) -> np.ndarray:
    """Logarithm of each counter that stands out; at most as many rows as there are counters reach the driver."""
    out = np.zeros(1 << COUNTER_BITS, np.uint8)
    totals = described.where("counter is not null").groupBy("counter").agg(F.sum("n_shingles"))
    for counter, n in totals.collect():
        out[counter] = int(n).bit_length()
    return out


def _similar(texts: DataFrame, members: DataFrame, share: int, block_shingles: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar documents of each cluster.

    ``members`` has ``doc_id``, ``n_shingles`` and ``cluster``.
    """
    unit = ["cluster", "task"]

    def compared(placed: DataFrame) -> DataFrame:
        rows = texts.join(broadcast_if_small(placed), "doc_id").select(*unit, "block", "doc_id", "known", "text")
        return map_groups(rows, unit, _Compare(share), "a long, b long")

    totals = members.groupBy("cluster").agg(F.sum("n_shingles").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    blocks = totals.select("cluster", "_n", F.ceil(F.col("_sum") / block_shingles).alias("blocks"))
    members = written(members.join(blocks, "cluster"), "cluster-members")
    draw = F.xxhash64("doc_id", F.lit("block"))
    own = F.array(F.pmod(draw, F.col("blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.col("_n")) < PIVOTS)
    placed = members.select(
        "cluster", "doc_id", F.col("doc_id").alias("known"), F.lit(0).alias("block"), F.explode(F.when(pivot, every).otherwise(own)).alias("task")
    )
    links = written(compared(placed), "links")

    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    # Copies in a large cluster are now connected through the pivots. What isn't in the largest group
    # still has to meet all others: its blocks come first, and each meets itself and every other block.
    found = connected_components(links).withColumnRenamed("id", "doc_id")
    large = written(large.join(found, "doc_id", "left").withColumn("known", F.coalesce("root", "doc_id")).drop("root"), "large-clusters")
    sizes = large.groupBy("cluster", "known").agg(F.count(F.lit(1)).alias("_size"))
    main = sizes.groupBy("cluster").agg(F.max_by("known", F.struct("_size", "known")).alias("main"))
    large = large.join(main, "cluster").withColumn("left_over", F.col("known") != F.col("main"))

    def n_blocks(chosen):
        return F.ceil(F.sum(F.when(chosen, F.col("n_shingles")).otherwise(0)) / block_shingles)

    parts = large.groupBy("cluster").agg(n_blocks(F.col("left_over")).alias("_left"), n_blocks(~F.col("left_over")).alias("_main"))
    left, both = F.col("_left"), F.col("_left") + F.col("_main")
    block = F.when(F.col("left_over"), F.pmod(draw, left)).otherwise(left + F.pmod(draw, F.col("_main")))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("left_over"), both).otherwise(left) - 1)
    met = large.join(parts.where("_left > 0"), "cluster").withColumn("block", block).withColumn("other", F.explode(others))
    placed = met.select("cluster", "doc_id", "known", "block", (F.least("block", "other") * both + F.greatest("block", "other")).alias("task"))
    return links.union(compared(placed))


def _meetings(under: DataFrame, name: str) -> DataFrame:
    """Of ``under`` (``doc_id``, ``key``), the rows whose key others have too, with their number ``n`` and ``first_id``.

    Keys with the same documents under them are one; copies share hundreds.
    """
    buckets = under.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"), F.bit_xor(F.xxhash64("doc_id")).alias("_who")
    )
    buckets = written(buckets.where("n > 1").groupBy("n", "first_id", "_who").agg(F.min("key").alias("key")).drop("_who"), f"{name}-buckets")
    return written(under.join(broadcast_if_small(buckets), "key"), f"{name}-members")


def near_duplicates(docs: DataFrame, share: int = SHARE, tree_limit: int = TREE_LIMIT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to. A text of fewer than five words
    is one shingle. A null, empty or blank text has no shingle and no link. A repeated row gets its
    twin's answer. No link is missed, at any size: the limits only say how work is split.
    """
    texts = docs.select("doc_id", "text")
    described = written(
        map_batches(texts, _Describe(), "doc_id long, n_shingles long, digest binary, counter int"), "shingle-sets"
    )
    sets = described.where("counter is null").select("doc_id", "n_shingles", "digest")
    classes = written(sets.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first_id")), "classes")
    chosen = classes.select(F.col("first_id").alias("doc_id"), "n_shingles")

    frequency = _frequencies(described)

    def keys_of(some: DataFrame, crowded: np.ndarray) -> DataFrame:
        return map_batches(some, _Keys(frequency, share, crowded), "doc_id long, counts binary, keys array<long>")

    none = np.empty(0, np.uint64)
    keyed = written(keys_of(texts, none).join(chosen.hint("shuffle_hash"), "doc_id").dropDuplicates(["doc_id"]), "keys")
    met = _meetings(keyed.select("doc_id", F.explode("keys").alias("key")), "key")
    crowded = met.where(F.col("n") > tree_limit)
    if not crowded.isEmpty():
        # It takes thousands of documents to crowd a key, so there are few. Beyond the limit the most crowded ones go last.
        sizes = keyed.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tree_limit)
        most = sizes.orderBy(F.desc("n"), "key").limit(MOST_CROWDED).collect()
        again = written(crowded.select("doc_id").distinct(), "crowded-documents")
        last = np.sort(np.array([r["key"] for r in most], np.int64).view(np.uint64))
        rows = keys_of(texts.join(broadcast_if_small(again), "doc_id", "left_semi"), last).dropDuplicates(["doc_id"])
        rows = rows.join(keyed.select("doc_id", "n_shingles"), "doc_id")
        keyed = written(keyed.join(broadcast_if_small(again), "doc_id", "left_anti").unionByName(rows), "keys")
        met = _meetings(keyed.select("doc_id", F.explode("keys").alias("key")), "key")
    points = met.where(F.col("n") <= tree_limit).select("key", "doc_id").join(keyed.select("doc_id", "n_shingles", "counts"), "doc_id")
    loose = map_groups(points, ["key"], _LooseClusters(share), "a long, b long").union(
        met.where(F.col("n") > tree_limit).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    )
    clusters = connected_components(loose)
    roots = clusters.select(F.col("root").alias("id"), "root").distinct()
    members = clusters.union(roots).select(F.col("id").alias("doc_id"), F.col("root").alias("cluster")).join(chosen, "doc_id")

    linked = connected_components(_similar(texts, members, share, block_shingles))
    named = classes.join(linked.withColumnRenamed("id", "first_id"), "first_id", "left")
    named = named.select("digest", "n_shingles", F.coalesce("root", "first_id").alias("component_id"))
    return sets.join(named, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(documents(spark, tables_dir))
