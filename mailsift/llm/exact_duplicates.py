"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

The fingerprint of bytes b1..bn is the sum of bi * BASE^(n-i) modulo a prime. It composes: the
fingerprint of two joined strings is ``left * BASE^len(right) + right``. So the chunks of a long text
are hashed side by side and combined afterwards. Texts with equal fingerprints are then compared
chunk by chunk, by distributed minima and maxima, so no group of copies ever gathers in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.rows import WHITE, documents, map_batches, utf8, written

CHUNK = 1 << 12  # bytes hashed side by side
COMPARED = 1 << 16  # characters compared at a time
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003


def powers(prime: int, n: int) -> np.ndarray:
    """BASE^(n-1), ..., BASE, 1 modulo ``prime``."""
    out = [1]
    while len(out) < n:
        out.append(out[-1] * BASE % prime)
    return np.array(out[::-1], np.int64)


def combine(left: int, right: int, right_length: int, prime: int) -> int:
    """Fingerprint of two joined strings from theirs."""
    return (left * pow(BASE, right_length, prime) + right) % prime


class Fingerprint:
    """Polynomial fingerprints of byte strings modulo each of ``primes``."""

    def __init__(self, primes: tuple[int, ...] = PRIMES):
        self.primes = primes

    def start(self) -> None:
        self.tables = [powers(p, CHUNK) for p in self.primes]

    def of(self, text: bytes) -> list[int]:
        data = np.frombuffer(text, np.uint8)
        head = len(data) % CHUNK
        rows = data[head:].reshape(-1, CHUNK)
        out = []
        for prime, table in zip(self.primes, self.tables):
            value = int(data[:head].astype(np.int64) @ table[CHUNK - head :]) % prime
            for first in range(0, len(rows), 64):
                for chunk in rows[first : first + 64].astype(np.int64) @ table % prime:
                    value = combine(value, int(chunk), CHUNK, prime)
            out.append(value)
        return out

    def __call__(self, batch: pa.RecordBatch) -> dict:
        texts = utf8(batch["text"])
        out = {name: batch[name] for name in batch.schema.names if name != "text"}
        return out | {"n_bytes": [len(t) for t in texts], "fingerprint": [self.of(t) for t in texts]}


def normalised(text: str = "text") -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE, " ")


def exact_duplicates(docs: DataFrame, extra: dict[str, Column] | None = None, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Rows with equal normalised texts form a group, of which the smallest ``doc_id`` is kept. Null
    and empty texts are equal. A repeated row counts in its group and gets the same answer as its
    twin. ``extra`` adds string columns computed from the normalised ``text``.
    """
    extra = extra or {}
    texts = docs.select("doc_id", normalised().alias("text"))
    added = "".join(f", {name} string" for name in extra)
    prints = written(
        map_batches(
            texts.select("doc_id", *(c.alias(name) for name, c in extra.items()), "text"),
            Fingerprint(primes),
            f"doc_id long{added}, n_bytes long, fingerprint array<long>",
        ),
        "fingerprints",
    )
    key = ["fingerprint", "n_bytes"]
    groups = prints.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = written(groups.where("group_size > 1"), "equal-fingerprints")

    members = prints.join(groups.select(*key), key).select("doc_id", *key)
    n_chunks = F.greatest(F.lit(1), F.ceil(F.length("text") / COMPARED)).cast("int")
    chunks = (
        texts.join(members.dropDuplicates(["doc_id", *key]).hint("shuffle_hash"), "doc_id")
        .where(F.octet_length("text") == F.col("n_bytes"))
        .select("doc_id", *key, "text", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk"))
        .withColumn("text", F.substring("text", F.col("chunk") * COMPARED + 1, F.lit(COMPARED)))
    )
    compared = chunks.groupBy(*key, "chunk").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    differing = written(compared.where("low != high").select(*key).distinct(), "unequal-texts")

    result = prints.join(groups, key, "left").select(
        "doc_id",
        *key,
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        *extra,
    )
    if not differing.isEmpty():
        result = _split_by_content(result, chunks.join(differing, key), key, extra)
    return result.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), *extra)


def _split_by_content(result: DataFrame, chunks: DataFrame, key: list[str], extra: dict) -> DataFrame:
    """Regroup the rows whose fingerprints agree though their texts don't.

    Each distinct content of a chunk is named by the smallest document that has it, so two texts
    are equal exactly when their lists of names are.
    """
    names = chunks.groupBy(*key, "chunk", "text").agg(F.min("doc_id").alias("name"))
    named = chunks.join(names, [*key, "chunk", "text"]).select("doc_id", *key, F.struct("chunk", "name").alias("part"))
    contents = named.groupBy("doc_id", *key).agg(F.sort_array(F.collect_set("part")).alias("content"))
    rows = result.join(contents, ["doc_id", *key], "left")
    again = rows.where("content is not null").groupBy(*key, "content").agg(F.min("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    return rows.join(again, [*key, "content"], "left").select(
        "doc_id",
        F.coalesce("_keep", "keep_id").alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        *extra,
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies, which copy stays, and the digest of each normalised text."""
    return exact_duplicates(documents(spark, tables_dir), {"text_sha256": F.sha2("text", 256)})
