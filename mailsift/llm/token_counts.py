"""Token counts of documents through a stored cache keyed by content and tokenizer version.

Texts are hashed in the JVM. Only texts whose digest the cache lacks are encoded, each distinct one
once, and their counts are appended, so a second run over a grown corpus encodes the new texts only.
"""

from __future__ import annotations

import hashlib
from importlib.metadata import version as installed

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.rows import documents, map_batches, tokenizer_file, written
from mailsift.llm.vocab import TokenCounter
from mailsift.session import join_counted, new_work_dir

CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """Identifies a vocabulary file and the library version that applies it."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as f:
        return hashlib.sha256(f.read() + f"{library} {installed(library)}".encode()).hexdigest()


class _Count:
    def __init__(self, path: str):
        self.path = path

    def start(self) -> None:
        self.counter = TokenCounter(self.path)

    def __call__(self, batch: pa.RecordBatch) -> dict:
        return {
            "content_digest": batch["content_digest"],
            "n_tokens": [self.counter.count(text.as_py()) for text in batch["text"]],
        }


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    ``cache`` is a folder of Parquet files that this function creates and appends to. The
    content is normalised only in that a null text counts as an empty one, because any further
    normalisation could change a count. Repeated rows and equal texts share one cache entry, and
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    version = tokenizer_digest(tokenizer)
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content_digest"))

    def stored() -> DataFrame:
        entries = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_digest") == version)
        return entries.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))

    sizes = written(hashed.select("doc_id", "content_digest", F.octet_length("text").cast("long").alias("n_bytes")), "content-digests")
    copies = sizes.groupBy("content_digest").agg(F.min("doc_id").alias("_first_id"), F.count(F.lit(1)).alias("_copies"))
    copies = written(copies, "distinct-contents")
    missing = copies.join(stored(), "content_digest", "left_anti").select(F.col("content_digest").alias("_missing"), "_first_id")
    # A text may have only rows without an id.
    same = (F.col("content_digest") == F.col("_missing")) & F.col("doc_id").eqNullSafe(F.col("_first_id"))
    texts = hashed.join(missing.hint("shuffle_hash"), same, "left_semi")
    counted = map_batches(texts.select("content_digest", "text"), _Count(tokenizer), "content_digest binary, n_tokens long")
    counted = counted.dropDuplicates(["content_digest"])
    counted.select("content_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache)
    known = copies.select("content_digest", "_copies").join(stored(), "content_digest")
    return join_counted(sizes, known, ["content_digest"], "_copies").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a 512-token context."""
    counts = count_tokens(
        documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), new_work_dir(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
