"""Byte-level BPE ids of whole texts, and the exact bytes back from ids."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.rows import documents, map_batches, tokenizer_file
from mailsift.llm.vocab import IdEncoder, byte_bpe_encoding

# Texts are encoded in stretches of about this many characters.
STRETCH = 20_000

# A word character followed by a plain space or line end: no match of the split pattern crosses it.
_SAFE_CUT = re.compile(r"(?<=\w)(?=[ \n])")


def stretches(text: str, size: int = STRETCH) -> list[str]:
    """Cut a long text at safe boundaries, so that encoding its parts equals encoding the whole.

    A stretch without any safe boundary stays whole, however long it is.
    """
    parts, start = [], 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


class _Encode:
    def __init__(self, ranks: str):
        self.ranks = ranks

    def start(self) -> None:
        self.encoder = IdEncoder(self.ranks)

    def __call__(self, batch: pa.RecordBatch) -> dict:
        ids = [b"".join(map(self.encoder.ids, stretches(text.as_py() or ""))) for text in batch["text"]]
        ends = np.cumsum([0, *map(len, ids)]) // self.encoder.width
        values = np.frombuffer(b"".join(ids), f"<u{self.encoder.width}").astype("int32")
        return {"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(ends.astype("int32"), values)}


class _Decode:
    def __init__(self, ranks: str):
        self.ranks = ranks

    def start(self) -> None:
        self.encoding = byte_bpe_encoding(self.ranks)

    def __call__(self, batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": batch["ids"],
            "bytes": [self.encoding.decode_bytes(ids.values.tolist() if ids.is_valid else []) for ids in batch["ids"]],
        }


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (``doc_id``, ``text``) by a local rank file.

    A null or empty text gives an empty list. Strings that look like special tokens are plain text.
    """
    return map_batches(docs.select("doc_id", "text"), _Encode(ranks), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``bytes``, the raw bytes of each row's ``ids`` (null: none); they need not be valid UTF-8."""
    return map_batches(encoded.select("doc_id", "ids"), _Decode(ranks), "doc_id long, ids array<int>, bytes binary")


def document_byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return decode_ids(encode_texts(documents(spark, tables_dir), ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
