"""Packing documents into training sequences by a deficit round-robin over their sources.

Every source is a queue of documents. In each round a source is granted a quantum, its target share
of a window of tokens, and sends documents while it has credit; what a document takes beyond the
credit is a deficit that the following rounds make up for. The round in which a document leaves its
queue therefore follows from the tokens ahead of it in the queue alone: ``tokens ahead div quantum``.
So the schedule needs no scheduler task. Two distributed running sums, one per source and one over
the whole schedule, give every document its place, and deficits carry over windows and partitions
exactly. Sequences are cut from that one stream of tokens, without gaps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.llm.rows import documents, map_batches, tokenizer_file, written
from mailsift.llm.vocab import IdEncoder
from mailsift.session import join_counted

# Tokens in which the sources' target shares hold, up to one document per source.
WINDOW_TOKENS = 1 << 18

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "source string, window long, ids binary"
)


def running_total(df: DataFrame, order_by: Sequence[str], value: str, name: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the earlier rows of the group, in a distributed way.

    Rows are range-partitioned and summed inside their partition; one row per partition and group
    carries the sums over. ``order_by`` must order a group's rows totally.
    """
    ranged = df.repartitionByRange(*group_by, *order_by).withColumn("_part", F.spark_partition_id())
    ranged = written(ranged, "running-total")
    inside = Window.partitionBy("_part", *group_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part", *group_by).agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    parts = parts.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    return (
        join_counted(ranged, parts, ["_part", *group_by], "_rows")
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_part", "_before")
    )


def schedule(sizes: DataFrame, shares: Mapping[str, float] | None = None, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Add ``window`` and ``position``, each document's place in the mixed stream of tokens.

    ``sizes`` has ``row_id`` (unique), ``source`` (never null) and ``n_tokens``. ``shares`` are the
    target token proportions by source; a source without one, or all if None, takes its own share
    of the corpus, so that all queues run dry together. Queues that run dry earlier leave their
    part of later windows to the others. Every document is scheduled.
    """
    totals = sizes.groupBy("source").agg(F.sum("n_tokens").alias("_of_source"), F.count(F.lit(1)).alias("_rows"))
    everything = totals.agg(F.sum("_of_source").alias("_all"))
    share = F.col("_of_source") / F.col("_all")
    for source, wanted in (shares or {}).items():
        share = F.when(F.col("source") == source, F.lit(float(wanted))).otherwise(share)
    quanta = totals.join(F.broadcast(everything)).select("source", F.greatest(F.lit(1.0), share * window_tokens).alias("_quantum"), "_rows")
    queued = running_total(sizes, ["row_id"], "n_tokens", "_ahead", ["source"])
    rounds = join_counted(queued, quanta, ["source"], "_rows").withColumn("window", F.floor(F.col("_ahead") / F.col("_quantum")))
    return running_total(
        rounds.select("row_id", "source", "n_tokens", "window"), ["window", "source", "row_id"], "n_tokens", "position"
    )


class _Encode:
    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id

    def start(self) -> None:
        self.encoder = IdEncoder(self.tokenizer)
        self.end = self.end_id.to_bytes(self.encoder.width, "little")

    def __call__(self, batch: pa.RecordBatch) -> dict:
        ids = [self.encoder.ids(text.as_py()) + self.end for text in batch["text"]]
        return {
            "doc_id": batch["doc_id"],
            "source": batch["source"],
            "n_tokens": [len(x) // self.encoder.width for x in ids],
            "width": [self.encoder.width] * len(ids),
            "ids": ids,
        }


def sequence_borders(total: int, length: int) -> list[int]:
    """Where the last, incomplete sequence is cut: into powers of two, largest first, so none needs padding."""
    at, rest, borders = total - total % length, total % length, []
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            borders.append(at)
            at += 1 << bit
    return borders


class _Cut:
    """Cut documents where sequences begin; ``length`` must be a power of two."""

    def __init__(self, total: int, length: int):
        self.length = length
        self.tail = sequence_borders(total, length)
        self.full = total // length

    def sequence(self, at: int) -> tuple[int, int, int]:
        """Number, first position and end of the sequence that holds position ``at``."""
        if at < self.full * self.length:
            n = at // self.length
            return n, n * self.length, (n + 1) * self.length
        k = max(i for i, first in enumerate(self.tail) if first <= at)
        return self.full + k, self.tail[k], self.tail[k + 1] if k + 1 < len(self.tail) else 1 << 62

    def __call__(self, batch: pa.RecordBatch) -> dict:
        import numpy as np

        out: dict[str, list] = {name.split()[0]: [] for name in PIECES.split(", ")}
        for doc_id, source, window, position, n, width, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "source", "window", "position", "n_tokens", "width", "ids"))):
            wide = ids if width == 4 else np.frombuffer(ids, "<u2").astype("<u4").tobytes()
            start = 0
            while start < n:
                number, first, end = self.sequence(position + start)
                size = min(n - start, end - position - start)
                row = (doc_id, start, size, n, number, position + start - first, source, window, wide[4 * start : 4 * (start + size)])
                for column, value in zip(out.values(), row):
                    column.append(value)
                start += size
        return out


def pack(
    docs: DataFrame,
    tokenizer: str,
    length: int = 1024,
    end_id: int = 0,
    shares: Mapping[str, float] | None = None,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``, ``source``) into sequences of ``length`` tokens.

    One row per piece of a document: its place in the document (``start``, ``length``,
    ``doc_tokens``) and in its sequence (``sequence_id``, ``offset``), and its ``ids`` as
    little-endian unsigned 32-bit integers. Each text is followed by ``end_id``; a null or empty
    text is that id alone. Rows without a source form a queue of their own, repeated rows are
    packed once each, and an empty table gives no pieces. All sequences are full, except that the
    last tokens of all fill a few sequences of smaller powers of two.
    """
    source = F.coalesce(F.col("source"), F.lit(""))
    encoded = map_batches(
        docs.select("doc_id", source.alias("source"), "text"),
        _Encode(tokenizer, end_id),
        "doc_id long, source string, n_tokens long, width int, ids binary",
    )
    # The written numbers identify rows for good, whatever the documents' ids are.
    encoded = written(encoded.withColumn("row_id", F.monotonically_increasing_id()), "encoded")
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    places = schedule(encoded.select("row_id", "source", "n_tokens"), shares, window_tokens)
    placed = encoded.join(places.select("row_id", "window", "position").hint("shuffle_hash"), "row_id")
    return map_batches(placed, _Cut(total, length), PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, mixed by source; a checksum of each piece's ids."""
    pieces = pack(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source", "window"
    )
