"""Mail files to message parts and cleaned, stemmed text.

``current_copies`` keeps one delivery per message id; ``extract_messages`` decodes those files with
the standard-library MIME parser, batch by batch through Arrow, without moving rows between
partitions; the remaining steps are built-in expressions plus the vectorised stemmer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions import text as tx
from mailsift.functions.mime import parse_message
from mailsift.functions.stemming import stem_clean_text
from mailsift.session import broadcast_if_small, freeze, limit_worker_batches, ship_package, small_batches

MISSING_FILE = "missing_file"
MISSING_FILE_MESSAGE = "the label index names this id but no mail file has it"

PARTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("plain", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
_PARTS_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("subject", pa.string()),
        ("html", pa.string()),
        ("plain", pa.string()),
        ("error", pa.string()),
        ("message", pa.string()),
    ]
)


def current_copies(raw: DataFrame) -> DataFrame:
    """``(doc_id, received_at, content)`` of each message's current copy: latest ``received_at``,
    then greatest content in byte order.

    A partial (map-side) maximum keeps one candidate per id and partition before the shuffle, so an
    id delivered many times costs no more shuffle than one delivered once. Only the two ordering
    fields travel in the aggregate.
    """
    best = F.max(F.struct("received_at", "content")).alias("best")
    return raw.groupBy("doc_id").agg(best).select(
        "doc_id", F.col("best.received_at").alias("received_at"), F.col("best.content").alias("content")
    )


# Deliveries of one message id that a task can be given together.
MOST_COPIES = 1000


def collapse_frequent_copies(raw: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``raw`` deliveries, with only the current copy of each id that was delivered more than ``most`` times.

    Such ids are found on the id column alone. Their copies are reduced where they lie, before any body
    is sent elsewhere, so later steps may gather all rows of an id in one task.
    """
    frequent = freeze(raw.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select("doc_id"))
    if frequent.isEmpty():
        return raw
    frequent = broadcast_if_small(frequent)
    many = raw.join(frequent, "doc_id", "left_semi")
    best = F.max(F.struct("received_at", "content", *(c for c in raw.columns if c not in ("doc_id", "received_at", "content")))).alias("best")
    last = many.groupBy("doc_id").agg(best).select(*(F.col("doc_id") if c == "doc_id" else F.col(f"best.{c}") for c in raw.columns))
    return raw.join(frequent, "doc_id", "left_anti").select(*raw.columns).unionByName(last)


def _parse_batches(batches: Iterator[pa.RecordBatch], keep: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids = batch.column("doc_id")
        contents = batch.column("content").to_pylist()
        cols: list[list] = [[], [], [], [], []]
        for content in contents:
            for col, value in zip(cols, parse_message(content)):
                col.append(value)
        arrays = [ids, *(pa.array(c, pa.string()) for c in cols), *(batch.column(k) for k in keep)]
        names = [*_PARTS_ARROW.names, *keep]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def extract_messages(copies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode ``(doc_id, content)`` rows into subject, first HTML body, first plain body and error.

    Columns named in ``keep`` pass through unchanged, so a caller can carry a label or flag through
    the decoder without joining again afterwards (which would shuffle the decoded text).
    """
    ship_package(copies.sparkSession)
    limit_worker_batches(copies.sparkSession)
    schema = T.StructType([*PARTS.fields, *(copies.schema[k] for k in keep)])
    return copies.select("doc_id", "content", *keep).mapInArrow(lambda it: _parse_batches(it, keep), schema)


def parts_text(parts: DataFrame, missing_subject: str = "null") -> DataFrame:
    """``(doc_id, text)`` for parsed messages: subject, HTML body text and plain text joined by newlines."""
    return parts.where(F.col("error").isNull()).select(
        "doc_id", tx.assemble_text(F.col("subject"), F.col("html"), F.col("plain"), missing_subject).alias("text")
    )


def stemmed_text(text: F.Column) -> F.Column:
    """Clean, tokenise (with the end marker) and stem a raw text into stored document text."""
    return stem_clean_text(tx.normalize_text(text))


def relabelled(docs: DataFrame, new_labels: DataFrame, test_pct: int = 20, seed: int = 42) -> DataFrame:
    """The stored documents that ``new_labels`` (``doc_id``, ``label``) name, under their new labels.

    Text, split and errors stay. ``new_labels`` come from label index lines after those that the store was built with, so a
    new label always wins. An id that isn't stored has no file: it gets empty text and the split of its id.
    """
    joined = new_labels.select("doc_id", "label").join(docs.drop("label").withColumn("_stored", F.lit(True)), "doc_id", "left")
    no_file = F.col("_stored").isNull()
    return joined.select(
        "doc_id",
        "label",
        F.coalesce("split", tx.split_of(F.col("doc_id"), test_pct, seed)).alias("split"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.when(no_file, F.lit(MISSING_FILE)).otherwise(F.col("reason")).alias("reason"),
        F.when(no_file, F.lit(MISSING_FILE_MESSAGE)).otherwise(F.col("message")).alias("message"),
    )
