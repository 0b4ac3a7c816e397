"""Sources for the mail corpus: message files and the label index.

The label index has one line per message, ``<label> ../data/inmail.<id>``. Lines are validated with
built-in expressions; invalid ones are kept aside as rejects instead of aborting the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.sources.listing import listed_files, one_name
from mailsift.sources.tables import read_table

INDEX_SEPARATOR = "../data/inmail."
_SEPARATOR_RE = r"\.\./data/inmail\."


def message_files(raw: DataFrame) -> DataFrame:
    """Delivered files with ``doc_id`` from the file name, keeping the stored id as ``file_id``.

    The id in the file name is authoritative; the stored id stands in when the path has none. The
    two are equal by the table's contract, and ``file_id`` is a plain column, so range filters on
    it reach the Parquet scan (min/max statistics) where a filter on the derived id could not.
    """
    return raw.select(
        F.coalesce(message_ids(F.col("path")), F.col("doc_id")).alias("doc_id"),
        F.col("doc_id").alias("file_id"),
        "path",
        "received_at",
        "length",
        "content",
    )


def scan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered mail file (repeats and empty files included) with its id taken from the path.

    The id is the decimal number after the last ``inmail.`` of the path.
    """
    return message_files(read_table(spark, tables_dir, "mail_raw")).drop("file_id")


def mail_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files ``inmail.<id>`` anywhere under ``folder``, with the columns of the ``mail_raw`` table.

    A file counts as received when it was last changed; its recipient isn't known. Of an empty file the
    time isn't known either, so any other copy of the same message comes before it.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "inmail.*").load(folder)
    full = files.select(
        "path",
        F.col("modificationTime").alias("received_at"),
        F.lit(None).cast("string").alias("recipient"),
        "length",
        "content",
    )
    read = files.select(one_name(F.col("_metadata.file_path")).alias("file_path"))
    empty = listed_files(files).join(read, "file_path", "left_anti").select(
        F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))).alias("path"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("recipient"),
        F.lit(0).cast("long").alias("length"),
        F.lit(b"").alias("content"),
    )
    found = full.unionByName(empty).select(message_ids(F.col("path")).alias("doc_id"), "*")
    return found.where(F.col("doc_id").isNotNull())


def message_ids(path: Column) -> Column:
    """Message id from a file path: the digits after the last ``inmail.``."""
    return F.regexp_extract(path, r"inmail\.([0-9]+)$", 1).try_cast("long")


def _parsed_index(label_index: DataFrame) -> DataFrame:
    squeezed = F.regexp_replace("line", " ", "")
    pieces = F.split(squeezed, _SEPARATOR_RE, -1)
    id_text = F.try_element_at(pieces, F.lit(2))
    ok = (F.size(pieces) == 2) & id_text.rlike(r"\A[0-9]+\z")
    return label_index.select(
        "line_no",
        "line",
        F.when(ok, F.try_element_at(pieces, F.lit(1))).alias("label"),
        F.when(ok, id_text.try_cast("long")).alias("doc_id"),
    )


def parse_label_lines(label_index: DataFrame) -> DataFrame:
    """Every label index line with ``label`` and ``doc_id`` parsed, both null for an invalid line."""
    return _parsed_index(label_index)


def label_lines(label_index: DataFrame) -> DataFrame:
    """Valid label index lines as ``(line_no, doc_id, label)``.

    A line is valid when, with every space (U+0020) deleted, it splits at the literal
    ``../data/inmail.`` into exactly two pieces and the second is one or more ASCII digits. The
    label is the first piece as it stands (``SPAM`` or ``spam<TAB>`` are not ``spam``).
    """
    return _parsed_index(label_index).where(F.col("doc_id").isNotNull()).select("line_no", "doc_id", "label")


def read_label_index(label_index: DataFrame) -> DataFrame:
    """One ``(doc_id, label)`` per message id: the valid line with the largest ``line_no`` wins."""
    return (
        label_lines(label_index)
        .groupBy("doc_id")
        .agg(F.max_by("label", "line_no").alias("label"))
    )


def label_index_rejects(label_index: DataFrame) -> DataFrame:
    """Lines that are not valid label index lines, unchanged, as ``(line_no, line)``."""
    return _parsed_index(label_index).where(F.col("doc_id").isNull()).select("line_no", "line")
