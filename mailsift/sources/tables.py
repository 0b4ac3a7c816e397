"""Explicit schemas of the input tables and a reader that applies them (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIL_RAW = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
LABEL_INDEX = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
WORD_LISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("word", T.StringType()),
    ]
)
MODEL_TERMS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("term", T.StringType()),
    ]
)
MODEL_LINES = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)
LABELS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("toxic", T.IntegerType()),
    ]
)
PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

SCHEMAS = {
    "mail_raw": MAIL_RAW,
    "label_index": LABEL_INDEX,
    "word_lists": WORD_LISTS,
    "model_terms": MODEL_TERMS,
    "model_lines": MODEL_LINES,
    "documents": DOCUMENTS,
    "labels": LABELS,
    "pages": PAGES,
}

# Stored documents: one row per message id.
DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
