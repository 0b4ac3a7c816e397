"""Turns raw documents into packed training sequences.

Each stage works on what the one before it kept, and returns the columns of ``documents``, except the
last, which returns the packed pieces. Stages are written to the shared checkpoint folder in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import exact_duplicates, language, near_duplicates, packing, secrets
from mailsift.llm.rows import documents, tokenizer_file, written
from mailsift.session import broadcast_if_small
from mailsift.sources.listing import has_row_numbers, with_row_numbers


# A text of some length in which no language reaches this share of the probability is in none of them.
# Short texts say too little to be dropped for it.
LEAST_SCORE = 0.45
SHORT_TEXT = 64  # characters


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row as ``doc_id``, and the whole row as ``row``.

    Stages judge rows by this number. So rows with the same id, or without one, are judged each on their own.
    """
    stored = docs if has_row_numbers(docs) else written(docs, "documents")
    rows = with_row_numbers(stored, "_number")
    return rows.select(F.col("_number").alias("doc_id"), "text", "lang", F.struct(*docs.columns).alias("row"))


def without(rows: DataFrame, rejected: DataFrame, unless: Column | None = None) -> DataFrame:
    """The whole rows of ``numbered`` ones, without those whose number is in ``rejected``; rows that meet ``unless`` stay."""
    judged = rows if unless is None else rows.where(~unless)
    kept = judged.join(broadcast_if_small(written(rejected.select("doc_id"), "rejected")), "doc_id", "left_anti")
    return (kept if unless is None else kept.unionByName(rows.where(unless))).select("row.*")


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letter, or are in none of the languages that ``docs`` name.

    The network learns from rows with a language and reads every whole text. Without any such row there
    is nothing to learn, so texts with a letter stay. Repeated rows share their fate.
    """
    rows = numbered(docs)
    model = language.fit(rows)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    too_short = F.length("text") < SHORT_TEXT if model.languages else F.lit(True)
    # A text without a letter has the score 0.
    return without(rows, language.identify_languages(rows, model).where(F.col("score") < LEAST_SCORE), unless=has_letter & too_short)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are equal but for white space, keep the first row of the table.

    That holds for repeated rows too. Null and empty texts count as equal.
    """
    rows = numbered(docs)
    return without(rows, exact_duplicates.exact_duplicates(rows.select("doc_id", "text")).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar texts, keep the first row of the table. Texts without a word are similar to none."""
    rows = numbered(docs)
    return without(rows, near_duplicates.near_duplicates(rows.select("doc_id", "text")).where("doc_id != component_id"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in a text by its kind in brackets; every row stays, and a null text stays null."""
    found = secrets.find_secrets(docs)
    text = secrets.masked(F.col("text"), F.col("secrets"))
    masked = found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 1024 tokens, mixed by source; repeated rows are packed once each."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", in_known_languages),
    ("copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
