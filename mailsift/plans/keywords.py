"""Jobs over keyword lists: read, stem, clean, de-duplicate, write and grow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import lexicon as lx
from mailsift.operators import models as md
from mailsift.plans import corpus
from mailsift.session import new_work_dir
from mailsift.sources.textfiles import read_lines, write_lines


def read_word_list(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """A keyword list numbered from 1; blanks and repeats keep their place."""
    return lx.read_word_list(corpus.word_lists(spark, tables_dir), list_name)


def stem_word_list(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """Each keyword-list line with the stem of the whole line, the term it is matched by."""
    return corpus.keyword_lexicon(spark, tables_dir, list_name)


def clean_word_list(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """A keyword list normalised by case, outer white space and ``%``, each value once."""
    return lx.clean_word_list(lx.read_word_list(corpus.word_lists(spark, tables_dir), list_name))


def save_word_lists(lists: DataFrame, path: str) -> None:
    """Write ``(list_name, feature_id, word)`` as one ordered text folder per list."""
    write_lines(lists.withColumnRenamed("word", "line"), path, ["feature_id"], partition_by=["list_name"])


def load_word_lists(spark: SparkSession, path: str) -> DataFrame:
    """``(list_name, line_no, word)`` read back from :func:`save_word_lists` output, numbered per list."""
    return read_lines(spark, path, group_by=["list_name"]).select(
        "list_name", F.col("line_no").cast("int"), F.col("line").alias("word")
    )


def write_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword list written as text in order, then read back with its line numbers."""
    lists = corpus.word_lists(spark, tables_dir).dropDuplicates(["list_name", "line_no"]).select(
        "list_name", F.col("line_no").alias("feature_id"), "word"
    )
    path = new_work_dir(spark, "word_lists")
    save_word_lists(lists, path)
    return load_word_lists(spark, path)


def dedupe_appended_list(spark: SparkSession, tables_dir: str, list_name: str = "appended") -> DataFrame:
    """A keyword list with repeated words removed, first-seen order kept, rewritten as text."""
    deduped = lx.dedupe_word_list(lx.read_word_list(corpus.word_lists(spark, tables_dir), list_name))
    write_lines(deduped.withColumnRenamed("word", "line"), new_work_dir(spark, "deduped"), ["feature_id"])
    return deduped


def expand_word_list(
    spark: SparkSession, tables_dir: str, list_name: str = "seed", model_name: str = "unigram", n: int = 30
) -> DataFrame:
    """A seed keyword list with the ``n`` strongest terms of a saved unigram model appended."""
    seed = corpus.keyword_lexicon(spark, tables_dir, list_name)
    weights = md.read_weights(corpus.model_lines(spark, tables_dir)).where(F.col("model_name") == model_name)
    named = md.name_weights(weights, corpus.model_terms(spark, tables_dir, model_name))
    mined = md.rank_terms(named.where(F.col("term").isNotNull()), n)
    return lx.expand_word_list(seed, mined, n)


# DuckDB statements of what some of these jobs return, over the input tables as views of the same
# names; the tests compare the jobs with them.

MANUAL_LIST_LINES_SQL = r"""
SELECT DISTINCT CAST(line_no AS INTEGER) AS feature_id, word FROM word_lists WHERE list_name = 'manual'
"""

CLEANED_MANUAL_LIST_SQL = r"""
WITH c AS (
    SELECT DISTINCT replace(regexp_replace(lower(word), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%', '') AS word
    FROM word_lists WHERE list_name = 'manual'
)
SELECT CAST(row_number() OVER (ORDER BY word) AS INTEGER) AS feature_id, word FROM c
"""

DEDUPED_APPENDED_LIST_SQL = r"""
WITH f AS (SELECT word, min(line_no) AS first_seen FROM word_lists WHERE list_name = 'appended' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY first_seen) AS INTEGER) AS feature_id, word FROM f
"""

ALL_LIST_LINES_SQL = r"""
SELECT DISTINCT list_name, CAST(line_no AS INTEGER) AS line_no, word FROM word_lists
"""
