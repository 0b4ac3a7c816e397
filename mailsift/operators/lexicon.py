"""Keyword lists and lexicons: reading, stemming, cleaning, de-duplicating and growing them.

A lexicon is a table ``(feature_id, word, term)``: the position of a line is its feature id, the
line as written is the word, and the term is what documents are matched on (the Porter stem of the
whole line). Keyword lists are small and of fixed size; every step here is still a DataFrame job,
so a list of any length (a mined vocabulary, say) goes through the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.numbering import number_rows
from mailsift.functions.stemming import stem_word


def read_word_list(word_lists: DataFrame, list_name: str = "manual") -> DataFrame:
    """The lines of one keyword list as ``(feature_id, word)``; blanks and repeats keep their place.

    ``feature_id`` is the line number from 1; the word is kept exactly as written.
    """
    rows = word_lists.where(F.col("list_name") == list_name).dropDuplicates(["line_no"])
    return rows.select(F.col("line_no").cast("int").alias("feature_id"), "word")


def stem_word_list(words: DataFrame) -> DataFrame:
    """Add ``term``: the stem of each whole line, not lower-cased, trimmed or split.

    Lines with a capital letter, a space or a tab therefore never equal a document token, and two
    lines with one stem share a term (each keeps its own feature id).
    """
    return words.withColumn("term", stem_word(F.col("word")))


def lexicon(word_lists: DataFrame, list_name: str = "manual") -> DataFrame:
    """``(feature_id, word, term)`` of a keyword list, as used to match documents."""
    return stem_word_list(read_word_list(word_lists, list_name))


def _strip_controls(c):
    # Java's String.trim(): strip leading and trailing code points up to U+0020.
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def clean_word_list(words: DataFrame) -> DataFrame:
    """Lower-case, strip outer white space and control characters, then delete every ``%``; keep each value once.

    The order of the steps matters: ``'% off'`` becomes ``' off'``. ``feature_id`` numbers the
    distinct values from 1 in ascending code-point order; the empty string is a value.
    """
    cleaned = words.select(F.regexp_replace(_strip_controls(F.lower("word")), "%", "").alias("word")).distinct()
    return number_rows(cleaned, ["word"], name="feature_id").select(F.col("feature_id").cast("int"), "word")


def dedupe_word_list(words: DataFrame) -> DataFrame:
    """Drop exact repeats of a word, keeping the position of its first line, and renumber from 1.

    Words are compared exactly (case, spaces and Unicode matter). Running it on its own output
    changes nothing.
    """
    first = words.groupBy("word").agg(F.min("feature_id").alias("first_seen"))
    return number_rows(first, ["first_seen"], name="feature_id").select(F.col("feature_id").cast("int"), "word")


def expand_word_list(seed: DataFrame, mined: DataFrame, n: int = 30) -> DataFrame:
    """Append the ``n`` strongest mined terms to a seed lexicon, without repeating a word.

    ``seed`` is ``(feature_id, word, term)``; ``mined`` is a ranked term list ``(rank, term)``
    (see :func:`mailsift.operators.models.rank_terms`). Mined rows with no term are skipped; the
    first ``n`` others enter with ``word = term = `` the mined term, which is not stemmed again.
    A row whose word equals an earlier row's word is dropped, and ``feature_id`` renumbers the rest.
    """
    top = mined.where(F.col("term").isNotNull()).orderBy("rank").limit(n)
    rows = seed.select(
        F.lit(0).alias("part"), F.col("feature_id").cast("long").alias("pos"), "word", "term", F.lit("seed").alias("source")
    ).unionByName(
        top.select(
            F.lit(1).alias("part"),
            F.col("rank").cast("long").alias("pos"),
            F.col("term").alias("word"),
            F.col("term"),
            F.lit("mined").alias("source"),
        )
    )
    first = Window.partitionBy("word").orderBy("part", "pos")
    kept = rows.withColumn("_k", F.row_number().over(first)).where(F.col("_k") == 1)
    out = number_rows(kept, ["part", "pos"], name="feature_id")
    return out.select(F.col("feature_id").cast("int"), "word", "term", "source")


def stop_terms(word_lists: DataFrame, list_name: str | None = "stop") -> DataFrame | None:
    """Distinct stems of a stop-word list, or None when no list is given."""
    if list_name is None:
        return None
    return lexicon(word_lists, list_name).select("term").distinct()
