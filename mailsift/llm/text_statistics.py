"""Statistics of whole texts as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.rows import WHITE, WORD

SYMBOLS = r"[#*$%&|<>]"


def _removed(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` the single-character ``pattern`` matches."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _next(items: Column, step: int) -> Column:
    return F.slice(items, step + 1, F.greatest(F.lit(0), F.size(items) - step))


def text_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    """``doc_id``, the columns ``kept`` and the statistics of each row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty, and an empty text has zeros throughout.

    ``n_repeat_words`` counts words inside windows of three words that occur twice or more. Sorting
    hashes of the windows with their places puts equal ones side by side. Each then covers three
    words, less what the next such window covers too. Steps are columns of their own, since an
    expression written into several others is computed again in each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", *kept, text.alias("text"), F.array_remove(F.split(text, WHITE), "").alias("words"))
    pairs = F.zip_with("words", _next(F.col("words"), 1), lambda a, b: F.xxhash64(a, b))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    rows = rows.withColumn("pairs", pairs).withColumn("lines", lines)
    triples = F.zip_with("pairs", _next(F.col("words"), 2), lambda pair, c: F.xxhash64(pair, c))
    rows = rows.withColumn("windows", F.slice(triples, 1, F.greatest(F.lit(0), F.size("words") - 2)))
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("placed", F.when(repeats, placed))
    # The place of a window if it equals the one before or after it in the sorted list.
    same = F.zip_with("placed", _next(F.col("placed"), 1), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
    rows = rows.withColumn("same", same)
    again = F.filter(
        F.transform("placed", lambda w, k: F.when(F.get("same", k) | F.coalesce(F.get("same", k - 1), F.lit(False)), w["i"])),
        lambda i: i.isNotNull(),
    )
    rows = rows.withColumn("again", F.array_sort(again))
    covered = F.zip_with("again", _next(F.col("again"), 1), lambda i, j: F.least(F.lit(3), F.coalesce(j - i, F.lit(3))))
    return rows.select(
        "doc_id",
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _removed(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"),
        _removed(F.col("text"), "[A-Z]").cast("long").alias("n_capitals"),
        _removed(F.col("text"), "[0-9]").cast("long").alias("n_digits"),
        _removed(F.col("text"), "[.!?]").cast("long").alias("n_stops"),
    )
