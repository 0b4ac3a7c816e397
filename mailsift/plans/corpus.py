"""Shared tables of one corpus folder: stored documents, term counts, vocabulary and catalogs.

Every job of the package starts from the stored documents of :mod:`mailsift.plans.ingest`. Tables
that several jobs reuse within one Spark application (term counts, the vocabulary, the catalogs) are
materialised once in the shared checkpoint folder, which also cuts their lineage, so a lost executor
recomputes from the materialised copy rather than from the raw mail.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import features as fx
from mailsift.operators import lexicon as lx
from mailsift.plans.ingest import corpus_documents, corpus_errors, corpus_store
from mailsift.session import freeze
from mailsift.sources.tables import read_table

_CACHE: dict[tuple[str, str, str], DataFrame] = {}
_LOCK = threading.Lock()


def derived(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build`` returns, materialised once per application and state of the store."""
    key = (spark.sparkContext.applicationId, corpus_store(spark, tables_dir), name)
    with _LOCK:
        df = _CACHE.get(key)
    if df is None:
        df = freeze(build())
        with _LOCK:
            _CACHE[key] = df
    return df


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, label, split, text)``: one stored document per message id."""
    return corpus_documents(spark, tables_dir)


def errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, reason, message)``: messages that could not be read or parsed."""
    return corpus_errors(spark, tables_dir)


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, term, tf)`` of the stored documents, materialised once per application."""
    return derived(spark, tables_dir, "tf", lambda: fx.term_frequencies(documents(spark, tables_dir)))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(feature_id, term)`` of every stored term, materialised once per application."""
    return derived(spark, tables_dir, "vocab", lambda: fx.vocabulary(documents(spark, tables_dir)))


def catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(split, row_no, doc_id, y)`` of the labelled documents, materialised once per application."""
    return derived(spark, tables_dir, "catalog", lambda: fx.split_catalogs(documents(spark, tables_dir)))


def word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_lists")


def model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_lines")


def model_terms(spark: SparkSession, tables_dir: str, model_name: str = "unigram") -> DataFrame:
    """``(feature_id, term)`` of a model's term list (line number = feature id)."""
    rows = read_table(spark, tables_dir, "model_terms").where(F.col("model_name") == model_name)
    return rows.dropDuplicates(["line_no"]).select(F.col("line_no").cast("int").alias("feature_id"), "term")


def keyword_lexicon(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """``(feature_id, word, term)`` of a keyword list, materialised once per application."""
    return derived(spark, tables_dir, f"lexicon:{list_name}", lambda: lx.lexicon(word_lists(spark, tables_dir), list_name))


def vocabulary_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary as a lexicon: ``word = term``."""
    return vocabulary(spark, tables_dir).select("feature_id", F.col("term").alias("word"), "term")


def lexicon_of(spark: SparkSession, tables_dir: str, lexicon: str = "manual") -> DataFrame:
    """A keyword list by name, or the corpus vocabulary for ``'vocabulary'``."""
    if lexicon == "vocabulary":
        return vocabulary_lexicon(spark, tables_dir)
    return keyword_lexicon(spark, tables_dir, lexicon)


def features(spark: SparkSession, tables_dir: str, lexicon: str = "manual") -> DataFrame:
    """Sparse feature rows ``(doc_id, y, split, entries)`` of every stored document over a lexicon.

    For a keyword list, only its terms are counted; for the vocabulary, all are.
    """

    def build() -> DataFrame:
        counts = term_frequencies(spark, tables_dir) if lexicon == "vocabulary" else None
        return fx.feature_matrix(documents(spark, tables_dir), lexicon_of(spark, tables_dir, lexicon), counts)

    return derived(spark, tables_dir, f"features:{lexicon}", build)


def lexicon_size(lex: DataFrame) -> int:
    """Number of features of a lexicon: its largest feature id."""
    return int(lex.agg(F.max("feature_id")).first()[0] or 0)
