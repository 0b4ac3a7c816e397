"""Stored documents to term counts, vocabularies, sparse feature rows and split catalogs.

Term counts are an explode of each document's tokens and a grouped count whose map-side partial
aggregation finishes each document's counts before the shuffle. Matching against a lexicon is an equality join on ``term``: a keyword
list is broadcast after its size is checked. Of a vocabulary-sized lexicon only the most common terms
are, such as the ``$`` marker that every document has, and the others are joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.numbering import number_rows
from mailsift.functions.text import spam_class
from mailsift.session import broadcast_if_small, join_frequent, kept_apart


def term_frequencies(
    docs: DataFrame, stop_terms: DataFrame | None = None, keep_terms: DataFrame | None = None
) -> DataFrame:
    """``(doc_id, term, tf)``: raw count of each term in each document; empty documents give no rows.

    The tokens of a document sit in one row, so the partial (map-side) aggregation already yields
    the final count of each ``(doc_id, term)`` and the shuffle carries one row per distinct term of
    a document. With ``stop_terms`` (a ``term`` column), those terms are left out; the list is
    broadcast when its size allows. With ``keep_terms``, only those terms are counted: matching a
    short keyword list before the aggregation shrinks what is counted and shuffled to the matches
    (the optimizer does not move a join below an aggregate on its own).
    """
    tokens = docs.select("doc_id", F.explode(F.split(F.col("text"), " ")).alias("term")).where(F.col("term") != "")
    if keep_terms is not None:
        tokens = tokens.join(broadcast_if_small(keep_terms.select("term").distinct()), "term", "left_semi")
    if stop_terms is not None:
        tokens = tokens.join(broadcast_if_small(stop_terms.select("term").distinct()), "term", "left_anti")
    return tokens.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(docs: DataFrame) -> DataFrame:
    """``(feature_id, term)``: every distinct term of the documents, numbered from 1 in code-point order.

    Terms are taken as stored (not stemmed again). The distinct step aggregates map-side first, and
    the numbering sorts by range, so no single task sees the whole vocabulary.
    """
    terms = docs.select(F.explode(F.split(F.col("text"), " ")).alias("term")).where(F.col("term") != "").distinct()
    return number_rows(terms, ["term"], name="feature_id").select(F.col("feature_id").cast("int"), "term")


def match_lexicon(tf: DataFrame, lex: DataFrame) -> DataFrame:
    """``(doc_id, feature_id, tf)`` for every lexicon line whose term occurs in the document.

    A term shared by several lines gives one row per line; lines that match nothing give no rows.
    """
    return join_frequent(tf, lex.select("feature_id", "term"), "term").select("doc_id", F.col("feature_id").cast("int"), "tf")


def feature_matrix(docs: DataFrame, lex: DataFrame, tf: DataFrame | None = None) -> DataFrame:
    """One sparse row per document: ``(doc_id, y, split, entries)``, empty documents included.

    ``entries`` is ``array<struct<feature_id, tf>>`` in strictly ascending feature id; ``y`` is 1
    for the label ``spam``, 0 for another label and null when the document is unlabelled. Without
    ``tf``, only the terms of ``lex`` are counted, which suits a keyword list.
    """
    tf = tf if tf is not None else term_frequencies(docs, keep_terms=lex)
    matched = match_lexicon(tf, lex)
    rows = matched.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("feature_id", "tf"))).alias("entries")
    )
    empty = F.array().cast("array<struct<feature_id:int,tf:bigint>>")
    return docs.select("doc_id", spam_class(F.col("label")).alias("y"), "split").join(kept_apart(rows), "doc_id", "left").select(
        "doc_id", "y", "split", F.coalesce("entries", empty).alias("entries")
    )


def split_catalogs(docs: DataFrame) -> DataFrame:
    """``(split, row_no, doc_id, y)`` of the labelled documents, numbered from 1 within each split by id.

    Unlabelled documents are in no catalog. The numbering is distributed (range sort and
    per-partition offsets), never a single-task window over a whole split.
    """
    labelled = docs.where(F.col("label").isNotNull()).select("split", "doc_id", spam_class(F.col("label")).alias("y"))
    return number_rows(labelled, ["doc_id"], name="row_no", group_by=["split"]).select(
        "split", "row_no", "doc_id", F.col("y").cast("int")
    )


def route_by_catalog(docs: DataFrame, train_ids: DataFrame) -> DataFrame:
    """``(doc_id, split)``: ``train`` for ids in the train catalog, ``test`` for every other id."""
    flagged = train_ids.select("doc_id").distinct().withColumn("_train", F.lit(True))
    return docs.select("doc_id").join(flagged, "doc_id", "left").select(
        "doc_id", F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


def corpus_counts(docs: DataFrame, errors: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(metric, n)`` sizes of a stored corpus: documents, labels, splits, errors, terms and tokens."""
    tokens = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", " ")))
    c = docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label") == "spam").alias("spam"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
        F.count_if((F.col("split") == "train") & F.col("label").isNotNull()).alias("train_labelled"),
        F.count_if((F.col("split") == "test") & F.col("label").isNotNull()).alias("test_labelled"),
        F.sum(tokens).cast("long").alias("tokens"),
    )
    doc_metrics = ["documents", "labelled", "spam", "train", "test", "train_labelled", "test_labelled", "tokens"]
    rows = c.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("n")) for m in doc_metrics]))
    )
    e = errors.agg(F.lit("errors").alias("metric"), F.count(F.lit(1)).alias("n"))
    v = vocab.agg(F.lit("terms").alias("metric"), F.count(F.lit(1)).alias("n"))
    return rows.unionByName(e).unionByName(v)
