"""Ranking and quality of spam predictions: top-k lists, precision at k, confusion counts, average precision.

Rankings order by the spam probability rounded to six decimals (the precision of the trainer's
text output, where many scores tie at ``1.00000``), descending, with ties broken by ascending
document id, so every ranking is fixed. A top-k is a ``TakeOrderedAndProject`` (each task keeps its
best ``k``); a ranking of the whole test split is numbered with the distributed row numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.numbering import number_rows
from mailsift.functions.text import spam_class
from mailsift.session import kept_apart

RANK_DECIMALS = 6


def _rank_key() -> list:
    return [F.round("p_spam", RANK_DECIMALS).desc(), F.col("doc_id").asc()]


def top_documents(preds: DataFrame, k: int = 50) -> DataFrame:
    """``(rank, doc_id, p_spam)`` of the ``k`` documents most likely spam (all of them when fewer)."""
    top = preds.select("doc_id", "p_spam").orderBy(*_rank_key()).limit(k)
    # At most k rows: a window over them is bounded by the parameter, not by the data.
    w = Window.orderBy(*_rank_key())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id", "p_spam")


def with_truth(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``label`` and ``y`` (1 spam, 0 other label, null unlabelled) from stored documents."""
    return df.join(kept_apart(docs.select("doc_id", "label")), "doc_id", "left").withColumn("y", spam_class(F.col("label")))


def top_with_truth(top: DataFrame, docs: DataFrame) -> DataFrame:
    """:func:`with_truth` for a top list of documents that are all in ``docs``.

    The list has few rows, so it goes to the stored labels and not the other way round.
    """
    return docs.select("doc_id", "label").join(F.broadcast(top), "doc_id").select(
        *top.columns, "label", spam_class(F.col("label")).alias("y")
    )


def precision_at_k(top: DataFrame, k: int = 50) -> DataFrame:
    """``(k, n, hits, precision)`` of a top list carrying ``y``; the divisor is always ``k``."""
    return top.agg(
        F.lit(k).cast("int").alias("k"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("y") == 1).alias("hits"),
    ).withColumn("precision", F.col("hits") / F.lit(float(k)))


def top_false_positives(top: DataFrame) -> DataFrame:
    """Ranked documents that are not spam (unlabelled ones included): ``(rank, doc_id, p_spam, label)``."""
    return top.where(F.col("y").isNull() | (F.col("y") != 1)).select("rank", "doc_id", "p_spam", "label")


def test_metrics(scored: DataFrame) -> DataFrame:
    """``(tp, fp, tn, fn, accuracy, precision)`` over rows with a non-null ``y``; spam is positive."""
    labelled = scored.where(F.col("y").isNotNull())
    counts = labelled.agg(
        F.count_if((F.col("prediction") == 1) & (F.col("y") == 1)).alias("tp"),
        F.count_if((F.col("prediction") == 1) & (F.col("y") == 0)).alias("fp"),
        F.count_if((F.col("prediction") == 0) & (F.col("y") == 0)).alias("tn"),
        F.count_if((F.col("prediction") == 0) & (F.col("y") == 1)).alias("fn"),
    )
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return counts.select(
        "tp",
        "fp",
        "tn",
        "fn",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), total).alias("accuracy"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
    )


def average_precision(scored: DataFrame) -> DataFrame:
    """``(n, p, average_precision)`` of the whole ranking of labelled rows carrying ``y`` and ``p_spam``.

    AP = (1/P) Σ over spam rows at rank r of (spam rows at ranks 1..r) / r. The rank among all rows
    and the rank among spam rows are two distributed row numberings of the same order.
    """
    labelled = scored.where(F.col("y").isNotNull()).select(
        "doc_id", "y", (-F.round("p_spam", RANK_DECIMALS)).alias("_key")
    )
    ranked = number_rows(labelled, ["_key", "doc_id"], name="r")
    spam_ranked = number_rows(ranked.where(F.col("y") == 1), ["_key", "doc_id"], name="hits")
    both = ranked.join(kept_apart(spam_ranked.select("doc_id", "hits")), "doc_id", "left")
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("y") == 1).alias("p"),
        F.sum(F.col("hits") / F.col("r")).alias("s"),
    ).select("n", "p", F.when(F.col("p") > 0, F.col("s") / F.col("p")).alias("average_precision"))


def model_agreement(a: DataFrame, b: DataFrame) -> DataFrame:
    """``(n, agree, agreement, spam_a, spam_b)`` of two prediction tables over the same documents."""
    both = a.select("doc_id", F.col("prediction").alias("pa")).join(
        b.select("doc_id", F.col("prediction").alias("pb")), "doc_id"
    )
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pa") == F.col("pb")).alias("agree"),
        F.count_if(F.col("pa") == 1).alias("spam_a"),
        F.count_if(F.col("pb") == 1).alias("spam_b"),
    ).select("n", "agree", F.try_divide(F.col("agree").cast("double"), F.col("n")).alias("agreement"), "spam_a", "spam_b")


def metric_rows(metrics: DataFrame, precision_at_50: DataFrame) -> DataFrame:
    """Long ``(metric, value)`` rows from a one-row ``test_metrics`` and a one-row precision at 50."""
    names = ["tp", "fp", "tn", "fn", "accuracy", "precision"]
    m = metrics.select(
        F.inline(F.array(*[F.struct(F.lit(x).alias("metric"), F.col(x).cast("double").alias("value")) for x in names]))
    )
    p = precision_at_50.select(F.lit("precision_at_50").alias("metric"), F.col("precision").cast("double").alias("value"))
    return m.unionByName(p)


def report_lines(top: DataFrame, precision: DataFrame) -> DataFrame:
    """``(line_no, line)`` of the top-k report: the ranked ids, then ``Accuracy: <precision>``.

    The precision is written as the shortest decimal that reads back as the same double.
    """
    ids = top.select(F.col("rank").cast("int").alias("line_no"), F.col("doc_id").cast("string").alias("line"))
    last = precision.select(
        (F.col("n") + 1).cast("int").alias("line_no"),
        F.concat(F.lit("Accuracy: "), F.col("precision").cast("string")).alias("line"),
    )
    return ids.unionByName(last)


class AlignmentError(ValueError):
    """A positional prediction file and its catalog disagree in length."""


def align_predictions(preds: DataFrame, test_catalog: DataFrame) -> DataFrame:
    """``(doc_id, row_no, prediction, p_ham, p_spam)``: prediction row n belongs to catalog row n.

    Fails when a prediction row has no catalog row or a catalog row has no prediction.
    """
    joined = preds.join(test_catalog.select("row_no", "doc_id", F.lit(True).alias("_cat")), "row_no", "full")
    bad = joined.agg(F.count_if(F.col("_cat").isNull() | F.col("prediction").isNull()).alias("bad")).first()["bad"]
    if bad:
        raise AlignmentError(f"{bad} prediction or catalog rows have no partner; the file does not match the catalog")
    return joined.select("doc_id", "row_no", "prediction", "p_ham", "p_spam")
