"""Linear and Naive Bayes models over sparse keyword counts, kept as tables.

Weights are a table ``(feature_id, weight)`` where a positive weight favours spam, so scoring is a
join of long-form counts with the weights followed by a per-document sum, and term mining is a
sort of the weights. Saved model files of the outside linear trainer are parsed with built-in
expressions; logistic regression is trained by distributed truncated Newton and Naive Bayes by
closed-form aggregations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions.numbering import number_rows
from mailsift.functions.sparse import sparse_rows
from mailsift.operators.features import term_frequencies
from mailsift.operators.logistic import fit_logistic_l2, train_rows
from mailsift.session import broadcast_if_small, join_frequent, kept_apart, ship_package

HEADER_LINES = 6
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# ---------------------------------------------------------------------------------------------
# Saved model files


def read_weights(model_lines: DataFrame) -> DataFrame:
    """``(model_name, feature_id, weight, nr_feature)`` from raw model file lines, positive favouring spam.

    A file is headed when its first line starts with ``solver_type``; its first six lines are then
    the header. The remaining non-blank lines, in line order, are the weights of features 1, 2, ...
    A weight is negated when the header says ``label 0 1`` or there is no header (the trainer's
    first class is ham, and a positive weight favours the first class), and kept for ``label 1 0``.
    Lines that are not numbers take a feature id but give no row.
    """
    lines = model_lines.dropDuplicates(["model_name", "line_no"])
    first = lines.groupBy("model_name").agg(F.min("line_no").alias("first_no"))
    heads = (
        lines.join(first, "model_name")
        .where(F.col("line_no") < F.col("first_no") + HEADER_LINES)
        .groupBy("model_name")
        .agg(
            F.max(F.when(F.col("line_no") == F.col("first_no"), F.col("line").startswith("solver_type"))).alias("headed"),
            F.max(F.when(F.col("line").startswith("label "), F.trim("line"))).alias("label_line"),
            F.max(
                F.when(F.col("line").startswith("nr_feature "), F.trim(F.substring("line", 12, 1 << 20)).try_cast("int"))
            ).alias("nr_feature_hdr"),
            F.min("line_no").alias("first_no"),
        )
    )
    heads = heads.select(
        "model_name",
        "headed",
        "first_no",
        F.when(F.col("headed"), F.col("nr_feature_hdr")).alias("nr_feature"),
        F.when(F.col("headed") & (F.regexp_replace("label_line", r"\s+", " ") == "label 1 0"), F.lit(1.0))
        .otherwise(F.lit(-1.0))
        .alias("sign"),
    )
    body = (
        lines.join(F.broadcast(heads), "model_name")
        .where(~F.col("headed") | (F.col("line_no") >= F.col("first_no") + HEADER_LINES))
        .where(F.trim("line") != "")
    )
    numbered = number_rows(body, ["line_no"], name="feature_id", group_by=["model_name"])
    value = F.trim("line")
    return numbered.where(value.rlike(_NUMBER)).select(
        "model_name",
        F.col("feature_id").cast("int"),
        (value.try_cast("double") * F.col("sign")).alias("weight"),
        "nr_feature",
    )


def name_weights(weights: DataFrame, terms: DataFrame) -> DataFrame:
    """Add each weight's ``term`` from ``terms`` ``(feature_id, term)``; unknown ids get a null term."""
    return weights.join(terms.select("feature_id", "term"), "feature_id", "left")


def rank_terms(named: DataFrame, n: int | None = None) -> DataFrame:
    """``(rank, feature_id, term, weight)`` by descending absolute weight, ties by ascending feature id.

    With ``n``, only ranks 1 to ``n`` are kept, computed as a top-k (each task keeps its best ``n``).
    """
    order = [F.abs("weight").desc(), F.col("feature_id").asc()]
    cols = ["feature_id", "term", "weight"]
    if n is not None:
        top = named.select(*cols).orderBy(*order).limit(n)
        return number_rows(top, [F.abs("weight").desc(), "feature_id"], name="rank").select(
            F.col("rank").cast("int"), *cols
        )
    ranked = number_rows(named.select(*cols, (-F.abs("weight")).alias("_key")), ["_key", "feature_id"], name="rank")
    return ranked.select(F.col("rank").cast("int"), *cols)


# ---------------------------------------------------------------------------------------------
# Scoring


def margins(features: DataFrame, weights: DataFrame) -> DataFrame:
    """``(doc_id, margin)`` = Σ tf·weight for every row of ``features``; 0 when nothing matches.

    ``features`` has ``doc_id`` and ``entries`` (``feature_id``, ``tf``). The weights are broadcast
    when their size allows, otherwise those of the most common features are.
    """
    long = features.select("doc_id", F.inline("entries"))
    sums = join_frequent(long, weights.select("feature_id", "weight"), "feature_id").groupBy("doc_id").agg(F.sum(F.col("tf") * F.col("weight")).alias("margin"))
    return features.select("doc_id").join(kept_apart(sums), "doc_id", "left").select(
        "doc_id", F.coalesce("margin", F.lit(0.0)).alias("margin")
    )


def probabilities(scored: DataFrame) -> DataFrame:
    """Add ``p_ham``, ``p_spam`` and ``prediction`` to a ``margin`` column (a margin of 0 predicts spam)."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return scored.withColumn("p_spam", p).select(
        *[c for c in scored.columns],
        (F.lit(1.0) - F.col("p_spam")).alias("p_ham"),
        "p_spam",
        F.when(F.col("margin") >= 0, 1).otherwise(0).alias("prediction"),
    )


def score_documents(features: DataFrame, weights: DataFrame) -> DataFrame:
    """``(doc_id, margin, p_ham, p_spam, prediction)`` for every row of ``features``."""
    return probabilities(margins(features, weights)).select("doc_id", "margin", "p_ham", "p_spam", "prediction")


def score_text(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Score stored documents by a keyword model ``(feature_id, term, weight)``; only its terms are counted."""
    return score_terms(term_frequencies(docs, keep_terms=model), docs, model)


def score_terms(docs_tf: DataFrame, docs: DataFrame, model: DataFrame) -> DataFrame:
    """Score documents from long-form term counts and a model ``(feature_id, term, weight)``.

    A term shared by several features counts for each; weights with no term add nothing; every
    row of ``docs`` gets a score, empty ones a margin of 0.
    """
    known = model.where(F.col("term").isNotNull()).select("term", "weight")
    sums = join_frequent(docs_tf, known, "term").groupBy("doc_id").agg(F.sum(F.col("tf") * F.col("weight")).alias("margin"))
    scored = docs.select("doc_id").join(kept_apart(sums), "doc_id", "left").select(
        "doc_id", F.coalesce("margin", F.lit(0.0)).alias("margin")
    )
    return probabilities(scored).select("doc_id", "margin", "p_ham", "p_spam", "prediction")


# ---------------------------------------------------------------------------------------------
# Logistic regression


def train_logistic(
    features: DataFrame, n_features: int, c: float = 1.0, exact_hessian: bool = False, max_newton: int = 200
) -> DataFrame:
    """``(feature_id, weight)`` minimising ½‖w‖² + C·Σ log(1 + exp(−s·w·x)) over labelled train rows.

    ``s`` is +1 for spam and −1 otherwise; there is no intercept; features 1..``n_features`` all
    get a row (0 for a feature no training row has). Solved by distributed truncated Newton
    (:mod:`mailsift.operators.logistic`), which reaches the unique optimum or raises an error.
    ``exact_hessian`` is for keyword lists.
    """
    spark = features.sparkSession
    ship_package(spark)
    w = fit_logistic_l2(train_rows(features), n_features, c, exact_hessian, max_newton=max_newton)
    return weight_table(spark, w)


def weight_table(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """``(feature_id, weight)`` of a vector that starts with the weight of feature 1."""
    schema = T.StructType([T.StructField("feature_id", T.IntegerType()), T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame([(i + 1, float(x)) for i, x in enumerate(weights.tolist())], schema)


# ---------------------------------------------------------------------------------------------
# Naive Bayes


def naive_bayes(features: DataFrame, n_features: int, kind: str = "gaussian") -> DataFrame:
    """``(doc_id, p_spam, prediction)`` for the test rows of a sparse feature matrix.

    Trained on labelled train rows with counts dense (0 for an absent feature), spam = class 1.

    * ``gaussian``: prior ``n_c/n``; per class and feature the mean and the population variance
      plus ``1e-9`` times the largest population variance of any feature over all training rows.
    * ``multinomial``: prior ``(n_c+1)/(n+2)``; feature probability ``(count_cf+1)/(total_c+V)``.

    Both are evaluated sparsely: the score of the all-zero row is a per-class constant, and each
    present feature adds the difference its count makes. Equal scores predict spam.
    """
    spark = features.sparkSession
    train = features.where((F.col("split") == "train") & F.col("y").isNotNull())
    long = train.select("y", F.inline("entries"))
    class_n = {int(r["y"]): int(r["n"]) for r in train.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(class_n.values())
    x = F.col("tf").cast("double")
    stats = long.groupBy("y", "feature_id").agg(
        F.count(F.lit(1)).alias("k"), F.avg(x).alias("m"), F.var_pop(x).alias("v"), F.sum(x).alias("s1")
    )
    per_class = {(int(r["y"]), int(r["feature_id"])): (r["k"], r["m"], r["v"], r["s1"]) for r in stats.collect()}
    feats = range(1, n_features + 1)

    def dense_moments(k, m, v, n_rows):
        # Mean and population variance over n_rows rows of which k hold values (mean m, variance v)
        # and the rest are 0, combined as two groups (Chan et al.) to avoid cancellation.
        if not n_rows or not k:
            return 0.0, 0.0
        mean = k * m / n_rows
        m2 = k * v + k * (m - mean) ** 2 + (n_rows - k) * mean * mean
        return mean, m2 / n_rows

    # Per class and feature: (mean, variance) for the Gaussian kind, (log probability, 0) for the
    # multinomial kind, where the log-score of a count x is x times the log probability.
    rows = []
    consts = {}
    if kind == "gaussian":
        totals = long.groupBy("feature_id").agg(F.count(F.lit(1)).alias("k"), F.avg(x).alias("m"), F.var_pop(x).alias("v"))
        max_var = 0.0
        for r in totals.collect():
            max_var = max(max_var, dense_moments(r["k"], r["m"], r["v"], n)[1])
        eps = 1e-9 * max_var
        for y in (0, 1):
            nc = class_n.get(y, 0)
            const = math.log(nc / n) if nc and n else -math.inf
            for f in feats:
                k, m, v, _s1 = per_class.get((y, f), (0, 0.0, 0.0, 0.0))
                mean, var = dense_moments(k, m, v, nc)
                var = var + eps
                if var <= 0:
                    var = 1e-300
                const += -0.5 * math.log(2 * math.pi * var)
                rows.append((y, f, mean, var))
            consts[y] = const
    elif kind == "multinomial":
        v_size = n_features
        for y in (0, 1):
            nc = class_n.get(y, 0)
            total = sum(per_class.get((y, f), (0, 0.0, 0.0, 0.0))[3] for f in feats)
            consts[y] = math.log((nc + 1) / (n + 2))
            for f in feats:
                s1 = per_class.get((y, f), (0, 0.0, 0.0, 0.0))[3]
                rows.append((y, f, math.log((s1 + 1) / (total + v_size)), 0.0))
    else:
        raise ValueError(f"unknown Naive Bayes kind {kind!r}")
    test = features.where(F.col("split") == "test")
    if kind == "gaussian":
        # Dense evaluation inside the tasks: a class whose feature barely varies has a variance near
        # the smoothing floor, and the sparse form (score of the empty row plus corrections) would
        # cancel terms of order 1/variance. The parameters are bounded by the lexicon size.
        mu = np.zeros((2, n_features))
        var = np.ones((2, n_features))
        for y, f, mean, variance in rows:
            mu[y, f - 1] = mean
            var[y, f - 1] = variance
        log_norm = np.array([consts[0], consts[1]])
        ship_package(spark)
        scored = test.select("doc_id", "entries").mapInArrow(_gaussian_scores(mu, var, log_norm), "doc_id long, s0 double, s1 double")
    else:
        ship_package(spark)
        params = spark.createDataFrame(rows, "y int, feature_id int, b double, c double")
        p0 = params.where("y = 0").select("feature_id", F.col("b").alias("b0"))
        p1 = params.where("y = 1").select("feature_id", F.col("b").alias("b1"))
        table = broadcast_if_small(p0.join(p1, "feature_id"))
        x = F.col("tf").cast("double")
        contrib = (
            test.select("doc_id", F.inline("entries"))
            .join(table, "feature_id")
            .groupBy("doc_id")
            .agg(F.sum(F.col("b0") * x).alias("d0"), F.sum(F.col("b1") * x).alias("d1"))
        )
        s0 = F.lit(consts[0]) + F.coalesce("d0", F.lit(0.0))
        s1 = F.lit(consts[1]) + F.coalesce("d1", F.lit(0.0))
        scored = test.select("doc_id").join(kept_apart(contrib), "doc_id", "left").select("doc_id", s0.alias("s0"), s1.alias("s1"))
    diff = F.col("s0") - F.col("s1")
    p_spam = F.when(diff.isNull() | F.isnan(diff), F.when(F.col("s1") >= F.col("s0"), 1.0).otherwise(0.0)).otherwise(
        F.lit(1.0) / (F.lit(1.0) + F.exp(diff))
    )
    return scored.select(
        "doc_id",
        p_spam.alias("p_spam"),
        F.when(F.col("s1") >= F.col("s0"), 1).otherwise(0).alias("prediction"),
    )


def _gaussian_scores(mu: np.ndarray, var: np.ndarray, log_norm: np.ndarray):
    """A batch function from ``entries`` to the two class scores Σ_f −(x_f − μ_cf)²/(2σ²_cf) + constant.

    ``log_norm[c]`` holds log prior + Σ_f −½·log(2π·σ²_cf). Rows are densified a chunk at a time.
    """
    n_features = mu.shape[1]
    chunk = max(1, 4_000_000 // max(1, n_features))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, features, counts = sparse_rows(batch["entries"])
            borders = np.concatenate([[0], np.cumsum(lengths)])
            out = np.empty((2, batch.num_rows))
            for start in range(0, batch.num_rows, chunk):
                end = min(start + chunk, batch.num_rows)
                some = slice(borders[start], borders[end])
                x = np.zeros((end - start, n_features))
                np.add.at(x, (np.repeat(np.arange(end - start), lengths[start:end]), features[some] - 1), counts[some])
                for c in (0, 1):
                    out[c, start:end] = log_norm[c] - np.sum((x - mu[c]) ** 2 / (2 * var[c]), axis=1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out[0]), pa.array(out[1])], ["doc_id", "s0", "s1"])

    return scores
