"""Classifier experiments: train on the train split, score the test split, report quality.

* keyword logistic regression over the ``manual`` list;
* all-unigram logistic regression over the corpus vocabulary;
* Naive Bayes (Gaussian or multinomial) over the keyword counts;
* refinement: the strongest unigram terms appended to a seed list, then retrained.

Trained weights are tables ``(feature_id, weight)``. Each model is trained once per Spark application
and state of the store, and scores the test split once; the jobs that report on it share both.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions import text as tx
from mailsift.operators import evaluate as ev
from mailsift.operators import exchange as ex
from mailsift.operators import features as fx
from mailsift.operators import lexicon as lx
from mailsift.operators import models as md
from mailsift.operators.logistic import cross_validate, train_rows
from mailsift.plans import corpus
from mailsift.session import freeze, new_work_dir, spread_for_cpu
from mailsift.sources.tables import read_table
from mailsift.sources.textfiles import write_lines

# Keyword list of the toxic-language slice, in feature order (feature ids 1 to 11); the final "$"
# is the end-of-document marker, which every document has once and which acts as the intercept.
TOXIC_WORDS = "trash idiot scum clown worthless moron pathetic loser disgusting stupid $".split()

_MODELS: dict[tuple, DataFrame] = {}
_LOCK = threading.Lock()


def _memo_model(spark: SparkSession, tables_dir: str, key: tuple, build) -> DataFrame:
    # As for derived tables, a model belongs to a state of the document store.
    k = (spark.sparkContext.applicationId, corpus.corpus_store(spark, tables_dir), *key)
    with _LOCK:
        w = _MODELS.get(k)
    if w is None:
        w = build()
        with _LOCK:
            _MODELS[k] = w
    return w


def fit_lexicon_model(
    spark: SparkSession, feats: DataFrame, lex: DataFrame, c: float = 1.0, exact_hessian: bool = True
) -> DataFrame:
    """Logistic weights ``(feature_id, weight)`` of a feature matrix over ``lex``, by default a keyword list."""
    return md.train_logistic(feats, corpus.lexicon_size(lex), c, exact_hessian)


def trained_weights(spark: SparkSession, tables_dir: str, lexicon: str = "manual", c: float = 1.0) -> DataFrame:
    """Logistic weights over a keyword list or ``'vocabulary'``, trained once per application."""
    return _memo_model(
        spark,
        tables_dir,
        ("logistic", lexicon, c),
        lambda: fit_lexicon_model(
            spark,
            corpus.features(spark, tables_dir, lexicon),
            corpus.lexicon_of(spark, tables_dir, lexicon),
            c,
            exact_hessian=lexicon != "vocabulary",
        ),
    )


def train_logistic(spark: SparkSession, tables_dir: str, lexicon: str = "manual", c: float = 1.0) -> DataFrame:
    """L2-regularised logistic regression without intercept on the labelled train documents."""
    return trained_weights(spark, tables_dir, lexicon, c)


def score_documents(spark: SparkSession, tables_dir: str, lexicon: str = "manual") -> DataFrame:
    """Spam probability and class of every test document under the trained weights."""
    feats = corpus.features(spark, tables_dir, lexicon).where(F.col("split") == "test")
    return md.score_documents(feats, trained_weights(spark, tables_dir, lexicon))


def model_table(weights: DataFrame, lex: DataFrame) -> DataFrame:
    """``(feature_id, word, term, weight)``: one row per lexicon line with its weight."""
    return lex.select("feature_id", "word", "term").join(weights, "feature_id", "left").select(
        "feature_id", "word", "term", F.coalesce("weight", F.lit(0.0)).alias("weight")
    )


def save_model(spark: SparkSession, tables_dir: str, lexicon: str = "manual", output: str | None = None) -> DataFrame:
    """The trained keyword model with words and terms, written to ``output`` for :mod:`mailsift.plans.files`."""
    table = model_table(trained_weights(spark, tables_dir, lexicon), corpus.lexicon_of(spark, tables_dir, lexicon))
    path = output or new_work_dir(spark, "model")
    table.write.parquet(path)
    return spark.read.parquet(path)


def naive_bayes_gaussian(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """Gaussian Naive Bayes on keyword counts; posterior spam probability of each test document."""
    lex = corpus.keyword_lexicon(spark, tables_dir, list_name)
    return md.naive_bayes(corpus.features(spark, tables_dir, list_name), corpus.lexicon_size(lex), "gaussian")


def naive_bayes_multinomial(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """Multinomial Naive Bayes on keyword counts; posterior spam probability of each test document."""
    lex = corpus.keyword_lexicon(spark, tables_dir, list_name)
    return md.naive_bayes(corpus.features(spark, tables_dir, list_name), corpus.lexicon_size(lex), "multinomial")


def quality(scored: DataFrame, docs: DataFrame, k: int = 50) -> DataFrame:
    """``(metric, value)`` rows: confusion counts, accuracy, precision and precision at ``k``."""
    with_y = ev.with_truth(scored, docs)
    top = ev.top_with_truth(ev.top_documents(scored, k), docs)
    return ev.metric_rows(ev.test_metrics(with_y), ev.precision_at_k(top, k))


def _logistic_experiment(spark: SparkSession, tables_dir: str, lexicon: str, name: str) -> DataFrame:
    docs = corpus.documents(spark, tables_dir)
    weights = trained_weights(spark, tables_dir, lexicon)
    lex = corpus.lexicon_of(spark, tables_dir, lexicon)
    test = corpus.features(spark, tables_dir, lexicon).where(F.col("split") == "test")
    scored = corpus.derived(spark, tables_dir, f"scores:{lexicon}", lambda: md.score_documents(test, weights))
    _write_model_and_predictions(spark, name, model_table(weights, lex), scored, corpus.catalogs(spark, tables_dir))
    return quality(scored, docs)


def _write_model_and_predictions(spark, name: str, model: DataFrame, scored: DataFrame, catalog: DataFrame) -> None:
    model.write.parquet(new_work_dir(spark, f"{name}_model"))
    lines = ex.prediction_lines(scored, catalog.where(F.col("split") == "test"))
    write_lines(lines, new_work_dir(spark, f"{name}_predictions"), ["row_no"])


def wordlist_logistic_experiment(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """Keyword logistic regression: train, score the test split, report its quality."""
    return _logistic_experiment(spark, tables_dir, list_name, "wordlist")


def unigram_logistic_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-unigram logistic regression: train, score the test split, report its quality."""
    return _logistic_experiment(spark, tables_dir, "vocabulary", "unigram")


def choose_regularisation(
    spark: SparkSession, tables_dir: str, cs: Sequence[float] = (0.01, 0.1, 1.0, 10.0), n_folds: int = 5, list_name: str = "manual"
) -> DataFrame:
    """Cross-validate the keyword model's strengths ``cs`` on the train split, and test the best one.

    One row per strength ``c`` (a small one regularises more): the labelled train documents ``n``, how many
    of them are predicted right by a model that was trained without their fold, and their share. The strength with the most
    is chosen, of equal ones the smallest; only then is its model trained on the whole split and tested.
    """
    rows = train_rows(corpus.features(spark, tables_dir, list_name)).withColumn("fold", tx.split_bucket(F.col("doc_id")) % n_folds)
    size = corpus.lexicon_size(corpus.keyword_lexicon(spark, tables_dir, list_name))
    n, correct = cross_validate(rows, size, cs, n_folds)
    best = min(cs, key=lambda c: (-correct[c], c))
    test = md.score_documents(corpus.features(spark, tables_dir, list_name).where("split = 'test'"), trained_weights(spark, tables_dir, list_name, best))
    accuracy = ev.test_metrics(ev.with_truth(test, corpus.documents(spark, tables_dir))).first()["accuracy"]
    found = [(c, n, correct[c], correct[c] / n if n else None, c == best, accuracy if c == best else None) for c in map(float, cs)]
    return spark.createDataFrame(found, "c double, n long, correct long, cv_accuracy double, chosen boolean, test_accuracy double")


def naive_bayes_experiment(spark: SparkSession, tables_dir: str, list_name: str = "manual", kind: str = "gaussian") -> DataFrame:
    """Naive Bayes on keyword counts: train, classify the test split, report its quality."""

    def build() -> DataFrame:
        lex = corpus.keyword_lexicon(spark, tables_dir, list_name)
        return md.naive_bayes(corpus.features(spark, tables_dir, list_name), corpus.lexicon_size(lex), kind)

    scored = corpus.derived(spark, tables_dir, f"scores:bayes:{kind}:{list_name}", build)
    return quality(scored, corpus.documents(spark, tables_dir))


def refined_lexicon(spark: SparkSession, tables_dir: str, seed_list: str = "seed", n: int = 30) -> DataFrame:
    """The seed keyword list with the ``n`` strongest all-unigram terms appended (by absolute weight)."""
    weights = trained_weights(spark, tables_dir, "vocabulary")
    named = md.name_weights(weights, corpus.vocabulary(spark, tables_dir))
    mined = md.rank_terms(named, n)
    return lx.expand_word_list(corpus.keyword_lexicon(spark, tables_dir, seed_list), mined, n)


def refine_and_retrain(spark: SparkSession, tables_dir: str, seed_list: str = "seed", n: int = 30) -> DataFrame:
    """Train on all unigrams, grow the seed list with the strongest terms, retrain and report quality."""

    def build():
        lex = refined_lexicon(spark, tables_dir, seed_list, n)
        lex = freeze(lex)
        write_lines(lex.withColumnRenamed("word", "line"), new_work_dir(spark, "refined_list"), ["feature_id"])
        return lex

    lex = _memo_model(spark, tables_dir, ("refined_lexicon", seed_list, n), build)
    docs = corpus.documents(spark, tables_dir)
    feats = corpus.derived(spark, tables_dir, f"features:refined:{seed_list}:{n}", lambda: fx.feature_matrix(docs, lex))
    weights = _memo_model(
        spark, tables_dir, ("refined_weights", seed_list, n), lambda: fit_lexicon_model(spark, feats, lex)
    )
    test = feats.where(F.col("split") == "test")
    scored = corpus.derived(spark, tables_dir, f"scores:refined:{seed_list}:{n}", lambda: md.score_documents(test, weights))
    _write_model_and_predictions(spark, "refined", model_table(weights, lex), scored, corpus.catalogs(spark, tables_dir))
    return quality(scored, docs)


def compare_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four experiments side by side on the same test split, from the scores that each has stored."""
    docs = corpus.documents(spark, tables_dir)
    n = docs.where((F.col("split") == "test") & F.col("label").isNotNull()).count()
    runs = {
        "wordlist_logistic": wordlist_logistic_experiment(spark, tables_dir),
        "unigram_logistic": unigram_logistic_experiment(spark, tables_dir),
        "wordlist_naive_bayes": naive_bayes_experiment(spark, tables_dir),
        "refined_logistic": refine_and_retrain(spark, tables_dir),
    }
    rows = []
    for name, metrics in runs.items():
        found = {r["metric"]: r["value"] for r in metrics.collect()}
        rows.append((name, n, found["accuracy"], found["precision"], found["precision_at_50"]))
    return spark.createDataFrame(rows, "experiment string, n long, accuracy double, precision double, precision_at_50 double")


def naive_bayes_reported_accuracy(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """The Naive Bayes run on the ARFF export: Gaussian Naive Bayes over the cleaned keyword list.

    Attributes are those of the ARFF file (the cleaned list, matched by the stem of each word);
    the model is trained on labelled train documents and its quality reported on the test split.
    """
    from mailsift.plans.featurise import arff_attributes

    attrs = arff_attributes(spark, tables_dir, list_name)
    docs = corpus.documents(spark, tables_dir)
    feats = freeze(fx.feature_matrix(docs, attrs))
    scored = md.naive_bayes(feats, corpus.lexicon_size(attrs), "gaussian")
    return quality(scored, docs)


def toxic_documents(spark: SparkSession, tables_dir: str, test_pct: int = 20, seed: int = 42) -> DataFrame:
    """Shared ``documents`` joined to ``labels`` as ``(doc_id, label, split, text)``, toxic standing for spam.

    Text is cleaned and tokenised with the end marker but not stemmed.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    joined = spread_for_cpu(docs.join(labels, "doc_id"))
    return joined.select(
        "doc_id",
        F.when(F.col("toxic") == 1, F.lit("spam")).when(F.col("toxic").isNotNull(), F.lit("ham")).alias("label"),
        tx.split_of(F.col("doc_id"), test_pct, seed).alias("split"),
        F.array_join(tx.tokenize(tx.normalize_text(F.col("text"))), " ").alias("text"),
    )


def toxic_top50_slice(spark: SparkSession, tables_dir: str, words: list[str] | None = None, k: int = 50) -> DataFrame:
    """Keyword model of toxic language on the shared documents; the ``k`` test documents most likely toxic."""
    words = words or TOXIC_WORDS
    # Used for counting, training, scoring and truth: cleaned once and materialised.
    docs = freeze(toxic_documents(spark, tables_dir))
    lex = spark.createDataFrame([(i + 1, w, w) for i, w in enumerate(words)], "feature_id int, word string, term string")
    feats = fx.feature_matrix(docs, lex)
    weights = md.train_logistic(feats, len(words), exact_hessian=True)
    scored = md.score_documents(feats.where(F.col("split") == "test"), weights)
    top = ev.top_with_truth(ev.top_documents(scored, k), docs)
    return top.select("rank", "doc_id", "p_spam", F.col("y").cast("int"))
