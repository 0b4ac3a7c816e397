"""Jobs that load saved linear models, score stored documents with them and evaluate the ranking.

A saved model is a model file of the outside trainer (``model_lines``) plus its feature list: the
``manual`` keyword list for keyword models, the model's own term list for all-unigram models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import evaluate as ev
from mailsift.operators import exchange as ex
from mailsift.operators import features as fx
from mailsift.operators import models as md
from mailsift.plans import corpus
from mailsift.session import freeze, kept_apart, new_work_dir
from mailsift.sources.textfiles import read_lines, write_lines

# Feature list of each saved model: ("list", keyword list name) or ("terms", model term list name).
MODEL_FEATURES = {
    "wordlist": ("list", "manual"),
    "wordlist_flipped": ("list", "manual"),
    "unigram": ("terms", "unigram"),
    "unigram_bare": ("terms", "unigram"),
}


def read_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of every saved model file, oriented so that positive favours spam."""
    return md.read_weights(corpus.model_lines(spark, tables_dir))


def _feature_terms(spark: SparkSession, tables_dir: str, model_name: str, stemmed: bool) -> DataFrame:
    kind, name = MODEL_FEATURES.get(model_name, ("terms", model_name))
    if kind == "terms":
        return corpus.model_terms(spark, tables_dir, name)
    lex = corpus.keyword_lexicon(spark, tables_dir, name)
    return lex.select("feature_id", F.col("term" if stemmed else "word").alias("term"))


def model_weights(spark: SparkSession, tables_dir: str, model_name: str, stemmed: bool = True) -> DataFrame:
    """``(feature_id, term, weight)`` of one saved model; ``stemmed`` picks the matched term over the word.

    The model's files are parsed once per application; scoring then reads this small table.
    """

    def build() -> DataFrame:
        lines = corpus.model_lines(spark, tables_dir).where(F.col("model_name") == model_name)
        named = md.name_weights(md.read_weights(lines), _feature_terms(spark, tables_dir, model_name, stemmed))
        return named.select("feature_id", "term", "weight").coalesce(1)

    return corpus.derived(spark, tables_dir, f"model:{model_name}:{stemmed}", build)


def name_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model weight with its term (the list word as written for keyword models)."""
    weights = read_weights(spark, tables_dir)
    # Models without a known feature list keep their weights, with a null term.
    named = weights.where(~F.col("model_name").isin(list(MODEL_FEATURES))).withColumn("term", F.lit(None).cast("string"))
    for model_name in MODEL_FEATURES:
        part = md.name_weights(
            weights.where(F.col("model_name") == model_name), _feature_terms(spark, tables_dir, model_name, stemmed=False)
        )
        named = named.unionByName(part)
    return named.select("model_name", "feature_id", "term", "weight")


def mine_strongest_terms(spark: SparkSession, tables_dir: str, model_name: str = "unigram", n: int | None = None) -> DataFrame:
    """Terms of a saved all-unigram model ranked by absolute weight, written one per line."""
    ranked = md.rank_terms(model_weights(spark, tables_dir, model_name), n)
    write_lines(ranked.select("rank", F.coalesce("term", F.lit("")).alias("line")), new_work_dir(spark, "mined"), ["rank"])
    return ranked


def score_saved_model(spark: SparkSession, tables_dir: str, model_name: str = "wordlist", split: str = "test") -> DataFrame:
    """Scores of the stored documents of one split under a saved model file."""
    docs = corpus.documents(spark, tables_dir).where(F.col("split") == split)
    model = model_weights(spark, tables_dir, model_name)
    if MODEL_FEATURES.get(model_name, ("terms",))[0] == "list":
        return md.score_text(docs, model)
    return md.score_terms(fx.term_frequencies(docs), docs, model)


def _labelled_scores(spark: SparkSession, tables_dir: str, model_name: str) -> DataFrame:
    return ev.with_truth(score_saved_model(spark, tables_dir, model_name), corpus.documents(spark, tables_dir))


def top_documents(spark: SparkSession, tables_dir: str, model_name: str = "wordlist", k: int = 50) -> DataFrame:
    """The ``k`` test documents a saved model finds most likely spam."""
    return ev.top_documents(score_saved_model(spark, tables_dir, model_name), k)


def _top_with_truth(spark: SparkSession, tables_dir: str, model_name: str, k: int) -> DataFrame:
    return ev.top_with_truth(top_documents(spark, tables_dir, model_name, k), corpus.documents(spark, tables_dir))


def precision_at_k(spark: SparkSession, tables_dir: str, model_name: str = "wordlist", k: int = 50) -> DataFrame:
    """Share of true spam among the ``k`` top-ranked test documents (divisor always ``k``)."""
    return ev.precision_at_k(_top_with_truth(spark, tables_dir, model_name, k), k)


def top_false_positives(spark: SparkSession, tables_dir: str, model_name: str = "wordlist", k: int = 50) -> DataFrame:
    """Top-ranked test documents that are not spam."""
    return ev.top_false_positives(_top_with_truth(spark, tables_dir, model_name, k))


def test_metrics(spark: SparkSession, tables_dir: str, model_name: str = "wordlist") -> DataFrame:
    """Confusion counts, accuracy and precision of a saved model over labelled test documents."""
    return ev.test_metrics(_labelled_scores(spark, tables_dir, model_name))


def write_top_report(
    spark: SparkSession, tables_dir: str, model_name: str = "wordlist", k: int = 50, output: str | None = None
) -> DataFrame:
    """The top-k report: ranked ids, then the precision line, written to the text file ``output``."""
    top = freeze(_top_with_truth(spark, tables_dir, model_name, k))
    lines = ev.report_lines(top, ev.precision_at_k(top, k))
    write_lines(lines, output or new_work_dir(spark, "top_report"), ["line_no"], one_file=True)
    return lines


def report_top50_spam(spark: SparkSession, tables_dir: str, model_name: str = "wordlist", k: int = 50) -> DataFrame:
    """Top-k spam report with truth: writes the report and returns ranked rows with the shared precision."""
    # At most k rows, which the file, the printed false positives and the result share.
    schema = "rank int, doc_id long, p_spam double, label string, y int"
    top = spark.createDataFrame(_top_with_truth(spark, tables_dir, model_name, k).select("rank", "doc_id", "p_spam", "label", "y").collect(), schema)
    precision = ev.precision_at_k(top, k)
    write_lines(ev.report_lines(top, precision), new_work_dir(spark, "top_report"), ["line_no"], one_file=True)
    p = precision.first()["precision"]
    for r in ev.top_false_positives(top).orderBy("rank").collect():
        print(f"false positive: rank {r['rank']} doc_id {r['doc_id']} p_spam {r['p_spam']:.6f} label {r['label']}")
    return top.select("rank", "doc_id", "p_spam", "y", F.lit(p).cast("double").alias("precision"))


def model_agreement(spark: SparkSession, tables_dir: str, model_a: str = "wordlist", model_b: str = "unigram") -> DataFrame:
    """Document-by-document agreement of two saved models' predicted classes on the test split."""
    return ev.model_agreement(score_saved_model(spark, tables_dir, model_a), score_saved_model(spark, tables_dir, model_b))


def average_precision(spark: SparkSession, tables_dir: str, model_name: str = "wordlist") -> DataFrame:
    """Average precision of a saved model's whole test ranking of labelled documents."""
    return ev.average_precision(_labelled_scores(spark, tables_dir, model_name))


def attach_truth(spark: SparkSession, tables_dir: str, model_name: str = "wordlist") -> DataFrame:
    """Saved-model predictions with the true class from the truth table (null when unlabelled)."""
    preds = score_saved_model(spark, tables_dir, model_name)
    truth = corpus.catalogs(spark, tables_dir).select("doc_id", "y")
    return preds.join(kept_apart(truth), "doc_id", "left").select("doc_id", "p_spam", "prediction", "y")


def prediction_file_lines(spark: SparkSession, tables_dir: str, model_name: str = "wordlist") -> DataFrame:
    """``(row_no, line)`` of the prediction file of a saved model, aligned with the test catalog."""
    test_catalog = corpus.catalogs(spark, tables_dir).where(F.col("split") == "test")
    return ex.prediction_lines(score_saved_model(spark, tables_dir, model_name), test_catalog)


def write_predictions(
    spark: SparkSession, tables_dir: str, model_name: str = "wordlist", output: str | None = None
) -> DataFrame:
    """Test predictions in the outside trainer's text format, written to ``output`` in test catalog order."""
    lines = freeze(prediction_file_lines(spark, tables_dir, model_name))
    write_lines(lines, output or new_work_dir(spark, "predictions"), ["row_no"])
    return lines


def _written_predictions(spark: SparkSession, tables_dir: str, model_name: str) -> DataFrame:
    path = new_work_dir(spark, "predictions")
    write_lines(prediction_file_lines(spark, tables_dir, model_name), path, ["row_no"])
    return ex.parse_prediction_lines(read_lines(spark, path))


def read_predictions(spark: SparkSession, tables_dir: str, model_name: str = "wordlist") -> DataFrame:
    """A written prediction file parsed back into numbered predictions."""
    return _written_predictions(spark, tables_dir, model_name)


def align_predictions(spark: SparkSession, tables_dir: str, model_name: str = "wordlist") -> DataFrame:
    """Document ids of a positional prediction file recovered from the test catalog."""
    preds = _written_predictions(spark, tables_dir, model_name)
    test_catalog = corpus.catalogs(spark, tables_dir).where(F.col("split") == "test")
    return ev.align_predictions(preds, test_catalog)


# DuckDB statements of what some of these jobs return, over the input tables as views of the same
# names; the tests compare the jobs with them.

MODEL_WEIGHTS_SQL = r"""
WITH lines AS (SELECT DISTINCT model_name, line_no, line FROM model_lines),
firsts AS (SELECT model_name, min(line_no) AS first_no FROM lines GROUP BY model_name),
heads AS (
    SELECT l.model_name, f.first_no,
           bool_or(l.line_no = f.first_no AND starts_with(l.line, 'solver_type')) AS headed,
           max(CASE WHEN starts_with(l.line, 'label ') THEN regexp_replace(trim(l.line), '\s+', ' ', 'g') END) AS label_line,
           max(CASE WHEN starts_with(l.line, 'nr_feature ') THEN TRY_CAST(trim(substr(l.line, 12)) AS INTEGER) END) AS nr
    FROM lines l JOIN firsts f USING (model_name)
    WHERE l.line_no < f.first_no + 6
    GROUP BY l.model_name, f.first_no
),
body AS (
    SELECT l.model_name, l.line_no, trim(l.line) AS v, h.headed, h.label_line, h.nr
    FROM lines l JOIN heads h USING (model_name)
    WHERE (NOT h.headed OR l.line_no >= h.first_no + 6) AND trim(l.line) <> ''
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY line_no) AS fid FROM body)
SELECT model_name, CAST(fid AS INTEGER) AS feature_id,
       CAST(v AS DOUBLE) * (CASE WHEN headed AND label_line = 'label 1 0' THEN 1.0 ELSE -1.0 END) AS weight,
       CASE WHEN headed THEN nr END AS nr_feature
FROM numbered
WHERE regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

NAMED_WEIGHTS_SQL = f"""
WITH w AS ({MODEL_WEIGHTS_SQL}),
unigram_terms AS (SELECT DISTINCT CAST(line_no AS INTEGER) AS feature_id, term FROM model_terms WHERE model_name = 'unigram'),
manual_words AS (SELECT DISTINCT CAST(line_no AS INTEGER) AS feature_id, word AS term FROM word_lists WHERE list_name = 'manual')
SELECT w.model_name, w.feature_id,
       CASE WHEN w.model_name IN ('unigram', 'unigram_bare') THEN u.term ELSE m.term END AS term,
       w.weight
FROM w
LEFT JOIN unigram_terms u ON w.feature_id = u.feature_id AND w.model_name IN ('unigram', 'unigram_bare')
LEFT JOIN manual_words m ON w.feature_id = m.feature_id AND w.model_name IN ('wordlist', 'wordlist_flipped')
"""

RANKED_UNIGRAM_TERMS_SQL = f"""
WITH w AS ({MODEL_WEIGHTS_SQL}),
terms AS (SELECT DISTINCT CAST(line_no AS INTEGER) AS feature_id, term FROM model_terms WHERE model_name = 'unigram')
SELECT CAST(row_number() OVER (ORDER BY abs(w.weight) DESC, w.feature_id) AS INTEGER) AS rank,
       w.feature_id, t.term, w.weight
FROM w LEFT JOIN terms t USING (feature_id)
WHERE w.model_name = 'unigram'
"""
