from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from mailsift.operators import features as fx

DOCS = [
    (1, "spam", "train", "win win money $"),
    (2, "ham", "test", "meet at noon $"),
    (3, None, "train", ""),
    (4, "Spam", "test", "money $"),
    (5, "spam", "train", "zzz $"),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, label string, split string, text string")


def test_term_frequencies_sum_to_token_counts(spark):
    tf = fx.term_frequencies(_docs(spark)).collect()
    got = {(r["doc_id"], r["term"]): r["tf"] for r in tf}
    want = {}
    for doc_id, _l, _s, text in DOCS:
        for term, n in Counter(t for t in text.split(" ") if t).items():
            want[(doc_id, term)] = n
    assert got == want


def test_vocabulary_is_dense_and_ordered(spark):
    vocab = fx.vocabulary(_docs(spark)).orderBy("feature_id").collect()
    terms = sorted({t for *_x, text in DOCS for t in text.split(" ") if t})
    assert [(r["feature_id"], r["term"]) for r in vocab] == list(enumerate(terms, 1))


def test_feature_matrix_keeps_empty_documents_and_repeated_terms(spark):
    lex = spark.createDataFrame(
        [(1, "money", "money"), (2, "Win", "Win"), (3, "win", "win"), (4, "wins", "win"), (5, "$", "$")],
        "feature_id int, word string, term string",
    )
    rows = {r["doc_id"]: r for r in fx.feature_matrix(_docs(spark), lex).collect()}
    assert len(rows) == len(DOCS)
    assert [(e["feature_id"], e["tf"]) for e in rows[1]["entries"]] == [(1, 1), (3, 2), (4, 2), (5, 1)]
    assert rows[3]["entries"] == [] and rows[3]["y"] is None
    assert rows[4]["y"] == 0 and rows[1]["y"] == 1
    assert [e["feature_id"] for e in rows[5]["entries"]] == [5]


def test_catalogs_number_each_split_by_id(spark):
    cat = fx.split_catalogs(_docs(spark)).orderBy("split", "row_no").collect()
    assert [(r["split"], r["row_no"], r["doc_id"], r["y"]) for r in cat] == [
        ("test", 1, 2, 0),
        ("test", 2, 4, 0),
        ("train", 1, 1, 1),
        ("train", 2, 5, 1),
    ]


def test_keep_and_stop_terms_filter_counts(spark):
    docs = _docs(spark)
    full = {(r["doc_id"], r["term"]): r["tf"] for r in fx.term_frequencies(docs).collect()}
    keep = spark.createDataFrame([("win",), ("$",), ("absent",)], "term string")
    kept = {(r["doc_id"], r["term"]): r["tf"] for r in fx.term_frequencies(docs, keep_terms=keep).collect()}
    assert kept == {k: v for k, v in full.items() if k[1] in {"win", "$"}}
    dropped = {(r["doc_id"], r["term"]): r["tf"] for r in fx.term_frequencies(docs, stop_terms=keep).collect()}
    assert dropped == {k: v for k, v in full.items() if k[1] not in {"win", "$"}}


def test_common_terms_of_a_large_vocabulary_stay_in_place(spark, monkeypatch):
    from mailsift import session

    # Made-up documents that all hold the end marker, and few other common terms.
    docs = spark.range(3000).repartition(6).selectExpr("id AS doc_id", "'spam' AS label", "'train' AS split", "concat('w', id % 900, ' x', id % 700, ' $') AS text")
    tf, vocabulary = fx.term_frequencies(docs), fx.vocabulary(docs)
    lex = vocabulary.withColumn("word", F.col("term"))
    expected = {(r["doc_id"], r["feature_id"]): r["tf"] for r in fx.match_lexicon(tf, lex).collect()}
    monkeypatch.setattr(session, "BROADCAST_ROW_LIMIT", 100)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = fx.match_lexicon(tf, lex)
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert {(r["doc_id"], r["feature_id"]): r["tf"] for r in found.collect()} == expected
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # A third of all rows is the marker's, yet no task has much more than its share.
    assert len(expected) == 9000 and max(tasks) < 1500


def test_documents_are_routed_by_the_train_catalog(spark):
    docs = spark.createDataFrame([(1,), (2,), (3,)], "doc_id long")
    catalog = spark.createDataFrame([(2, 1), (2, 1), (9, 0)], "doc_id long, y int")
    assert {tuple(r) for r in fx.route_by_catalog(docs, catalog).collect()} == {(1, "test"), (2, "train"), (3, "test")}


def test_corpus_counts_by_hand(spark):
    docs = spark.createDataFrame(
        [(1, "spam", "train", "win $"), (2, "SPAM", "test", "hi you $"), (3, None, "train", ""), (4, "ham", "train", "$")],
        "doc_id long, label string, split string, text string",
    )
    errors = spark.createDataFrame([(3, "empty_file")], "doc_id long, reason string")
    found = {r["metric"]: r["n"] for r in fx.corpus_counts(docs, errors, fx.vocabulary(docs)).collect()}
    assert found == {
        "documents": 4, "labelled": 3, "spam": 1, "train": 3, "test": 1, "train_labelled": 2, "test_labelled": 1, "tokens": 6, "errors": 1, "terms": 4
    }


def test_stored_documents_by_id(spark):
    from mailsift.sources.store import read_documents

    store = spark.createDataFrame([(1, "spam", "train", "a $", None), (2, None, "test", "", "x")], "doc_id long, label string, split string, text string, reason string")
    wanted = spark.createDataFrame([(2,), (2,), (7,), (None,)], "id int")
    assert [tuple(r) for r in read_documents(store, wanted).collect()] == [(2, None, "test", "")]
    assert read_documents(store).count() == 2
