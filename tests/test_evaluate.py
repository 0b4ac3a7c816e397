from __future__ import annotations

import random

import pytest

from mailsift.operators import evaluate as ev
from mailsift.operators import models as md


def test_top_documents_breaks_ties_by_id(spark):
    preds = spark.createDataFrame([(i, 1.0) for i in range(60, 0, -1)], "doc_id long, p_spam double")
    top = ev.top_documents(preds, 50).orderBy("rank").collect()
    assert [r["doc_id"] for r in top] == list(range(1, 51))
    assert [r["rank"] for r in top] == list(range(1, 51))


def test_ranks_on_six_decimals(spark):
    preds = spark.createDataFrame([(1, 0.9999991), (2, 0.9999994), (3, 0.5)], "doc_id long, p_spam double")
    assert [r["doc_id"] for r in ev.top_documents(preds, 2).orderBy("rank").collect()] == [1, 2]


def test_precision_divides_by_k_and_report_lines(spark):
    top = spark.createDataFrame([(1, 5, 0.9, 1), (2, 6, 0.8, None), (3, 7, 0.7, 0)], "rank int, doc_id long, p_spam double, y int")
    p = ev.precision_at_k(top, 50).first()
    assert (p["k"], p["n"], p["hits"], p["precision"]) == (50, 3, 1, 0.02)
    lines = [r["line"] for r in ev.report_lines(top, ev.precision_at_k(top, 50)).orderBy("line_no").collect()]
    assert lines == ["5", "6", "7", "Accuracy: 0.02"]
    full = spark.createDataFrame([(i, i, 0.9, 1) for i in range(1, 51)], "rank int, doc_id long, p_spam double, y int")
    assert ev.report_lines(full, ev.precision_at_k(full, 50)).orderBy("line_no").collect()[-1]["line"] == "Accuracy: 1.0"


def test_metrics_and_null_ratios(spark):
    rows = [(1, 1, 1), (2, 1, 0), (3, 0, 0), (4, 0, 1), (5, 1, None)]
    df = spark.createDataFrame(rows, "doc_id long, prediction int, y int")
    m = ev.test_metrics(df).first()
    assert (m["tp"], m["fp"], m["tn"], m["fn"]) == (1, 1, 1, 1)
    assert m["accuracy"] == 0.5 and m["precision"] == 0.5
    none = ev.test_metrics(spark.createDataFrame([(1, 0, 0)], "doc_id long, prediction int, y int")).first()
    assert none["precision"] is None and none["accuracy"] == 1.0


def test_average_precision_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, round(rng.choice([0.1, 0.5, 0.9, 1.0]), 6), rng.choice([0, 1, 1, None])) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "doc_id long, p_spam double, y int")
    got = ev.average_precision(df).first()
    ranked = sorted([r for r in rows if r[2] is not None], key=lambda r: (-r[1], r[0]))
    hits, total = 0, 0.0
    for i, (_d, _p, y) in enumerate(ranked, 1):
        if y == 1:
            hits += 1
            total += hits / i
    assert got["n"] == len(ranked) and got["p"] == hits
    assert got["average_precision"] == pytest.approx(total / hits)


def test_alignment_fails_on_count_mismatch(spark):
    preds = spark.createDataFrame([(1, 1, 0.1, 0.9), (2, 0, 0.8, 0.2)], "row_no long, prediction int, p_ham double, p_spam double")
    cat = spark.createDataFrame([(1, 70), (2, 71)], "row_no long, doc_id long")
    assert {r["doc_id"] for r in ev.align_predictions(preds, cat).collect()} == {70, 71}
    with pytest.raises(ev.AlignmentError):
        ev.align_predictions(preds, cat.where("row_no = 1"))


def test_rows_of_documents_are_not_gathered_to_be_joined(spark):
    docs = spark.createDataFrame([(1, "spam", "test"), (2, None, "test")], "doc_id long, label string, split string")
    features = spark.createDataFrame([(1, [(1, 2)]), (2, [])], "doc_id long, entries array<struct<feature_id: int, tf: long>>")
    weights = spark.createDataFrame([(1, 0.5)], "feature_id int, weight double")
    found = ev.with_truth(md.score_documents(features, weights), docs)
    assert {(r["doc_id"], r["margin"], r["y"]) for r in found.collect()} == {(1, 1.0, 1), (2, 0.0, None)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The weights are sent to all executors, and only they.
    initial = plan.split("== Initial Plan ==")[0]
    assert initial.count("BroadcastExchange") == 1 and initial.count("SortMergeJoin") == 2
