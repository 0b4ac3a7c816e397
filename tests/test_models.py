from __future__ import annotations

import math
import random

import numpy as np
import pytest

from mailsift.operators import models as md

ENTRY = "array<struct<feature_id:int,tf:bigint>>"


def _matrix(spark, n=60, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rng.random() < 0.6 else 0
        entries = []
        if rng.random() < (0.7 if y else 0.2):
            entries.append((1, rng.randint(1, 3)))
        if rng.random() < (0.2 if y else 0.6):
            entries.append((2, rng.randint(1, 2)))
        entries.append((3, 1))  # the end marker: every document has it once
        split = "train" if i < n - 10 else "test"
        rows.append((i + 1, y, split, entries))
    rows.append((n + 1, None, "train", [(1, 5), (3, 1)]))  # unlabelled: scored, never trained on
    rows.append((n + 2, 1, "train", []))
    return spark.createDataFrame(rows, f"doc_id long, y int, split string, entries {ENTRY}"), rows


def _newton(rows, n_features, c=1.0):
    xs, ss = [], []
    for _d, y, split, entries in rows:
        if split != "train" or y is None:
            continue
        x = np.zeros(n_features)
        for f, tf in entries:
            x[f - 1] += tf
        xs.append(x)
        ss.append(1.0 if y == 1 else -1.0)
    X, s = np.array(xs), np.array(ss)
    w = np.zeros(n_features)
    for _ in range(100):
        m = s * (X @ w)
        p = 1.0 / (1.0 + np.exp(m))
        g = w - c * (X.T @ (s * p))
        h = np.eye(n_features) + c * (X.T * (p * (1 - p))) @ X
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


def test_train_logistic_matches_newton_solver(spark):
    feats, rows = _matrix(spark)
    got = {r["feature_id"]: r["weight"] for r in md.train_logistic(feats, 4).collect()}
    want = _newton(rows, 4)
    assert sorted(got) == [1, 2, 3, 4]
    for f in range(1, 5):
        assert got[f] == pytest.approx(want[f - 1], rel=1e-4, abs=1e-6)
    assert got[4] == 0.0
    assert got[3] != 0.0  # the constant marker column is fitted, not pinned at zero


def test_scores_follow_weights_and_ties_predict_spam(spark):
    feats, _rows = _matrix(spark)
    weights = spark.createDataFrame([(1, 1.5), (2, -2.0), (3, 0.0)], "feature_id int, weight double")
    scored = {r["doc_id"]: r for r in md.score_documents(feats, weights).collect()}
    for doc_id, _y, _s, entries in _rows:
        m = sum(tf * {1: 1.5, 2: -2.0, 3: 0.0}[f] for f, tf in entries)
        r = scored[doc_id]
        assert r["margin"] == pytest.approx(m)
        assert r["p_spam"] == pytest.approx(1 / (1 + math.exp(-m)))
        assert r["p_ham"] == pytest.approx(1 - r["p_spam"])
        assert r["prediction"] == (1 if m >= 0 else 0)
    empty = scored[len(_rows)]
    assert empty["margin"] == 0.0 and empty["p_spam"] == 0.5 and empty["prediction"] == 1


def test_read_weights_orientation(spark):
    # Made-up model files: headed with both class orders, and a bare weight column.
    lines = []
    for name, label in (("a", "label 0 1"), ("b", "label 1 0")):
        head = ["solver_type L2R_LR", "nr_class 2", label, "nr_feature 3", "bias -1.000000000000000", "w"]
        body = ["0.5 ", "-1.25e-05 ", "0 "]
        lines += [(name, i + 1, t) for i, t in enumerate(head + body)]
    lines += [("c", 1, "0.25"), ("c", 2, "oops"), ("c", 3, " -2"), ("c", 4, "")]
    df = spark.createDataFrame(lines, "model_name string, line_no long, line string")
    got = {(r["model_name"], r["feature_id"]): (r["weight"], r["nr_feature"]) for r in md.read_weights(df).collect()}
    assert got[("a", 1)] == (-0.5, 3)
    assert got[("a", 2)] == (pytest.approx(1.25e-05), 3)
    assert got[("b", 1)] == (0.5, 3)
    assert got[("c", 1)] == (-0.25, None)
    assert ("c", 2) not in got
    assert got[("c", 3)] == (2.0, None)
    assert len([k for k in got if k[0] == "c"]) == 2


def test_rank_terms_by_absolute_weight(spark):
    named = spark.createDataFrame(
        [(1, "a", 0.5), (2, "b", -0.5), (3, None, 2.0), (4, "d", 0.0), (5, "e", -3.0)],
        "feature_id int, term string, weight double",
    )
    got = [(r["rank"], r["feature_id"]) for r in md.rank_terms(named).orderBy("rank").collect()]
    assert got == [(1, 5), (2, 3), (3, 1), (4, 2), (5, 4)]
    top = [(r["rank"], r["feature_id"]) for r in md.rank_terms(named, 2).orderBy("rank").collect()]
    assert top == [(1, 5), (2, 3)]


def _nb_brute(rows, v, kind):
    train = [(y, e) for _d, y, s, e in rows if s == "train" and y is not None]

    def dense(e):
        x = np.zeros(v)
        for f, tf in e:
            x[f - 1] += tf
        return x

    X = np.array([dense(e) for _y, e in train])
    Y = np.array([y for y, _e in train])
    out = {}
    if kind == "gaussian":
        eps = 1e-9 * X.var(axis=0).max()
        params = {c: (X[Y == c].mean(axis=0), X[Y == c].var(axis=0) + eps, (Y == c).mean()) for c in (0, 1)}
    else:
        params = {}
        for c in (0, 1):
            cnt = X[Y == c].sum(axis=0)
            params[c] = ((cnt + 1) / (cnt.sum() + v), ((Y == c).sum() + 1) / (len(Y) + 2))
    for d, _y, s, e in rows:
        if s != "test":
            continue
        x = dense(e)
        sc = {}
        for c in (0, 1):
            if kind == "gaussian":
                mu, var, prior = params[c]
                sc[c] = math.log(prior) + float(np.sum(-0.5 * np.log(2 * np.pi * var) - (x - mu) ** 2 / (2 * var)))
            else:
                p, prior = params[c]
                sc[c] = math.log(prior) + float(np.sum(x * np.log(p)))
        out[d] = 1 / (1 + math.exp(sc[0] - sc[1]))
    return out


@pytest.mark.parametrize("kind", ["gaussian", "multinomial"])
def test_naive_bayes_matches_closed_form(spark, kind):
    feats, rows = _matrix(spark)
    got = {r["doc_id"]: (r["p_spam"], r["prediction"]) for r in md.naive_bayes(feats, 4, kind).collect()}
    want = _nb_brute(rows, 4, kind)
    assert sorted(got) == sorted(want)
    for d, p in want.items():
        assert got[d][0] == pytest.approx(p, rel=1e-9, abs=1e-12)
        assert got[d][1] == (1 if p >= 0.5 else 0)


def test_train_logistic_with_exact_hessian(spark):
    feats, rows = _matrix(spark)
    got = {r["feature_id"]: r["weight"] for r in md.train_logistic(feats, 4, exact_hessian=True).collect()}
    want = _newton(rows, 4)
    for f in range(1, 5):
        assert got[f] == pytest.approx(want[f - 1], rel=1e-4, abs=1e-6)


def _many_terms(spark, n=1500, n_features=300):
    rng = np.random.default_rng(5)
    often = 1 / np.arange(1, n_features + 1)
    counts = rng.poisson(3 * often, (n, n_features))
    y = (counts @ rng.normal(size=n_features) + rng.normal(size=n) > 0).astype(int)
    rows = [(i, int(y[i]), "train", [(int(f) + 1, int(counts[i, f])) for f in np.flatnonzero(counts[i])]) for i in range(n)]
    return spark.createDataFrame(rows, f"doc_id long, y int, split string, entries {ENTRY}"), rows
