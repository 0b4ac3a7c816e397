from __future__ import annotations

import pytest

from mailsift.plans import corpus, experiments, scoring


def test_truth_of_predictions(spark, small_dir):
    found = {r["doc_id"]: r["y"] for r in scoring.attach_truth(spark, small_dir).collect()}
    docs = corpus.documents(spark, small_dir).where("split = 'test'")
    assert found == {r["doc_id"]: None if r["label"] is None else int(r["label"] == "spam") for r in docs.collect()}


def test_toxic_slice_ranks_held_out_documents(spark, small_dir):
    top = experiments.toxic_top50_slice(spark, small_dir, k=5).orderBy("rank").collect()
    docs = {r["doc_id"]: r for r in experiments.toxic_documents(spark, small_dir).where("split = 'test'").collect()}
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert all(docs[r["doc_id"]]["label"] == ("spam" if r["y"] else "ham") for r in top)
    assert [r["p_spam"] for r in top] == sorted((r["p_spam"] for r in top), reverse=True)
    # Whoever is on top has more of the keywords than most.
    words = set(experiments.TOXIC_WORDS) - {"$"}
    held = {i: sum(w in words for w in r["text"].split()) for i, r in docs.items()}
    assert held[top[0]["doc_id"]] == max(held.values())
