from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from mailsift.plans import corpus, messages
from mailsift.sources import store as st
from mailsift.sources.tables import read_table
from mailsift.streaming import labels as sl
from mailsift.streaming import mail as sm


def _stage_in_batches(df, path, n):
    """Write a table as ``n`` Parquet files in arrival order, so a stream reads it in several batches."""
    ordered = df.withColumn("_b", (F.monotonically_increasing_id() % n))
    for b in range(n):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(path)


def test_a_broken_stream_goes_on_where_it_stopped(spark, small_dir, scratch, monkeypatch):
    src, root = f"{scratch}/mail_in", f"{scratch}/store"
    _stage_in_batches(read_table(spark, small_dir, "mail_raw"), src, 4)
    labels = read_table(spark, small_dir, "label_index")
    write, written = st.write_attempt, []

    def breaking(df, base, key, **more):
        if key == "batch_id=2" and written.count(key) == 0:
            written.append(key)
            raise OSError("the disk is gone")
        written.append(key)
        return write(df, base, key, **more)

    monkeypatch.setattr(st, "write_attempt", breaking)
    # The first start knows only some labels, and breaks between its second and third batch.
    with pytest.raises(StreamingQueryException):
        sm.ingest_stream(spark, sm.read_mail_stream(spark, src, max_files_per_trigger=1), labels.where("line_no % 3 = 0"), root, f"{root}/_cp")
    assert 0 < sm.read_stream_store(spark, root).where("text != ''").count() < corpus.documents(spark, small_dir).where("text != ''").count()
    # The third start finds nothing new.
    for _ in range(2):
        sm.ingest_stream(spark, sm.read_mail_stream(spark, src, max_files_per_trigger=1), labels, root, f"{root}/_cp")
    assert [written.count(f"batch_id={b}") for b in range(4)] == [1, 1, 2, 1]
    got = {r["doc_id"]: (r["label"], r["split"], r["text"]) for r in sm.read_stream_store(spark, root).collect()}
    assert got == {r["doc_id"]: (r["label"], r["split"], r["text"]) for r in corpus.documents(spark, small_dir).collect()}
    errors = {r["doc_id"]: r["reason"] for r in sm.read_stream_errors(spark, root).collect()}
    assert errors == {r["doc_id"]: r["reason"] for r in corpus.errors(spark, small_dir).collect()}


def test_stream_labels_equal_batch_labels(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "label_index")
    src = f"{scratch}/labels_in"
    _stage_in_batches(lines, src, 3)
    root = f"{scratch}/labels"
    sl.label_stream(spark, sl.read_label_stream(spark, src, max_files_per_trigger=1), root, f"{root}/_cp")
    got = {(r["doc_id"], r["label"]) for r in sl.read_labels(spark, root).collect()}
    assert got == {(r["doc_id"], r["label"]) for r in messages.read_label_index(spark, small_dir).collect()}
    rejects = {(r["line_no"], r["line"]) for r in sl.read_quarantine(spark, root).collect()}
    assert rejects == {(r["line_no"], r["line"]) for r in messages.label_index_rejects(spark, small_dir).collect()}


def test_stream_scores_equal_batch_scores(spark, small_dir, scratch):
    from mailsift.operators import models as md
    from mailsift.operators.features import term_frequencies
    from mailsift.plans import scoring

    raw = read_table(spark, small_dir, "mail_raw")
    src = f"{scratch}/mail_in"
    _stage_in_batches(raw, src, 3)
    root = f"{scratch}/scores"
    model = scoring.model_weights(spark, small_dir, "wordlist")
    sm.score_stream(spark, sm.read_mail_stream(spark, src, max_files_per_trigger=1), model, root, f"{root}/_cp")
    got = {r["doc_id"]: (round(r["margin"], 9), r["prediction"]) for r in sm.read_scores(spark, root).collect()}
    files = read_table(spark, small_dir, "mail_raw").select("doc_id").distinct()
    docs = corpus.documents(spark, small_dir).join(files, "doc_id", "left_semi")
    want = {
        r["doc_id"]: (round(r["margin"], 9), r["prediction"])
        for r in md.score_terms(term_frequencies(docs), docs, model).collect()
    }
    assert got == want
