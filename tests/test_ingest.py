from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailsift.operators.messages import _parse_batches
from mailsift.plans import corpus, messages
from mailsift.plans.ingest import ingest_to_store
from mailsift.session import SMALL_BATCH_BYTES
from mailsift.sources import mail
from mailsift.sources import store as st
from mailsift.sources.tables import read_table

TEXT_LAW = re.compile(r"([a-z0-9$%]+ )*\$")


@pytest.fixture(scope="module")
def ingested(spark, small_dir):
    return {r["doc_id"]: r for r in corpus.documents(spark, small_dir).collect()}


def test_ids_are_never_lost(spark, small_dir, ingested):
    files = {r["doc_id"] for r in read_table(spark, small_dir, "mail_raw").select("doc_id").collect()}
    labelled = {r["doc_id"] for r in messages.read_label_index(spark, small_dir).collect()}
    assert set(ingested) == files | labelled


def test_text_law_and_errors(spark, small_dir, ingested):
    errors = {r["doc_id"]: r["reason"] for r in corpus.errors(spark, small_dir).collect()}
    for doc_id, r in ingested.items():
        if doc_id in errors:
            assert r["text"] == ""
        else:
            assert TEXT_LAW.fullmatch(r["text"]), (doc_id, r["text"][:80])
    assert set(errors.values()) <= {"missing_file", "empty_file", "unknown_charset"}


def test_resume_and_upsert_equal_one_run(spark, small_dir, ingested):
    want = {d: (r["label"], r["split"], r["text"]) for d, r in ingested.items()}
    resumed = messages.resume_ingest(spark, small_dir, n_batches=3, stop_after=1).collect()
    assert {r["doc_id"]: (r["label"], r["split"], r["text"]) for r in resumed} == want
    assert len(resumed) == len(want)
    merged = messages.upsert_documents(spark, small_dir).collect()
    assert {r["doc_id"]: (r["label"], r["split"], r["text"]) for r in merged} == want


def test_merging_the_same_batch_twice_changes_nothing(spark, small_dir, scratch):
    raw = mail.scan_messages(spark, small_dir)
    root = f"{scratch}/store"
    ingest_to_store(spark, raw, read_table(spark, small_dir, "label_index"), root)
    first = st.read_store(spark, root).select("doc_id", "label", "split", "text")
    batch = first.where(F.col("doc_id") % 2 == 0).withColumn("text", F.lit("changed $"))
    st.upsert(spark, root, batch)
    once = sorted(tuple(r) for r in st.read_store(spark, root).select("doc_id", "label", "split", "text").collect())
    st.upsert(spark, root, batch)
    twice = sorted(tuple(r) for r in st.read_store(spark, root).select("doc_id", "label", "split", "text").collect())
    assert once == twice
    assert all(t == "changed $" for d, _l, _s, t in once if d % 2 == 0)


def test_label_updates_equal_full_run(spark, small_dir, ingested):
    got = {r["doc_id"]: (r["label"], r["split"], r["text"]) for r in messages.apply_label_updates(spark, small_dir).collect()}
    assert got == {d: (r["label"], r["split"], r["text"]) for d, r in ingested.items()}


def test_json_round_trip(spark, small_dir, ingested):
    back = messages.documents_from_json(spark, small_dir).collect()
    assert {r["doc_id"]: (r["label"], r["split"], r["text"]) for r in back} == {
        d: (r["label"], r["split"], r["text"]) for d, r in ingested.items()
    }
    one = messages.documents_json(spark, small_dir).where(F.col("doc_id") == min(ingested)).first()["json"]
    assert one.startswith('{"file_name":"')


def test_odd_tables_ingest(spark, odd_dir):
    docs = corpus.documents(spark, odd_dir)
    assert docs.count() == docs.select("doc_id").distinct().count()
    # Some of these files have another id in their name than in the table.
    resumed = messages.resume_ingest(spark, odd_dir, n_batches=4, stop_after=2)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, docs.select(resumed.columns).collect()))


def test_ingest_into_existing_store_upserts(spark, small_dir, scratch, ingested):
    from mailsift.plans.ingest import ingest_into_store

    raw = mail.scan_messages(spark, small_dir)
    labels = read_table(spark, small_dir, "label_index")
    root = f"{scratch}/store"
    ids = sorted(ingested)
    half = ids[len(ids) // 2]
    # First the lower half of the files, then everything: the second run upserts into the first.
    ingest_into_store(spark, raw.where(F.col("doc_id") < half), labels, root)
    ingest_into_store(spark, raw, labels, root)
    got = {r["doc_id"]: (r["label"], r["split"], r["text"]) for r in st.read_store(spark, root).collect()}
    assert got == {d: (r["label"], r["split"], r["text"]) for d, r in ingested.items()}
    errors = {r["doc_id"]: r["reason"] for r in st.read_store(spark, root, "errors").collect()}
    assert errors == {r["doc_id"]: r["reason"] for r in corpus.errors(spark, small_dir).collect()}
    # Running it again changes nothing.
    ingest_into_store(spark, raw, labels, root)
    again = {r["doc_id"]: (r["label"], r["split"], r["text"]) for r in st.read_store(spark, root).collect()}
    assert again == got


def test_vocabulary_estimate_is_within_two_percent(spark, small_dir):
    from mailsift.plans import featurise

    est = {r["scope"]: r["estimate"] for r in featurise.approx_vocabulary_size(spark, small_dir).collect()}
    terms = corpus.documents(spark, small_dir).select("split", F.explode(F.split("text", " ")).alias("t")).where("t != ''")
    exact = {"all": terms.select("t").distinct().count()}
    for s in ("train", "test"):
        exact[s] = terms.where(F.col("split") == s).select("t").distinct().count()
    assert set(est) == set(exact)
    for scope, n in exact.items():
        assert abs(est[scope] - n) <= 0.02 * n
    assert exact["all"] == corpus.vocabulary(spark, small_dir).count()


def _messages(spark, copies):
    """Deliveries (id, second, content), made up for the test."""
    from datetime import datetime, timedelta

    start = datetime(2024, 1, 1)
    rows = [(i, start + timedelta(seconds=s), len(c), bytearray(c.encode())) for i, s, c in copies]
    return spark.createDataFrame(rows, "doc_id long, received_at timestamp, length long, content binary")


def _lines(spark, *lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")


def test_stopped_ingest_resumes_over_grown_input(spark, scratch):
    mail_at_first = [(i, 0, f"Subject: s{i}\n\nbody") for i in range(0, 60, 3)]
    later = [(i, 9, f"Subject: s{i}\n\nbody") for i in [1, 2, 500, -7]]
    root = f"{scratch}/grown"
    ingest_to_store(spark, _messages(spark, mail_at_first), _lines(spark, "spam ../data/inmail.3"), root, n_batches=4, only_batches=[0, 1])
    ingest_to_store(spark, _messages(spark, mail_at_first + later), _lines(spark, "ham ../data/inmail.3", "spam ../data/inmail.900"), root, n_batches=4)
    rows = {r["doc_id"]: r["label"] for r in st.read_store(spark, root).collect()}
    assert sorted(rows) == sorted({i for i, _, _ in mail_at_first + later} | {900})
    assert st.read_store(spark, root).count() == len(rows)
    assert rows[3] == "ham" and rows[900] == "spam"


def test_current_copy_is_the_latest_then_the_greatest(spark):
    from mailsift.operators.messages import current_copies

    copies = [(1, 5, "new"), (1, 2, "zzz old"), (1, 5, "new"), (2, 1, "a"), (2, 1, "b"), (3, 0, "")]
    found = {r["doc_id"]: bytes(r["content"]) for r in current_copies(_messages(spark, copies)).collect()}
    assert found == {1: b"new", 2: b"b", 3: b""}


def test_odd_charsets_never_stop_an_ingest(spark, scratch):
    html = "Subject: {s}\nContent-Type: text/html; charset={c}\n\n<p>win</p>"
    odd = ["undefined", "idna", "x\0y", "utf-7", "nope", "utf-8"]
    mail_files = [(i, 0, html.format(s="hi", c=c)) for i, c in enumerate(odd)]
    mail_files += [(10 + i, 0, f"Subject: =?{c}?q?a=2Bb?=\n\nwin") for i, c in enumerate(["undefined", "utf-7", "idna"])]
    root = f"{scratch}/charsets"
    ingest_to_store(spark, _messages(spark, mail_files), _lines(spark), root)
    rows = {r["doc_id"]: r["text"] for r in st.read_store(spark, root).collect()}
    reasons = {r["doc_id"]: r["reason"] for r in st.read_store(spark, root, "errors").collect()}
    assert len(rows) == len(mail_files)
    assert reasons == {i: "unknown_charset" for i in (0, 1, 2, 4)}
    assert rows[5] == "hi win $"


def test_a_merge_writes_only_the_ranges_it_touches(spark, scratch):
    root = f"{scratch}/ranges"
    first = [(i, 0, f"Subject: s{i}\n\nbody" if i % 10 else "") for i in range(40)]
    old = ingest_to_store(spark, _messages(spark, first), _lines(spark, "spam ../data/inmail.3"), root, n_batches=4)
    before = {table: st.batch_paths(spark, old, table) for table in ("docs", "errors")}
    changed = spark.createDataFrame([(10, "ham", "train", "now read $"), (11, "ham", "test", "x $")], "doc_id long, label string, split string, text string")
    new = st.upsert(spark, root, changed)
    for table, paths in before.items():
        after = st.batch_paths(spark, new, table)
        assert len(paths) == len(after) == 4
        assert [b for b in paths if paths[b] != after[b]] == [1]
    rows = {r["doc_id"]: r["text"] for r in st.read_store(spark, root).collect()}
    assert len(rows) == st.read_store(spark, root).count() == 40
    assert (rows[10], rows[11], rows[12]) == ("now read $", "x $", "s12 bodi $")
    assert sorted(r["doc_id"] for r in st.read_store(spark, root, "errors").collect()) == [0, 20, 30]
    # Many new ids get a range of their own, next to those that stay.
    fresh = spark.range(100, 130).selectExpr("id AS doc_id", "'ham' AS label", "'train' AS split", "'$' AS text", "'why' AS reason", "'m' AS message")
    last = st.upsert(spark, root, fresh, batch_rows=50)
    assert {b for b, path in st.batch_paths(spark, last, "docs").items() if last in path} == {4}
    assert st.read_store(spark, root).count() == 70
    assert st.read_store(spark, root, "errors").count() == 33


def test_an_id_delivered_very_often_is_reduced_in_place(spark):
    from mailsift.operators.messages import collapse_frequent_copies, current_copies

    raw = _messages(spark, [(1, i % 50, f"c{i:04}") for i in range(300)] + [(2, 0, "a"), (2, 1, "b"), (3, 0, "")])
    less = collapse_frequent_copies(raw, most=100)
    assert less.columns == raw.columns
    assert {r["doc_id"]: r["count"] for r in less.groupBy("doc_id").count().collect()} == {1: 1, 2: 2, 3: 1}
    assert sorted(map(str, current_copies(less).collect())) == sorted(map(str, current_copies(raw).collect()))


def test_relabelling_keeps_errors(spark, scratch):
    from mailsift.operators.messages import relabelled

    root = f"{scratch}/relabel"
    ingest_to_store(spark, _messages(spark, [(1, 0, ""), (2, 0, "Subject: a\n\nb"), (3, 0, "")]), _lines(spark, "spam ../data/inmail.1"), root)
    labels = spark.createDataFrame([(1, "ham"), (2, "spam"), (8, "ham")], "doc_id long, label string")
    st.upsert(spark, root, relabelled(st.read_store(spark, root), labels))
    assert {r["doc_id"]: (r["label"], r["text"]) for r in st.read_store(spark, root).collect()} == {
        1: ("ham", ""), 2: ("spam", "a b $"), 3: (None, ""), 8: ("ham", "")
    }
    assert {r["doc_id"]: r["reason"] for r in st.read_store(spark, root, "errors").collect()} == {1: "empty_file", 3: "empty_file", 8: "missing_file"}


def test_large_messages_are_decoded_few_at_a_time():
    content = b"Subject: offer\n\n" + b"word " * 100_000
    batch = pa.record_batch({"doc_id": pa.array(range(20)), "content": pa.array([content] * 20)})
    found = list(_parse_batches([batch], ()))
    assert [i for part in found for i in part["doc_id"].to_pylist()] == list(range(20))
    assert max(part.num_rows for part in found) * len(content) <= SMALL_BATCH_BYTES
