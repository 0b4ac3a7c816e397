"""Property tests: laws that must hold for any input, checked on generated rows."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailsift.functions import text as tx
from mailsift.functions.mime import parse_message
from mailsift.functions.porter import stem_word
from mailsift.operators import features as fx
from mailsift.operators import lexicon as lx

WORDS = st.text(alphabet="abcdefghijklmnopqrstuvwxyz$%0123456789", min_size=1, max_size=12)


@given(st.text(max_size=30))
@settings(max_examples=300, deadline=None)
def test_stemmer_accepts_any_string_and_is_a_function(word):
    out = stem_word(word)
    assert isinstance(out, str)
    assert stem_word(word) == out
    if len(word) <= 2:
        assert out == word


@given(st.binary(max_size=400))
@settings(max_examples=200, deadline=None)
def test_decoder_never_raises(content):
    parts = parse_message(content)
    assert (parts.error is None) or parts.error in {"empty_file", "unknown_charset"}


@given(st.lists(st.lists(WORDS, max_size=8), min_size=1, max_size=12))
@settings(max_examples=8, deadline=None)
def test_counts_sum_to_tokens_and_vocabulary_is_dense(spark, docs):
    rows = [(i, " ".join(ws)) for i, ws in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tf = fx.term_frequencies(df).groupBy("doc_id").agg(F.sum("tf").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in tf} == {i: len(ws) for i, ws in enumerate(docs) if ws}
    vocab = [r["feature_id"] for r in fx.vocabulary(df).collect()]
    assert sorted(vocab) == list(range(1, len({w for ws in docs for w in ws}) + 1))


@given(st.lists(st.text(max_size=15), min_size=1, max_size=15))
@settings(max_examples=8, deadline=None)
def test_cleaning_laws(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in df.select(tx.normalize_text(F.col("text")).alias("c"), tx.normalize_text(F.upper("text")).alias("u")).collect():
        assert re.fullmatch(r"[a-z0-9$% ]*", r["c"])
        assert not r["c"].startswith(" ") and not r["c"].endswith(" ")
    words = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "feature_id int, word string")
    once = lx.dedupe_word_list(words)
    assert sorted(r["word"] for r in once.collect()) == sorted(set(texts))


@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=40, unique=True))
@settings(max_examples=5, deadline=None)
def test_split_depends_on_id_only(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    a = {r["doc_id"]: r["s"] for r in df.select("doc_id", tx.split_of(F.col("doc_id")).alias("s")).collect()}
    b = {r["doc_id"]: r["s"] for r in df.repartition(7).select("doc_id", tx.split_of(F.col("doc_id")).alias("s")).collect()}
    assert a == b
