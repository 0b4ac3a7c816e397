from __future__ import annotations

import html as pyhtml
import re
import tracemalloc

import pandas as pd
from pyspark.sql import functions as F

import pytest
from mailsift.functions import stemming
from mailsift.functions import text as tx
from mailsift.operators.messages import stemmed_text


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_normalize_text(spark):
    assert _one(spark, tx.normalize_text, "Café costs $100, 50% OFF!") == "caf  costs $100  50% off"
    assert _one(spark, tx.normalize_text, "  Über\tnaïve  ") == "ber na ve"
    assert _one(spark, tx.normalize_text, None) is None


def test_normalize_text_of_every_kind_of_character(spark):
    text = "".join(map(chr, range(1, 0x250))) + "\u2028\U0001f600z"
    assert _one(spark, tx.normalize_text, text) == re.sub("[^A-Za-z0-9$% ]", " ", text).lower().strip(" ")


def test_tokenize_adds_one_marker(spark):
    assert _one(spark, lambda c: tx.tokenize(tx.normalize_text(c)), "Win  $100 now") == ["win", "$100", "now", "$"]
    assert _one(spark, lambda c: tx.tokenize(tx.normalize_text(c)), "!!!") == ["$"]
    assert _one(spark, lambda c: tx.tokenize(tx.normalize_text(c)), None) is None


def test_stemmed_text(spark):
    assert _one(spark, stemmed_text, "Agreed: the ponies were RUNNING!") == "agre the poni were run $"


def test_split_buckets_of_first_ids(spark):
    df = spark.range(1, 11).select(F.col("id").alias("doc_id"))
    got = [r["b"] for r in df.select(tx.split_bucket(F.col("doc_id")).alias("b")).orderBy("doc_id").collect()]
    assert got == [68, 95, 26, 47, 48, 33, 7, 48, 91, 67]
    splits = [r["s"] for r in df.select(tx.split_of(F.col("doc_id")).alias("s")).orderBy("doc_id").collect()]
    assert splits == ["train", "train", "train", "train", "train", "train", "test", "train", "train", "train"]


def _html_rule(doc: str | None) -> str | None:
    """The visible-text rules written with Python's re and html modules, for comparison."""
    if doc is None:
        return None
    s = re.sub(r"(?is)<script\b[^>]*>.*?(?:</script\s*>|\Z)", "", doc)
    s = re.sub(r"(?is)<style\b[^>]*>.*?(?:</style\s*>|\Z)", "", s)
    s = re.sub(r"(?s)<!--.*?(?:-->|\Z)", "", s)
    s = re.sub(r"(?is)<head\b[^>]*>.*?</head\s*>", "", s)
    s = re.sub(r"(?i)</?(?:" + "|".join(tx.BLOCK_TAGS) + r")\b[^>]*>", " ", s)
    s = re.sub(r"(?s)<[A-Za-z/!?][^>]*>", "", s)
    s = pyhtml.unescape(s)
    return re.sub(r"\s+", " ", s).strip(" ")


def test_html_to_text_rules(spark):
    page = (
        "<html><head><title>T</title><style>p{x:1}</style></head><body>"
        "<script>var s = '</p>';</script><p>Hello<b>World</b></p><!-- hidden --><div>A &amp;lt; B &eacute;</div>"
        "<ul><li>one</li><li>two</li></ul>"
    )
    got = _one(spark, tx.html_to_text, page)
    assert got == "HelloWorld A &lt; B é one two"
    assert _one(spark, tx.html_to_text, None) is None


def test_html_to_text_matches_python_on_pages(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html")
    got = {r["page_id"]: r["t"] for r in pages.select("page_id", tx.html_to_text(F.col("html")).alias("t")).collect()}
    for r in pages.collect():
        assert got[r["page_id"]] == _html_rule(r["html"]), r["page_id"]


def test_assemble_text_order(spark):
    df = spark.createDataFrame(
        [(None, "<p>Hi</p>", "a\r\nb"), ("S", None, "x\n"), ("", None, None)], "subject string, html string, plain string"
    )
    got = [r["t"] for r in df.select(tx.assemble_text(F.col("subject"), F.col("html"), F.col("plain")).alias("t")).collect()]
    assert got == ["null\nHi\na\nb\n", "S\nx\n", "\n"]


@pytest.mark.parametrize(
    "page,expected",
    [
        ("<p>a</p><!-- <script> off --><p>visible</p>", "a visible"),
        ("<p>a</p><script>'<!--'</script><p>b</p>", "a b"),
        ("a<style><!-- x --></style>b", "ab"),
        ('<img alt="x > y">seen <a title=\'1>0\'>link</a>', "seen link"),
        ("<a title=it's>that isn't hidden</a>", "that isn't hidden"),
        ('<p class="open>one</p> two', "one two"),
    ],
)
def test_html_that_hides_other_html(spark, page, expected):
    assert _one(spark, tx.html_to_text, page) == expected


def test_stemming_holds_the_tokens_of_few_texts_at_once():
    clean = pd.Series([f"running ponies {i} " * 200 for i in range(3000)] + [None])
    tracemalloc.start()
    stemmed = stemming._stem_clean_text.func(clean)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert stemmed[7] == "run poni 7 " * 200 + "$" and stemmed[3000] is None
    assert most < 4 * clean.str.len().sum()
