from __future__ import annotations

from mailsift.operators import lexicon as lx


def _words(spark, words):
    return spark.createDataFrame([(i + 1, w) for i, w in enumerate(words)], "feature_id int, word string")


def test_clean_word_list_example(spark):
    got = lx.clean_word_list(_words(spark, [" FREE ", "free", "100%", "% off", "%", "\tWin\r"])).orderBy("feature_id").collect()
    assert [(r["feature_id"], r["word"]) for r in got] == [(1, ""), (2, " off"), (3, "100"), (4, "free"), (5, "win")]


def test_stem_word_list_keeps_lines_whole(spark):
    got = lx.stem_word_list(_words(spark, ["Free", "click here", "agreed", "agreed", ""])).orderBy("feature_id").collect()
    assert [r["term"] for r in got] == ["Free", "click her", "agre", "agre", ""]


def test_dedupe_keeps_first_seen_order_and_is_idempotent(spark):
    words = ["b", "a", "B", "b", "", "a", " a", ""]
    once = lx.dedupe_word_list(_words(spark, words))
    rows = [(r["feature_id"], r["word"]) for r in once.orderBy("feature_id").collect()]
    assert rows == [(1, "b"), (2, "a"), (3, "B"), (4, ""), (5, " a")]
    twice = lx.dedupe_word_list(once)
    assert [(r["feature_id"], r["word"]) for r in twice.orderBy("feature_id").collect()] == rows


def test_expand_word_list(spark):
    seed = lx.stem_word_list(_words(spark, ["free", "$", "money"]))
    mined = spark.createDataFrame(
        [(1, "money"), (2, None), (3, "viagra"), (4, "$"), (5, "win")], "rank int, term string"
    )
    got = lx.expand_word_list(seed, mined, n=3).orderBy("feature_id").collect()
    assert [(r["feature_id"], r["word"], r["term"], r["source"]) for r in got] == [
        (1, "free", "free", "seed"),
        (2, "$", "$", "seed"),
        (3, "money", "monei", "seed"),
        (4, "viagra", "viagra", "mined"),
    ]
