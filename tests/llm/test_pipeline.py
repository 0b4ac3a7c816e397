from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from mailsift.llm.rows import documents, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, *texts: str | None, ids: list | None = None):
    rows = [(ids[i] if ids else i, t, "en" if i % 2 else None, "a", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).coalesce(1)


def _left(docs) -> list:
    assert docs.columns == [part.split()[0] for part in DOCS.split(", ")]
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_equal_texts_leave_one_row(spark):
    docs = _docs(spark, "a b", "a  b", "c", "c", "c", "other", None, "", ids=[7, 1, 5, 5, None, 5, 2, 3])
    # One id has two texts, and two rows are the same: only copies of a text go.
    assert sorted(map(str, _left(pipeline.without_copies(spark, docs, "")))) == sorted(map(str, [(7, "a b"), (5, "c"), (5, "other"), (2, None)]))


def test_similar_texts_leave_one_row(spark):
    long = " ".join(f"w{i}" for i in range(100))
    docs = _docs(spark, long + " x", long + " y", "quite another text of more than five words", long, None, "", ids=[4, 4, 4, 1, None, 2])
    assert sorted(map(str, _left(pipeline.without_near_copies(spark, docs, "")))) == sorted(
        map(str, [(4, long + " x"), (4, "quite another text of more than five words"), (None, None), (2, "")])
    )


def test_texts_in_no_language_go(spark, data_root):
    docs = documents(spark, os.path.join(data_root, "sf0.01")).select(*(part.split()[0] for part in DOCS.split(", ")))
    # Made-up rows: nothing to read, numbers, a short word, and the ids of other rows.
    odd = _docs(spark, None, "", "12 34 !", "Hm.", ids=[0, 1, 2, 3])
    before, after = Counter(_left(docs)), Counter(_left(pipeline.in_known_languages(spark, docs.unionByName(odd), "")))
    assert not after - before - Counter([(3, "Hm.")])
    assert sum((before - after).values()) <= 0.002 * sum(before.values())
    assert after[(3, "Hm.")] == 1


def test_without_a_known_language_letters_decide(spark):
    docs = _docs(spark, "Words of some length, enough to be judged by a network that has learned.", "123", None)
    docs = docs.withColumn("lang", docs["lang"].substr(1, 0)).replace("", None, ["lang"])
    assert [i for i, _ in _left(pipeline.in_known_languages(spark, docs, ""))] == [0]


def test_secrets_are_masked_and_rows_stay(spark):
    # A made-up credential.
    docs = _docs(spark, "token=abcdefgh ok", None, "", "plain", "plain", ids=[1, 1, None, 2, 2])
    rows = pipeline.without_secrets(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"], r["n_chars"]) for r in rows) == Counter(
        [(1, "[assign] ok", 11), (1, None, None), (None, "", 0), (2, "plain", 5), (2, "plain", 5)]
    )


def test_all_rows_are_packed(spark):
    from tokenizers import Tokenizer

    docs = _docs(spark, "some words", "some words", None, ids=[1, 1, 2])
    n = len(Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode("some words", add_special_tokens=False).ids)
    assert sum(r["length"] for r in pipeline.packed(spark, docs, "").collect()) == 2 * n + 3


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_an_empty_table_passes_every_stage(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], DOCS), "").isEmpty()
