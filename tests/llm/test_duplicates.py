from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm.components import connected_components
from mailsift.llm.exact_duplicates import PRIMES, Fingerprint, combine, exact_duplicates
from mailsift.llm.near_duplicates import near_duplicates
from mailsift.llm.rows import documents, map_groups

DOCS = "doc_id long, text string"


def _expected_copies(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((i, min(g), len(g), i == min(g)) for g in groups.values() for i in g)


def _odd_texts():
    """Made-up rows: nulls, blanks, white space of all kinds, repeated rows and long texts."""
    long = "line of text\n" * 20_000
    return [(9, None), (8, ""), (7, " "), (6, "\t\n "), (5, "a b"), (4, "a\t\tb"), (3, "a b "), (3, "a b "), (2, "é b"), (1, long), (0, long + "x"), (10, long)]


@pytest.mark.parametrize("primes", [PRIMES, (3, 5)])  # with tiny primes, different texts share fingerprints
def test_exact_duplicates(spark, primes):
    rows = _odd_texts() + [(100 + i, f"text {i % 40}") for i in range(120)]
    found = exact_duplicates(spark.createDataFrame(rows, DOCS), {"digest": F.sha2("text", 256)}, primes).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found) == _expected_copies(rows)
    assert {r["digest"] for r in found if r["doc_id"] == 4} == {hashlib.sha256(b"a b").hexdigest()}


def test_exact_duplicates_of_nothing(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprints_combine():
    fingerprint = Fingerprint()
    fingerprint.start()
    left, right = b"some text" * 1000, b"more\x00text" * 777
    for prime, a, b, both in zip(PRIMES, fingerprint.of(left), fingerprint.of(right), fingerprint.of(left + right)):
        assert combine(a, b, len(right), prime) == both


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected_groups(rows):
    sets = {i: _shingles(text) for i, text in rows}
    root = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    return sorted((i, len(sets[i]), root[i]) for i, _ in rows)


def _varied_texts():
    """Made-up texts: families that drift apart word by word, so that some links only just hold."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(9000, None), (9001, ""), (9002, "  "), (9003, "One two"), (9004, "one\ttwo"), (9005, "one two three"), (9006, "A" * 5000)]
    shared = " ".join(draw.choices(words, k=30))
    for family in range(12):
        text = draw.choices(words, k=draw.choice([8, 20, 60, 150, 400]))
        for copy in range(12):
            text = list(text)
            for _ in range(draw.choice([0, 1, 1, 2])):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((family * 100 + copy, " ".join(text) + (" " + shared if copy % 5 == 0 else "")))
    return rows


@pytest.mark.parametrize("limits", [{}, {"tree_limit": 3, "block_shingles": 500}])
def test_near_duplicates(spark, limits):
    rows = _varied_texts()
    found = near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3), **limits)
    assert sorted(map(tuple, found.collect())) == _expected_groups(rows)


def test_tasks_stay_small_when_unlike_texts_share_a_template(spark, monkeypatch):
    """Made-up texts with most words in common: one group of near copies, some pairs, and many that link to nothing."""
    template, draw = " ".join(f"t{i}" for i in range(60)), random.Random(7)
    rows = []
    for i in range(260):
        own = [f"x{i if i >= 60 else 0}-{k}" for k in range(15)]
        own[draw.randrange(15)] = f"y{i}"
        rows.append((i, f"{template} {' '.join(own)}"))
        if i % 10 == 0:
            rows.append((1000 + i, f"{template} {' '.join(own[:-1])} z"))
    held = []

    def watched(df, key, step, schema):
        if "text" in df.columns:
            held.extend(r["n"] for r in df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).collect())
        return map_groups(df, key, step, schema)

    monkeypatch.setattr("mailsift.llm.near_duplicates.map_groups", watched)
    monkeypatch.setattr("mailsift.llm.near_duplicates.PIVOTS", 8)
    found = near_duplicates(spark.createDataFrame(rows, DOCS), tree_limit=50, block_shingles=40 * 71)
    assert sorted(map(tuple, found.collect())) == _expected_groups(rows)
    assert len(held) > 10 and max(held) <= 3 * 40  # blocks of about 40 texts, two in a task


def test_unlike_texts_with_a_common_passage_are_hardly_compared(spark, monkeypatch):
    """Made-up texts that all quote one passage; a few of them have near copies."""
    passage, draw = " ".join(f"p{i}" for i in range(12)), random.Random(3)
    rows, expected = [], {}
    for i in range(3000):
        own = [f"x{draw.randrange(10**6)}" for _ in range(24)]
        rows.append((i, f"{' '.join(own)} {passage}"))
        expected[i] = i
        if i % 300 == 0:
            rows.append((10_000 + i, f"{' '.join(own)} {passage} end"))
            expected[10_000 + i] = i
    compared = []

    def watched(df, key, step, schema):
        if "text" in df.columns:
            compared.extend(r["n"] ** 2 // 2 for r in df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).collect())
        return map_groups(df, key, step, schema)

    monkeypatch.setattr("mailsift.llm.near_duplicates.map_groups", watched)
    # As in a corpus so large that all counters are full: no shingle seems rare.
    monkeypatch.setattr("mailsift.llm.near_duplicates._frequencies", lambda described: np.full(1 << 20, 9, np.uint8))
    found = near_duplicates(spark.createDataFrame(rows, DOCS), tree_limit=100)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected
    assert sum(compared) < 0.05 * len(rows) ** 2 / 2


def test_near_duplicates_of_documents(spark, small_dir):
    docs = documents(spark, small_dir).select("doc_id", "text")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == _expected_groups([tuple(r) for r in docs.collect()])


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = spark.createDataFrame([*chain, (50, 52), (52, 51), (60, 60)], "a long, b long")
    expected = {i: 0 for i in range(1, 41)} | {51: 50, 52: 50}
    assert dict(map(tuple, connected_components(links).collect())) == expected
