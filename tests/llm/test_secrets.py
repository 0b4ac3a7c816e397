from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mailsift.llm.rows import documents
from mailsift.llm.secrets import GENERAL_RULES, RULES, find_secrets, masked
from mailsift.llm.trigram_queries import trigram_query

# All credentials here are made up for the test.
TEXTS = [
    None, "", "nothing here", "password=abc", "password=abcdef", "🙂 PassWD : 'hunter2hunter' and token=secret: abcdefgh",
    "xAKIA" + "A1" * 8 + " AKIAAKIA" + "B" * 12 + " AKIASHORT", "0123456789abcdef01234567 " + "f" * 23, "é " * 500 + "api_key==\"k/k+k=k\"",
    "API-KEY=abcdefgh apikey=abcdefgh,token:token:token:token", "toKen=abcdefgh", "ghp_" + "a1B2" * 9, "db://user:pass12@host.example/x",
    "token = \"" + "ab12" * 10 + "\"", "-----BEGIN RSA PRIVATE KEY-----", "secret=\n\nabcdefgh", "word " * 30_000 + "token=tail-value",
]


def _expected(text: str) -> list[tuple]:
    kinds = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(kinds.items()):
        # re.I also folds two signs outside ASCII, which the rules don't.
        for m in pattern.finditer(text.replace("K", "?").replace("ſ", "?")):
            if len(m[group]) >= least:
                found.append((m.start(), order, m.end(), kind))
    return sorted(found)


def test_secrets(spark):
    rows = find_secrets(spark.createDataFrame([*enumerate(TEXTS), (4, TEXTS[4])], "doc_id long, text string")).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        found = [(s["start"], s["order"], s["end"], s["kind"]) for s in row["secrets"]]
        assert [s for s in found if s[1] < len(GENERAL_RULES)] == _expected(row["text"] or ""), row["text"][:60]
        assert found == sorted(found)
    more = {s["kind"] for row in rows for s in row["secrets"]}
    assert {"code_host", "url_login", "private_key"} <= more


def test_secrets_of_rows_without_an_id(spark):
    texts = [TEXTS[4], TEXTS[6], "clean", None]
    rows = find_secrets(spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")).collect()
    found = {r["text"]: [(s["start"], s["order"], s["end"], s["kind"]) for s in r["secrets"] if s["order"] < 3] for r in rows}
    assert len(rows) == 4 and found == {t: _expected(t or "") for t in texts}


def test_secrets_of_documents(spark, data_root):
    rows = find_secrets(documents(spark, f"{data_root}/sf0.01").select("doc_id", "text")).collect()
    found = {r["doc_id"]: [(s["start"], s["order"], s["end"], s["kind"]) for s in r["secrets"] if s["order"] < 3] for r in rows}
    assert found == {r["doc_id"]: _expected(r["text"]) for r in rows}
    assert sum(map(bool, found.values())) > 5


def test_no_documents(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_masking(spark):
    docs = spark.createDataFrame([(1, "é password=abcdef0123456789abcdef0123 end"), (2, None), (3, "clean")], "doc_id long, text string")
    rows = find_secrets(docs).select("doc_id", masked(F.col("text"), F.col("secrets")).alias("text")).collect()
    assert dict(map(tuple, rows)) == {1: "é [assign] end", 2: None, 3: "clean"}


@pytest.mark.parametrize(
    "pattern,clauses",
    [
        ("abcd", [{"abc", "bcd"}]),
        ("(ab|xyz)c", [{"abc"}, {"xyz", "yzc"}]),
        ("(ab|xyz)", None),
        ("ab[cd]", [{"abc"}, {"abd"}]),
        ("(abc|XyZ)[0-9]+", [{"abc"}, {"xyz"}]),
        ("ab_?cd", [{"abc", "bcd"}, {"ab_", "b_c", "_cd"}]),
        ("[0-9a-f]{24,}", None),
        ("(abc)*def", [{"def"}]),
    ],
)
def test_trigram_queries(pattern, clauses):
    found = trigram_query(pattern)
    assert found is None if clauses is None else sorted(map(sorted, found)) == sorted(map(sorted, clauses))


def test_only_rules_without_fixed_text_scan_everything():
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) is None] == ["hex"]


def test_time_grows_with_the_matches_of_a_text(spark):
    from time import perf_counter

    # Made-up credentials, many in one text.
    took = {}
    for n in (500, 4_000, 32_000):
        text = " ".join(f"token=value{i:06}" for i in range(n))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = perf_counter()
        row = find_secrets(docs).select("secrets", masked(F.col("text"), F.col("secrets")).alias("text")).first()
        took[n] = perf_counter() - start
        assert [s["start"] for s in row["secrets"]] == [18 * i for i in range(n)]
        assert row["text"] == " ".join(["[assign]"] * n)
    assert took[32_000] < 16 * max(0.3, took[4_000])


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "token=abcdefgh", "a", "b", "c")], "doc_id long, text string, _rules string, _found_id string, _row string")
    row = find_secrets(docs).first()
    assert row[:5] == (1, "token=abcdefgh", "a", "b", "c") and len(row["secrets"]) == 1
