from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from mailsift.llm import spelling
from mailsift.llm.spelling import near_words, spelling_variants, text_words


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts: dict[str, int], times: int = 5) -> dict:
    form, n_near = {}, {}
    for word in counts:
        near = [other for other in counts if _near(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        n_near[word] = len(near)
        form[word] = best if best is not None and counts[best] >= times * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, n_near[w], counts.get(form[w])) for w, n in counts.items()}


def _made_up_words(seed: int) -> dict[str, int]:
    """Words of few letters with errors in them, so that many are near; and odd ones."""
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 8))) for _ in range(120)}
    words |= {w[:i] + w[i + 1 :] for w in list(words)[:60] for i in [draw.randrange(len(w))] if len(w) > 6}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "zzzzzz" * 40, "zzzzzz" * 40 + "z"}
    return {word: draw.choice([5, 6, 25, 30, 125, 150, 700]) for word in sorted(words)}


@pytest.mark.parametrize("seed, tile", [(1, 1024), (2, 7), (3, 1)])
def test_variants_agree_with_brute_force(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    counts = _made_up_words(seed)
    words = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int").selectExpr("explode(array_repeat(word, n)) word", "1 n")
    found = {row["word"]: (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) for row in spelling_variants(words).collect()}
    assert found == _expected(counts)


def test_large_groups_are_compared_in_blocks(spark):
    counts = _made_up_words(4)
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {row["word"]: (row["n_near"], row["form_n"], row["form"]) for row in near_words(vocabulary, block=8).collect()}
    whole = {row["word"]: (row["n_near"], row["form_n"], row["form"]) for row in near_words(vocabulary).collect()}
    assert found == whole
    assert {word: n for word, (n, *_) in found.items()} == {word: n for word, (_, _, _, n, _) in _expected(counts).items() if n}


def test_words_of_texts(spark):
    texts = ["Ärger, ÄRGER and an Über-word", None, "", "123 ...", "one\ntwo"]
    found = text_words(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    assert Counter(map(tuple, found)) == Counter((i, w) for i, t in enumerate(lowered) for w in re.findall("[A-Za-z\u00c0-\u00ff]+", t))


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).isEmpty()
    assert spelling_variants(spark.createDataFrame([(None,)] * 9 + [("rareword",)] * 4, "word string")).isEmpty()
