from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import decision_lists, language, personal_data, quality_votes
from mailsift.llm.rows import documents, labels
from mailsift.llm.text_statistics import text_statistics

DOCS = "doc_id long, text string"

# Made-up texts with repeats, blank lines, symbols and odd white space.
ODD = [None, "", "  \n ", "a", "a b", "a b c", "a b c a b c", "x x x x x", "a b c d a b c e a b c", "l1 x\nl1 x\n\n\nl1 x", "é #é* |<> \x0b\x0c\r z", "w " * 20_000]


def _statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_statistics(spark, small_dir):
    docs = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD)], DOCS).union(documents(spark, small_dir).select("doc_id", "text"))
    texts = dict(map(tuple, docs.collect()))
    for row in text_statistics(docs).collect():
        assert tuple(row)[1:6] == _statistics(texts[row["doc_id"]]), row["doc_id"]
    assert text_statistics(docs.limit(0)).count() == 0


def test_decision_list_finds_bad_texts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    known = labels(spark, folder).select("doc_id", F.col("quality").alias("label"))
    rows = text_statistics(documents(spark, folder)).join(known, "doc_id").cache()
    apart = F.pmod("doc_id", F.lit(4)) == 0
    rules = decision_lists.fit(rows.where(~apart))
    rejected = decision_lists.rejected_by(rules).isNotNull()
    counts = {tuple(r)[:2]: r["n"] for r in rows.where(apart).groupBy("label", rejected.alias("r")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts.get((1, True), 0) <= 0.01 * counts[1, False]
    assert counts[0, True] >= 0.85 * (counts[0, True] + counts.get((0, False), 0))
    assert decision_lists.fit(rows.limit(0)) == []


@pytest.fixture(scope="module")
def texts(spark, data_root):
    return documents(spark, f"{data_root}/sf0.01")


def test_languages(spark, texts):
    apart = F.pmod("doc_id", F.lit(4)) == 0
    model = language.fit(texts.where(~apart))
    found = language.identify_languages(texts.where(apart), model).join(texts.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(spark.createDataFrame([*enumerate([None, "", "12 !", "ß"])], DOCS), model).collect()}
    assert [odd[i] for i in range(3)] == [("und", 0.0)] * 3 and odd[3][0] in model.languages
    untaught = language.fit(texts.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(texts.limit(3), untaught).collect()} == {"und"}


def test_gradients_by_small_steps():
    rng = np.random.default_rng(1)
    w = language.Weights.drawn(3, rng, 4)
    data, label = rng.integers(1, 9, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        return -np.log(language.position_probabilities(data, w)[:, label, np.arange(5)]).sum() / data.size

    for a, g in zip(w.arrays(), language.gradients(data, label, w)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before = a[at]
        a[at] = before + 1e-2
        up = loss()
        a[at] = before - 1e-2
        down = loss()
        a[at] = before
        assert (up - down) / 2e-2 == pytest.approx(g[at], rel=0.02, abs=1e-4)


def test_votes_tell_good_from_bad(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = documents(spark, folder).join(labels(spark, folder), "doc_id").select("doc_id", "text", F.col("quality").alias("label"))
    apart = F.pmod("doc_id", F.lit(5)) == 0
    voters = quality_votes.fit(rows.where(~apart))
    found = quality_votes.vote(rows.where(apart), voters).join(rows.select("doc_id", "label"), "doc_id").collect()
    assert np.mean([(r["score"] >= 0.3) == r["label"] for r in found]) > 0.97
    odd = quality_votes.vote(spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "a")], DOCS), voters).collect()
    assert len(odd) == 4 and all(0 <= r["score"] <= 1 for r in odd)
    assert quality_votes.fit(rows.limit(0)) is None


def test_personal_data(spark, texts):
    # Made-up personal data; the card numbers are test numbers.
    known = {
        1: ("é write to a.b@mail.example or +1 (988) 555-2485.", [("email", 11, 27), ("phone", 31, 48)]),
        2: ("4111 1111 1111 1111 and 4111111111111112 at 10.0.0.256 or 10.0.0.25", [("ip", 58, 67), ("card", 0, 19)]),
        3: (None, []), 4: ("", []), 5: ("a@b 1.2.3", []), 6: ("7 " * 4000, []),
    }
    field = personal_data.fit(texts)
    rows = personal_data.find_personal_data(spark.createDataFrame([(i, t) for i, (t, _) in known.items()], DOCS), field).collect()
    for row in rows:
        assert [tuple(s) for s in row["fixed"]] == known[row["doc_id"]][1]
        assert all(s["end"] <= f["start"] or f["end"] <= s["start"] for s in row["learned"] for f in row["fixed"])
    national = "please call (212) 555-0187 today"
    assert [kind for kind, _, _ in field.best(personal_data.Lattice.of(national, 0, len(national)))] == [3]

    # Made-up phone list and address: each number of a long list is found whole, and so is a long mail name.
    entry, name = "(555) 555-0187, ", "maximiliana.featherstonehaugh.cholmondeley@intranet"
    long = [(1, entry * 400), (2, f"write to {name} instead")]
    learned = {r["doc_id"]: [tuple(s) for s in r["learned"]] for r in personal_data.find_personal_data(spark.createDataFrame(long, DOCS), field).collect()}
    one = field.best(personal_data.Lattice.of(entry * 3, 0, 3 * len(entry)))[1]
    assert learned[1][1:] == [("phone", one[1] + i * len(entry), one[2] + i * len(entry)) for i in range(399)]
    assert learned[2] == [("email", 9, 9 + len(name))]


def test_windows_of_a_long_text_decide_as_one(texts):
    """Made-up numbers without a line break, many times longer than a window."""
    field, draw = personal_data.train([r["text"][:300] for r in texts.where("text rlike '[0-9@]'").limit(200).collect()]), random.Random(3)
    text = "".join(draw.choices(["555", "0187", "(212)", "-", " ", " ", ".", "+1", "a", "x@y", ", "], k=6000)).strip()
    whole = field.best(personal_data.Lattice.of(text, 0, len(text)))
    assert len(whole) > 100 and list(field.find(text, 0, len(text))) == whole
    blob = "a7" * 500_000
    assert list(personal_data.stretches(f"x {blob} y")) == [(0, len(blob) + 4)]


def test_fixed_patterns_on_chains_and_very_long_words():
    """The places that one plain pattern for a whole address or number gives, without its running time."""
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    number = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(0)
    for text in ("a@b.c%d@e.f", "@@x.y z@x.y@x.y", "a@b@c.d", *("".join(rng.choices("a.@% 1-é", k=40)) for _ in range(3000))):
        assert list(personal_data.mail_addresses(text)) == [m.span() for m in mail.finditer(text)], text
    for text in ("1.2.3.4.5.6.7.8", "01.002.3.4", *("".join(rng.choices("12..a", k=30)) for _ in range(3000))):
        assert [m.span() for m in personal_data.PATTERNS["ip"].finditer(text)] == [m.span() for m in number.finditer(text)], text
    assert personal_data.pattern_spans("a" * 1_000_000 + " @ " + "7" * 1_000_000 + ".1.1.1 x@y.z") == [(0, 2_000_010, 2_000_015)]


def test_field_learns_what_patterns_find(texts):
    """Spans that the patterns find in texts that training hasn't read."""
    rows = [r["text"] for r in texts.where("text rlike '[0-9@]'").collect()]
    field, right, total = personal_data.train(rows[::2]), 0, 0
    for text in rows[1::2]:
        found = {s for a, b in personal_data.stretches(text) for s in field.best(personal_data.Lattice.of(text, a, b))}
        spans = personal_data.pattern_spans(text)
        right, total = right + len(found & set(spans)), total + len(spans)
    assert total > 10 and right >= 0.9 * total


def test_taken_places():
    from mailsift.llm.personal_data import Taken

    spans = [(0, 5, 9), (1, 2, 30), (2, 40, 41), (3, 6, 7)]
    taken = Taken(spans)
    for start in range(45):
        for end in range(start + 1, 46):
            assert taken.overlaps(start, end) == any(start < b and a < end for _, a, b in spans)
    assert not Taken([]).overlaps(0, 9)


def test_network_by_single_steps():
    """Label probabilities of one text, position by position, against the network's formulas for one unit at a time."""
    rng = np.random.default_rng(2)
    w, text = language.Weights.drawn(3, rng, 4), b"h\xc3\xa9llo w"

    def states(data: bytes, inputs: np.ndarray, state: np.ndarray) -> list[list[float]]:
        at, out = [0.0] * 4, []
        for byte in data:
            both = [math.tanh(inputs[u, byte] + sum(state[u, k] * at[k] for k in range(4))) for u in range(8)]
            keep = [(1 + both[u]) / 2 for u in range(4)]
            at = [keep[u] * at[u] + (1 - keep[u]) * both[4 + u] for u in range(4)]
            out.append(at)
        return out

    forward, backward = states(text, w.inputs_f, w.state_f), states(text[::-1], w.inputs_b, w.state_b)[::-1]
    expected = []
    for a, b in zip(forward, backward):
        values = [math.exp(w.bias[c] + sum(w.out[c, k] * x for k, x in enumerate(a + b))) for c in range(3)]
        expected.append([v / sum(values) for v in values])
    found = language.position_probabilities(np.frombuffer(text, np.uint8)[:, None], w)
    assert found[:, :, 0] == pytest.approx(np.array(expected), abs=1e-5)


def test_votes_by_comparing_with_every_neighbour():
    rng = np.random.default_rng(4)
    terms = rng.random((90, quality_votes.N_TERMS)).astype(np.float32) * (rng.random((90, quality_votes.N_TERMS)) < 0.05)
    voters = quality_votes.Voters(np.ones(quality_votes.N_TERMS, np.float32), rng.normal(size=(quality_votes.N_TERMS, 6)).astype(np.float32), np.empty(0), (rng.random(90) < 0.5).astype(np.float32))
    voters.vectors = voters.project(terms)
    asked = terms[:7] + 0.01
    for row, score in zip(voters.project(asked), voters.scores(asked)):
        near = sorted(((float(row @ vector), label) for vector, label in zip(voters.vectors, voters.label)), reverse=True)[: quality_votes.NEIGHBOURS]
        weights = [max(cosine, 1e-3) ** quality_votes.SHARPNESS for cosine, _ in near]
        assert score == pytest.approx(sum(x * label for x, (_, label) in zip(weights, near)) / sum(weights), rel=1e-4)


def test_best_spans_by_trying_all_choices():
    from itertools import combinations

    rng = np.random.default_rng(6)
    for text in ("a@b 12 3", "1-2 x@y.z", "9 8 7 6"):
        lattice = personal_data.Lattice.of(text, 0, len(text))
        names = sorted({f for fs in lattice.features for f in fs})
        field = personal_data.SpanField({f: i for i, f in enumerate(names)}, rng.normal(size=(len(names), 4)))
        scores = field.scores(lattice).max(1)
        best = 0.0
        for n in range(4):
            for chosen in combinations(range(len(scores)), n):
                spans = sorted(lattice.spans[i] for i in chosen)
                if all(a[1] <= b[0] for a, b in zip(spans, spans[1:])):
                    best = max(best, sum(scores[i] for i in chosen))
        number = {place: i for i, place in enumerate(lattice.places)}
        assert sum(scores[number[start, end]] for _, start, end in field.best(lattice)) >= best - 1e-9


def test_rules_grow_by_the_best_of_all_tests():
    """The first test of a rule against every threshold of every statistic, counted row by row."""
    from mailsift.llm.decision_lists import Cells, grow

    rng = np.random.default_rng(8)
    for _ in range(20):
        bins, bad = rng.integers(0, 5, (40, 3)), rng.random(40) < 0.4
        cells = Cells(bins, (~bad).astype(int), bad.astype(int))

        def gain(test):
            feature, above, cut = test
            met = (bins[:, feature] > cut) == above
            b, n = (bad & met).sum(), met.sum()
            return b * ((b + 0.5) / (n + 1) - (bad.sum() + 0.5) / 41)

        rule = grow(cells)
        every = [(f, above, cut) for f in range(3) for above in (True, False) for cut in range(5)]
        assert gain(rule[0]) == pytest.approx(max(map(gain, every)))


def test_empty_tables_of_texts(spark, texts):
    none = spark.createDataFrame([], DOCS)
    assert language.identify_languages(none, language.fit(texts)).isEmpty()
    assert quality_votes.vote(none, None).isEmpty()
    assert personal_data.find_personal_data(none, personal_data.fit(texts)).isEmpty()
