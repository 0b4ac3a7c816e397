"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The field scores whole candidate spans, not single tokens, so a feature can be the shape of a complete
phone number. Dynamic programming over a stretch of text chooses the boundaries and types of all spans
in it jointly. It is trained here: on spans that the patterns find in a sample of the documents, and
on examples written for formats that the patterns leave out.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.rows import documents, map_batches

KINDS = ("email", "ip", "card", "phone")
# An address is found from its host backwards and a number only from its first digit, so that a very
# long word without a match is read once, not once from each of its characters.
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGIT = re.compile("[0-9]")
_CUE = re.compile("[0-9]+|@")
_WORD_END = re.compile(r"\s|\Z")

TOKEN = re.compile(r"[^\W_]+|\s+|[^\w\s]|_")
LONGEST_SPAN = 24  # tokens
LONGEST_ADDRESS = 64 + 1 + 255  # characters: the most that a mail address can have, and numbers are shorter
AROUND = 24  # characters of context on either side of a digit or at sign, besides the rest of the word there
WINDOW = 500  # tokens whose candidate spans are in memory at a time
TRAINING_TEXTS = 1500  # most texts that training reads
EPOCHS = 6

Span = tuple[int, int, int]  # place in KINDS, start, end


def digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def passes_luhn(number: str) -> bool:
    """Whether the check digit of a card number is right: every second digit from the end counts twice."""
    twice = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(twice)) % 10 == 0


def holds(kind: str, match: str) -> bool:
    """What a pattern can't say about its match."""
    if kind == "ip":
        return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in match.split("."))
    n = digits(match)
    if kind == "card":
        return 13 <= len(n) <= 19 and passes_luhn(n)
    return 9 <= len(n) <= 15


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Places of mail addresses, leftmost first: a name of one character or more, and a host with a dot."""
    done = 0
    for host in MAIL_HOST.finditer(text):
        start = host.start()
        while start > done and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < host.start():
            done = host.end()
            yield start, done


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and then place."""
    has_digit = _DIGIT.search(text)
    due = {"ip": has_digit, "card": has_digit, "phone": "+" in text}
    numbers = [
        (KINDS.index(kind), m.start(), m.end())
        for kind, pattern in PATTERNS.items()
        if due[kind]
        for m in pattern.finditer(text)
        if holds(kind, m.group())
    ]
    return [(0, start, end) for start, end in mail_addresses(text)] + numbers


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text around digits and at signs, in whole words. The field looks for spans in these."""
    start = end = 0
    for cue in _CUE.finditer(text):
        if cue.end() + AROUND <= end:
            continue
        first = max(end, cue.start() - AROUND)
        while first > end and not text[first - 1].isspace():
            first -= 1
        if first > end:
            if end:
                yield start, end
            start = first
        end = _WORD_END.search(text, min(len(text), cue.end() + AROUND)).start()
    if end:
        yield start, end


def span_features(text: str, start: int, end: int) -> list[str]:
    """What the field knows of a whole candidate span."""
    span = text[start:end]
    n = digits(span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", span))
    groups = "-".join(str(min(len(g), 9)) for g in re.findall(r"[0-9]+", span)[:8])
    before = text[max(0, start - 12) : start].split()
    return [
        "any",
        f"shape {shape[:40]}",
        f"groups {groups}",
        f"digits {min(len(n), 20)}",
        f"at {min(span.count('@'), 2)} dots {min(span.count('.'), 4)}",
        f"letters {any(c.isalpha() for c in span)} at {'@' in span}",
        f"luhn {13 <= len(n) <= 19 and passes_luhn(n)}",
        f"bytes {all(int(g) <= 255 for g in re.findall('[0-9]{1,9}', span))} dots {min(span.count('.'), 4)}",
        f"joined {start > 0 and text[start - 1] not in ' (:,;' and not text[start - 1].isspace()} {end < len(text) and text[end].isalnum()}",
        f"after {before[-1].lower().strip(':.') if before else ''}",
    ]


@dataclass
class Lattice:
    """Candidate spans of a stretch, by first and last token, with their features."""

    bounds: list[int]  # characters at which tokens start, and the end of the last one
    spans: list[tuple[int, int]]  # tokens [first, last)
    places: list[tuple[int, int]]  # characters [start, end)
    features: list[list[str]]

    @property
    def n_tokens(self) -> int:
        return len(self.bounds) - 1

    @classmethod
    def of(cls, text: str, start: int, end: int, most: int | None = None) -> Lattice:
        """Of the first ``most`` tokens between two places, or of all."""
        tokens = [m.span() for m in islice(TOKEN.finditer(text, start, end), most)]
        cue = [bool(re.search("[0-9@]", text[a:b])) for a, b in tokens]
        spans = []
        for i, (a, _) in enumerate(tokens):
            if text[a].isspace() or text[a] in ".,;:!?)-":
                continue
            for j in range(i, min(i + LONGEST_SPAN, len(tokens))):
                last = tokens[j]
                if last[1] - a > LONGEST_ADDRESS:
                    break
                if text[last[0] : last[1]].isspace() and last[1] - last[0] > 1 or "\n" in text[last[0] : last[1]]:
                    break
                if text[last[1] - 1].isalnum() and any(cue[i : j + 1]):
                    spans.append((i, j + 1))
        places = [(tokens[i][0], tokens[j - 1][1]) for i, j in spans]
        return cls([start, *(b for _, b in tokens)], spans, places, [span_features(text, a, b) for a, b in places])


class SpanField:
    """Weights of span features for each kind, and inference over a lattice. Text outside spans scores 0."""

    def __init__(self, number: dict[str, int], weights: np.ndarray):
        self.number, self.weights = number, weights

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Score of each candidate span (row) as each kind."""
        known = [[self.number[f] for f in fs if f in self.number] for fs in lattice.features]
        return np.array([self.weights[k].sum(0) for k in known]).reshape(-1, len(KINDS))

    def best(self, lattice: Lattice) -> list[Span]:
        """The best-scoring set of spans that don't overlap."""
        return self.settled(lattice, 1)[0]

    def settled(self, lattice: Lattice, open_ends: int) -> tuple[list[Span], int]:
        """The best spans up to the last token bound that the best ways to each of the last ``open_ends`` bounds share.

        Returns that bound too.
        """
        scores = self.scores(lattice)
        ending: dict[int, list[int]] = {}
        for s, (_, last) in enumerate(lattice.spans):
            ending.setdefault(last, []).append(s)
        total, choice = [0.0], [None]
        for at in range(1, lattice.n_tokens + 1):
            options = [(total[at - 1], None)]
            options += [(total[lattice.spans[s][0]] + scores[s].max(), s) for s in ending.get(at, ())]
            value, s = max(options, key=lambda o: o[0])
            total.append(value)
            choice.append(s)

        def before(at: int) -> int:
            return at - 1 if choice[at] is None else lattice.spans[choice[at]][0]

        ends = set(range(max(0, lattice.n_tokens + 1 - open_ends), lattice.n_tokens + 1))
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(before(last))
        shared = at = ends.pop()
        found = []
        while at:
            if choice[at] is not None:
                found.append((int(scores[choice[at]].argmax()), *lattice.places[choice[at]]))
            at = before(at)
        return found[::-1], shared

    def find(self, text: str, start: int, end: int) -> Iterator[Span]:
        """What ``best`` finds between two places, with only a window of the candidates in memory.

        Every way through the text stops at one of the last ``LONGEST_SPAN`` bounds of a window. What the best
        ways there have in common no later text can change, and the next window starts where that ends.
        """
        window = WINDOW
        while start < end:
            lattice = Lattice.of(text, start, end, window)
            whole = lattice.bounds[-1] == end
            found, shared = self.settled(lattice, 1 if whole else LONGEST_SPAN)
            yield from found
            start = lattice.bounds[shared]
            window = WINDOW if shared else 2 * window

    def marginals(self, lattice: Lattice) -> np.ndarray:
        """Probability of each candidate span as each kind, by the forward and backward sums."""
        scores, n = self.scores(lattice), lattice.n_tokens
        alone = np.logaddexp.reduce(scores, 1)
        forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        forward[0] = backward[n] = 0
        by_end = sorted(range(len(lattice.spans)), key=lambda s: lattice.spans[s][1])
        k = 0
        for at in range(1, n + 1):
            forward[at] = forward[at - 1]
            while k < len(by_end) and lattice.spans[by_end[k]][1] == at:
                forward[at] = np.logaddexp(forward[at], forward[lattice.spans[by_end[k]][0]] + alone[by_end[k]])
                k += 1
        k = len(lattice.spans) - 1  # spans are listed by their first token
        for at in range(n - 1, -1, -1):
            backward[at] = backward[at + 1]
            while k >= 0 and lattice.spans[k][0] == at:
                backward[at] = np.logaddexp(backward[at], backward[lattice.spans[k][1]] + alone[k])
                k -= 1
        first, last = np.array(lattice.spans).T
        return np.exp(scores + (forward[first] + backward[last] - forward[n])[:, None])


# Formats that the patterns leave out, and numbers that aren't personal. All are made up for training.
# "#" stands for any digit; what stands in brackets is a span of the kind named first.
WRITTEN_EXAMPLES = (
    "phone: call me on [(###) 555-####] after six", "phone: tel. [(0##) 5550 ####] or write", "phone: phone [###-555-####], thanks",
    "phone: mobile: [0### 555 ###]", "phone: fax [###.555.####] please", "phone: reach us at [00## ### 555 ####] today",
    "email: write to [someone@localhost] instead", "email: mail [first.last##@intranet] for access",
    ": room ### on floor #", ": order ######## was sent", ": on ####-##-## at ##:##", ": it cost $#,###.## in ####",
    ": version #.##.# of the tool", ": pages ###-### and ###", ": see @someone for ## more", ": item ###-###### of ####",
    ": a total of ### ### people", ": chapter #.# and #.#", ": about ## % of ###", ": number ################ in the list",
)


def written_examples(rng: np.random.Generator, copies: int = 12) -> Iterator[tuple[str, list[Span]]]:
    for example in WRITTEN_EXAMPLES * copies:
        kind, text = example.split(": ", 1) if not example.startswith(": ") else ("", example[2:])
        text = re.sub("#", lambda _: str(rng.integers(0, 10)), text)
        start, end = text.find("["), text.find("]") - 1
        plain = text.replace("[", "").replace("]", "")
        yield plain, [(KINDS.index(kind), start, end)] if kind else []


def train(texts: list[str], epochs: int = EPOCHS, seed: int = 0) -> SpanField:
    """Fit by gradient steps on the likelihood of the known spans."""
    rng = np.random.default_rng(seed)
    examples = []
    for text, known in [*((t, pattern_spans(t)) for t in texts), *written_examples(rng)]:
        kind_at = {(start, end): kind for kind, start, end in known}
        for start, end in stretches(text):
            lattice = Lattice.of(text, start, end)
            if lattice.spans:
                truth = np.zeros((len(lattice.spans), len(KINDS)))
                for s, place in enumerate(lattice.places):
                    if place in kind_at:
                        truth[s, kind_at[place]] = 1
                examples.append((lattice, truth))
    number = {f: i for i, f in enumerate(sorted({f for lattice, _ in examples for fs in lattice.features for f in fs}))}
    field = SpanField(number, np.full((len(number), len(KINDS)), -0.2))
    seen = np.full(field.weights.shape, 1e-2)
    for _ in range(epochs):
        for e in rng.permutation(len(examples)):
            lattice, truth = examples[e]
            error = truth - field.marginals(lattice)
            places = np.array([number[f] for fs in lattice.features for f in fs])
            step = np.zeros_like(field.weights[: len(np.unique(places))])
            unique, back = np.unique(places, return_inverse=True)
            np.add.at(step, back, np.repeat(error, len(lattice.features[0]), 0))
            seen[unique] += step**2
            field.weights[unique] += 0.3 * step / np.sqrt(seen[unique])
    return field


def fit(docs: DataFrame, most: int = TRAINING_TEXTS) -> SpanField:
    """Learn from about ``most`` texts with a digit or an at sign, drawn by a hash of their ids.

    Training reads a passage around one of these signs in each: the next one after a place drawn from the
    whole text, or the first where none follows.
    """
    sign = F.lit("[0-9@]")
    skipped = F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.greatest(F.lit(1), F.length("text"))).cast("int")
    later = F.regexp_instr(F.substring("text", skipped + 1, F.length("text")), sign)
    cue = F.when(later > 0, skipped + later).otherwise(F.regexp_instr("text", sign))
    rows = docs.select("doc_id", F.substring("text", F.greatest(F.lit(1), cue - 60), F.lit(300)).alias("text"), cue.alias("cue")).where("cue > 0")
    n = max(1, rows.count())
    return train([r["text"] for r in sorted(rows.where(F.pmod(F.xxhash64("doc_id", F.lit("spans")), F.lit(n)) < most).collect())])


class Taken:
    """Answers whether a place overlaps any of some spans, by a search in their order."""

    def __init__(self, spans: list[Span]):
        places = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in places]
        self.reach = list(accumulate((end for _, end in places), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


class _Find:
    def __init__(self, field: SpanField):
        self.field = field

    def __call__(self, batch: pa.RecordBatch) -> dict:
        fixed, learned = [], []
        for cell in batch["text"]:
            text = cell.as_py() or ""
            known = pattern_spans(text)
            taken = Taken(known)
            found = (span for start, end in stretches(text) for span in self.field.find(text, start, end))
            more = [span for span in found if not taken.overlaps(*span[1:])]
            fixed.append([dict(zip(("kind", "start", "end"), (KINDS[k], a, b))) for k, a, b in known])
            learned.append([dict(zip(("kind", "start", "end"), (KINDS[k], a, b))) for k, a, b in more])
        return {"doc_id": batch["doc_id"], "fixed": fixed, "learned": learned}


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``doc_id``, ``fixed`` and ``learned`` spans of every row of ``docs`` (``doc_id``, ``text``).

    Spans have ``kind``, ``start`` and ``end`` in code points. Those of the patterns always stay;
    learned ones never overlap them. A null or empty text has none.
    """
    spans = "array<struct<kind:string,start:int,end:int>>"
    return map_batches(docs.select("doc_id", "text"), _Find(field), f"doc_id long, fixed {spans}, learned {spans}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and a list of all spans."""
    docs = documents(spark, tables_dir)
    found = find_personal_data(docs, fit(docs))

    def listed(spans):
        place = F.transform(spans, lambda s: F.struct(F.array_position(F.lit(list(KINDS)), s["kind"]).alias("k"), s["start"].alias("a"), s["end"].alias("b"), s["kind"].alias("kind")))
        return F.array_join(F.transform(F.array_sort(place), lambda s: F.concat_ws(":", s["kind"], s["a"], s["b"])), ",")

    def number(kind: str):
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"), listed(F.concat("fixed", "learned")).alias("spans")
    )
